"""Enrichment and the published master, quarantine and September extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.config import DEFAULT_RULES, MASTER_COLUMNS, MASTER_SORT, QUARANTINE_COLUMNS, SILVER_COLUMNS, RosterRules
from rosterflow.functions.enrich import age_at, age_band, gender_label
from rosterflow.functions.identity import person_id
from rosterflow.operators.scope import NameList


def enrich(df: DataFrame, scope: NameList, rules: RosterRules = DEFAULT_RULES) -> DataFrame:
    """Add ID_PCTE, DSM_TCO, GENERO_NORMALIZADO, EDAD_EN_FECHA_CORTE and GRUPO_ETARIO."""
    flagged = scope.contains(df, "NOMBRE_CENTRO", "__in_scope")
    age = age_at(F.col("FECHA_NACIMIENTO"), F.col("FECHA_CORTE"))
    return (
        flagged.withColumns(
            {
                "ID_PCTE": person_id(F.col("RUN"), F.col("DV")),
                "DSM_TCO": F.when(F.col("__in_scope"), "SI").otherwise("NO"),
                "GENERO_NORMALIZADO": gender_label(F.col("GENERO"), rules),
                "EDAD_EN_FECHA_CORTE": age,
            }
        )
        .withColumn("GRUPO_ETARIO", age_band(F.col("EDAD_EN_FECHA_CORTE"), rules))
        .drop("__in_scope")
    )


def master_rows(survivors: DataFrame, scope: NameList, rules: RosterRules = DEFAULT_RULES) -> DataFrame:
    """Enriched survivors of centres in the scope list, in master column order.

    Keeps ``ROW_HASH`` at the end for callers that need a stable tie-break;
    :func:`publishable` drops it.
    """
    return enrich(survivors, scope, rules).where(F.col("DSM_TCO") == "SI").select(*MASTER_COLUMNS, "ROW_HASH")


def publishable(master_with_hash: DataFrame) -> DataFrame:
    """The seventeen published master columns."""
    return master_with_hash.select(*MASTER_COLUMNS)


def clustered(master: DataFrame) -> DataFrame:
    """Master sorted by centre, cut-off date, gender label and age band, NULLs last.

    A short hash is the final tie-break so that range partitioning can split
    even a single centre and date across tasks.
    """
    keys = [F.col(k).asc_nulls_last() for k in MASTER_SORT]
    rows = master.select(*MASTER_COLUMNS, F.xxhash64(*MASTER_COLUMNS).alias("__tie"))
    return rows.orderBy(*keys, "__tie").select(*MASTER_COLUMNS)


def ranked(copies: DataFrame) -> DataFrame:
    """Enriched rows with ``copies``, in the master's order and with ``first_rank`` as :func:`dedup.rank_copies` gives it.

    Equal rows have the same place in that order, so sorting the rows once also brings copies together.
    """
    # The last day there is stands for none, which puts rows without a date last.
    last = F.lit(2**31 - 1)
    placed = copies.withColumn("__day", F.coalesce(F.unix_date("FECHA_CORTE"), last))
    order = ["__day" if k == "FECHA_CORTE" else k for k in MASTER_SORT]
    order += [c for c in SILVER_COLUMNS if c not in (*MASTER_SORT, "source_file")]
    before = Window.partitionBy(*order).orderBy(F.col("source_file").desc()).rowsBetween(Window.unboundedPreceding, -1)
    first_rank = F.coalesce(F.sum("copies").over(before), F.lit(0)) + 1
    # What follows from a row's other fields is left out while it moves.
    sorted_rows = placed.drop("ID_PCTE", "EDAD_EN_FECHA_CORTE").repartitionByRange(*order).withColumn("first_rank", first_rank)
    age = age_at(F.col("FECHA_NACIMIENTO"), F.col("FECHA_CORTE"))
    whole = sorted_rows.withColumns({"ID_PCTE": person_id(F.col("RUN"), F.col("DV")), "EDAD_EN_FECHA_CORTE": age})
    return whole.select(*MASTER_COLUMNS, "copies", "first_rank")


def first_copies(ranked_rows: DataFrame) -> DataFrame:
    """The published master: of :func:`ranked` rows of centres in the scope list, the first copy of each, in the same order."""
    return ranked_rows.where("first_rank = 1 AND DSM_TCO = 'SI'").select(*MASTER_COLUMNS)


def quarantine_rows(quarantined: DataFrame, scope: NameList, rules: RosterRules = DEFAULT_RULES) -> DataFrame:
    """Quarantined copies with the derived columns, in quarantine column order."""
    return enrich(quarantined, scope, rules).select(*QUARANTINE_COLUMNS)


def out_of_scope_survivors(survivors: DataFrame, scope: NameList) -> DataFrame:
    """Survivors dropped from the master because their centre is not in the scope list."""
    flagged = scope.contains(survivors, "NOMBRE_CENTRO", "__in_scope")
    return flagged.where(~F.col("__in_scope")).drop("__in_scope")


def cutoff_slice(master: DataFrame, rules: RosterRules = DEFAULT_RULES) -> DataFrame:
    """Master rows delivered under the cut-off month's folder, whatever FECHA_CORTE says."""
    return master.where(F.col("mes") == rules.cutoff_month)


def cutoff_years(master: DataFrame, rules: RosterRules = DEFAULT_RULES) -> DataFrame:
    """Years that have a cut-off extract."""
    return cutoff_slice(master, rules).select("anio").distinct()
