"""Enrolment analytics over the published master.

A person is an ``ID_PCTE``.  Month-based measures use master periods with
``mes`` 1-12 and a month index (``anio * 12 + mes - 1``) so that consecutive
calendar months differ by one.  Person-level steps first reduce the master to
distinct (person, month[, centre]) rows with map-side partial aggregation;
windows and joins then see at most one row per person, month and centre,
whatever the skew of the raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.config import DEFAULT_RULES, RosterRules
from rosterflow.functions.identity import id_body_unpadded, person_id
from rosterflow.functions.paths import month_start
from rosterflow.operators.ingest import input_files, list_landing_inputs
from rosterflow.operators.scope import NameList


def monthly(master: DataFrame) -> DataFrame:
    """Master rows of calendar months with their month index ``midx``."""
    return master.where(F.col("mes").between(1, 12)).withColumn("midx", F.col("anio") * 12 + F.col("mes") - 1)


def _anio_mes(midx: str = "midx") -> list:
    return [F.floor(F.col(midx) / 12).cast("int").alias("anio"), (F.col(midx) % 12 + 1).cast("int").alias("mes")]


def master_months(master: DataFrame) -> DataFrame:
    """Distinct month indexes of the master."""
    return monthly(master).select("midx").distinct()


def months_with_last(master: DataFrame) -> DataFrame:
    """Distinct master months, each with ``last``: the latest month of the whole master.

    The window spans all months, which are at most twelve per year of data.
    """
    return master_months(master).withColumn("last", F.max("midx").over(Window.partitionBy()))


def person_centre_months(master: DataFrame) -> DataFrame:
    """Distinct (ID_PCTE, NOMBRE_CENTRO, midx)."""
    return monthly(master).select("ID_PCTE", "NOMBRE_CENTRO", "midx").distinct()


def person_months(master: DataFrame) -> DataFrame:
    """Distinct (ID_PCTE, midx)."""
    return monthly(master).select("ID_PCTE", "midx").distinct()


def here_and_before(master: DataFrame) -> DataFrame:
    """Two rows per person, centre and month: the month itself (``here``) and the next one (not ``here``).

    Grouping them shows, for each month, where a person is and was the month before, without joining months.
    """
    twice = monthly(master).select("ID_PCTE", "NOMBRE_CENTRO", "midx", F.explode(F.array(F.lit(0), F.lit(1))).alias("step"))
    return twice.select("ID_PCTE", "NOMBRE_CENTRO", (F.col("midx") + F.col("step")).alias("midx"), (F.col("step") == 0).alias("here"))


# --- September cut-off ------------------------------------------------------

def september_enrolment_by_group(master: DataFrame, rules: RosterRules = DEFAULT_RULES) -> DataFrame:
    """Master rows of each September extract by centre, gender label and age band."""
    return (
        master.where(F.col("mes") == rules.cutoff_month)
        .groupBy("anio", "NOMBRE_CENTRO", "GENERO_NORMALIZADO", "GRUPO_ETARIO")
        .agg(F.count("*").alias("enrolments"))
    )


def age_pyramid_september(master: DataFrame, rules: RosterRules = DEFAULT_RULES) -> DataFrame:
    """Distinct persons of each September extract by age band and gender label."""
    return (
        master.where(F.col("mes") == rules.cutoff_month)
        .groupBy("anio", "GRUPO_ETARIO", "GENERO_NORMALIZADO")
        .agg(F.countDistinct("ID_PCTE").alias("persons"))
    )


def tier_mix_by_centre(master: DataFrame, rules: RosterRules = DEFAULT_RULES) -> DataFrame:
    """Distinct persons per insurance tier of each centre's September extract, with shares."""
    sept = master.where(F.col("mes") == rules.cutoff_month).select("anio", "NOMBRE_CENTRO", "TRAMO", "ID_PCTE")
    by_tier = sept.groupBy("anio", "NOMBRE_CENTRO", "TRAMO").agg(F.countDistinct("ID_PCTE").alias("persons"))
    totals = sept.groupBy("anio", "NOMBRE_CENTRO").agg(F.countDistinct("ID_PCTE").alias("total"))
    return by_tier.join(totals, ["anio", "NOMBRE_CENTRO"]).select(
        "anio", "NOMBRE_CENTRO", "TRAMO", "persons", (F.col("persons") / F.col("total")).alias("share")
    )


def september_year_over_year(master: DataFrame, rules: RosterRules = DEFAULT_RULES) -> DataFrame:
    """Each centre's September persons against the previous September: change and retained."""
    sept = master.where(F.col("mes") == rules.cutoff_month).select("anio", "NOMBRE_CENTRO", "ID_PCTE").distinct()
    persons = sept.groupBy("anio", "NOMBRE_CENTRO").agg(F.count("*").alias("persons"))
    years = sept.select(F.col("anio").alias("prev_anio")).distinct()
    prev = persons.select(
        (F.col("anio") + 1).alias("anio"), "NOMBRE_CENTRO", F.col("persons").alias("prev_count")
    )
    shifted = sept.select((F.col("anio") + 1).alias("anio"), "NOMBRE_CENTRO", "ID_PCTE")
    retained = sept.join(shifted, ["anio", "NOMBRE_CENTRO", "ID_PCTE"]).groupBy("anio", "NOMBRE_CENTRO").agg(
        F.count("*").alias("both")
    )
    out = (
        persons.join(years, persons["anio"] - 1 == years["prev_anio"], "left")
        .join(prev, ["anio", "NOMBRE_CENTRO"], "left")
        .join(retained, ["anio", "NOMBRE_CENTRO"], "left")
    )
    has_prev = F.col("prev_anio").isNotNull()
    prev_persons = F.when(has_prev, F.coalesce(F.col("prev_count"), F.lit(0))).cast("long")
    return out.select(
        "anio",
        "NOMBRE_CENTRO",
        F.col("persons").cast("long").alias("persons"),
        prev_persons.alias("prev_persons"),
        (F.col("persons") - prev_persons).cast("long").alias("change"),
        F.when(has_prev, F.coalesce(F.col("both"), F.lit(0))).cast("long").alias("retained"),
    )


def approx_age_quantiles(master: DataFrame, rules: RosterRules = DEFAULT_RULES, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th-percentile age per centre at each September cut-off.

    ``percentile_approx`` with ``accuracy`` a has rank error at most 1/a.
    """
    rows = master.where((F.col("mes") == rules.cutoff_month) & F.col("EDAD_EN_FECHA_CORTE").isNotNull())
    q = F.percentile_approx("EDAD_EN_FECHA_CORTE", [0.5, 0.9], accuracy)
    return (
        rows.groupBy("anio", "NOMBRE_CENTRO")
        .agg(F.count("*").alias("n"), q.alias("q"))
        .select(
            "anio",
            "NOMBRE_CENTRO",
            F.col("n").cast("long").alias("n"),
            F.col("q")[0].cast("long").alias("p50"),
            F.col("q")[1].cast("long").alias("p90"),
        )
    )


# --- monthly flows ----------------------------------------------------------

def monthly_enrolment_by_centre(master: DataFrame) -> DataFrame:
    """Per centre and calendar month: master rows, distinct persons, persons accepted."""
    accepted_id = F.when(F.col("ACEPTADO_RECHAZADO") == "ACEPTADO", F.col("ID_PCTE"))
    return (
        master.where(F.col("mes").between(1, 12))
        .groupBy("anio", "mes", "NOMBRE_CENTRO")
        .agg(
            F.count("*").alias("rows"),
            F.countDistinct("ID_PCTE").alias("persons"),
            F.countDistinct(accepted_id).alias("accepted"),
        )
    )


def approx_distinct_persons(master: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct persons per centre and period (relative s.d. ``rsd``)."""
    return master.groupBy("anio", "mes", "NOMBRE_CENTRO").agg(
        F.approx_count_distinct("ID_PCTE", rsd).cast("long").alias("persons_est")
    )


def rejection_rate_by_centre(master: DataFrame) -> DataFrame:
    """Share of rejected master rows per centre and period."""
    status = F.col("ACEPTADO_RECHAZADO")
    return (
        master.groupBy("anio", "mes", "NOMBRE_CENTRO")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(status == "RECHAZADO").alias("rejected"),
            F.count_if(~status.isin("ACEPTADO", "RECHAZADO")).alias("unknown"),
        )
        .withColumn("rate", F.col("rejected") / F.col("rows"))
    )


def new_and_lost_enrolments(master: DataFrame) -> DataFrame:
    """Per centre and month: persons new, lost and staying against the previous month.

    Months missing from the master, and those that follow one, are left out.
    """
    here, was = F.col("here"), F.col("was")
    presence = here_and_before(master).groupBy("ID_PCTE", "NOMBRE_CENTRO", "midx").agg(
        F.bool_or("here").alias("here"), F.bool_or(~F.col("here")).alias("was")
    )
    counts = presence.groupBy("midx", "NOMBRE_CENTRO").agg(
        F.count_if(here & ~was).alias("new"), F.count_if(was & ~here).alias("lost"), F.count_if(here & was).alias("stayed")
    )
    month = Window.partitionBy("midx")
    both = (F.sum(F.col("new") + F.col("stayed")).over(month) > 0) & (F.sum(F.col("lost") + F.col("stayed")).over(month) > 0)
    return counts.withColumn("both", both).where("both").select(*_anio_mes(), "NOMBRE_CENTRO", "new", "lost", "stayed")


def centre_transfers(master: DataFrame) -> DataFrame:
    """Persons moving from one centre to another between consecutive months.

    A person counts once for every (left centre, joined centre) pair of the
    month; each side holds at most the centres of the scope list.
    """
    at = here_and_before(master).groupBy("ID_PCTE", "midx").agg(
        F.collect_set(F.when(F.col("here"), F.col("NOMBRE_CENTRO"))).alias("now"),
        F.collect_set(F.when(~F.col("here"), F.col("NOMBRE_CENTRO"))).alias("before"),
    )
    return (
        at.withColumn("from_centre", F.explode(F.array_except("before", "now")))
        .withColumn("to_centre", F.explode(F.array_except("now", "before")))
        .groupBy("midx", "from_centre", "to_centre")
        .agg(F.count("*").alias("persons"))
        .select(*_anio_mes(), "from_centre", "to_centre", "persons")
    )


def tier_transitions(master: DataFrame, tiers: tuple[str, ...] = ("A", "B", "C", "D")) -> DataFrame:
    """Persons whose insurance tier at a centre changed from one month to the next, per pair of tiers.

    A person counts for every tier given up paired with every tier taken up. Rows that name none of ``tiers`` are
    left out, and so are persons without a tier at the centre in either month.
    """
    known = monthly(master).where(F.col("TRAMO").isin(*tiers))
    held = known.groupBy("ID_PCTE", "NOMBRE_CENTRO", "midx").agg(F.collect_set("TRAMO").alias("now"))
    w = Window.partitionBy("ID_PCTE", "NOMBRE_CENTRO").orderBy("midx")
    changed = held.withColumns({"before": F.lag("now").over(w), "last": F.lag("midx").over(w)}).where("last = midx - 1")
    return (
        changed.withColumn("from_tier", F.explode(F.array_except("before", "now")))
        .withColumn("to_tier", F.explode(F.array_except("now", "before")))
        .groupBy("midx", "NOMBRE_CENTRO", "from_tier", "to_tier")
        .agg(F.count("*").alias("persons"))
        .select(*_anio_mes(), "NOMBRE_CENTRO", "from_tier", "to_tier", "persons")
    )


def enrolment_revisions(
    silver: DataFrame, files: DataFrame, scope: NameList, months: int = 12, rules: RosterRules = DEFAULT_RULES
) -> DataFrame:
    """How many of a centre's persons of a month were known 1 to ``months`` months on, as late files arrived.

    ``known`` counts persons in files delivered before ``as_of``, the first day of the month k + 1 months later, and
    ``final`` those in all files. Days after the latest delivery are left out.
    """
    delivered = input_files(files, rules).select("anio", "mes", "source_file", "modified_at")
    latest = list_landing_inputs(files, rules).agg(F.max("modified_at")).scalar()
    enrolled = scope.contains(silver.where(F.col("mes").between(1, 12)), "NOMBRE_CENTRO", "listed").where("listed")
    first = (
        enrolled.withColumn("ID_PCTE", person_id(F.col("RUN"), F.col("DV")))
        .join(delivered, ["anio", "mes", "source_file"])
        .groupBy("anio", "mes", "NOMBRE_CENTRO", "ID_PCTE")
        .agg(F.min("modified_at").alias("since"))
    )

    def as_of(k: int) -> Column:
        return F.add_months(F.make_date("anio", "mes", F.lit(1)), k + 1)

    steps = [
        F.struct(F.lit(k).alias("k"), as_of(k).alias("as_of"), F.col(f"known{k}").alias("known")) for k in range(1, months + 1)
    ]
    counts = first.groupBy("anio", "mes", "NOMBRE_CENTRO").agg(
        F.count("*").alias("final"), *[F.count_if(F.col("since") < as_of(k)).alias(f"known{k}") for k in range(1, months + 1)]
    )
    return (
        counts.select("anio", "mes", "NOMBRE_CENTRO", "final", F.inline(F.array(*steps)))
        .where(F.col("as_of") <= latest)
        .select("anio", "mes", "NOMBRE_CENTRO", "k", "as_of", "known", "final", (F.col("known") / F.col("final")).alias("share"))
    )


def multi_centre_same_period(master: DataFrame) -> DataFrame:
    """Persons listed at two or more centres in one period."""
    return (
        master.select("anio", "mes", "ID_PCTE", "NOMBRE_CENTRO")
        .distinct()
        .groupBy("anio", "mes", "ID_PCTE")
        .agg(F.array_sort(F.collect_list("NOMBRE_CENTRO")).alias("centres"))
        .withColumn("n_centres", F.size("centres").cast("int"))
        .where(F.col("n_centres") >= 2)
    )


def enrolment_spells(master: DataFrame) -> DataFrame:
    """Maximal runs of consecutive months in which a person has a master row."""
    pm = person_months(master)
    w = Window.partitionBy("ID_PCTE").orderBy("midx")
    islands = pm.withColumn("island", F.col("midx") - F.row_number().over(w))
    return islands.groupBy("ID_PCTE", "island").agg(
        F.min("midx").alias("first"), F.max("midx").alias("last"), F.count("*").alias("months")
    ).select(
        "ID_PCTE",
        month_start(F.col("first")).alias("spell_start"),
        month_start(F.col("last")).alias("spell_end"),
        F.col("months").cast("int").alias("months"),
    )


def cohort_retention(master: DataFrame, horizon: int = 12) -> DataFrame:
    """Share of each first-month cohort still in the master k months later, k = 0..horizon."""
    pm = person_months(master)
    first = pm.groupBy("ID_PCTE").agg(F.min("midx").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    kept = (
        pm.join(first, "ID_PCTE")
        .withColumn("k", (F.col("midx") - F.col("cohort")).cast("int"))
        .where(F.col("k").between(0, horizon))
        .groupBy("cohort", "k")
        .agg(F.count("*").alias("retained"))
    )
    last = months_with_last(master).select(F.col("midx").alias("cohort"), "last")
    grid = (
        sizes.join(last, "cohort")
        .withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(horizon))))
        .where(F.col("cohort") + F.col("k") <= F.col("last"))
    )
    return grid.join(kept, ["cohort", "k"], "left").select(
        month_start(F.col("cohort")).alias("cohort_month"),
        F.col("k").cast("int").alias("k"),
        F.col("cohort_size").cast("long").alias("cohort_size"),
        F.coalesce(F.col("retained"), F.lit(0)).cast("long").alias("retained"),
        (F.coalesce(F.col("retained"), F.lit(0)) / F.col("cohort_size")).alias("rate"),
    )


# --- persons -----------------------------------------------------------------

def person_current_state(master: DataFrame) -> DataFrame:
    """Each person's latest master month, the centres listed then and their row count."""
    per = monthly(master).groupBy("ID_PCTE", "midx", "NOMBRE_CENTRO").agg(F.count("*").alias("rows"))
    latest = per.groupBy("ID_PCTE").agg(F.max("midx").alias("midx"))
    at_last = per.join(latest, ["ID_PCTE", "midx"], "left_semi")
    state = at_last.groupBy("ID_PCTE", "midx").agg(
        F.array_sort(F.collect_list("NOMBRE_CENTRO")).alias("centres"),
        F.sum("rows").cast("long").alias("rows_in_last"),
    )
    return state.join(months_with_last(master), "midx").select(
        "ID_PCTE",
        month_start(F.col("midx")).alias("last_month"),
        "centres",
        "rows_in_last",
        (F.col("midx") == F.col("last")).alias("current"),
    )


def monthly_person_state(master: DataFrame) -> DataFrame:
    """Per person and month the greatest (centre, tier, status) among their rows, as text."""
    state = F.struct("NOMBRE_CENTRO", "TRAMO", "ACEPTADO_RECHAZADO")
    return monthly(master).groupBy("ID_PCTE", "midx").agg(F.max(state).alias("state"))


def birth_date_conflicts(master: DataFrame) -> DataFrame:
    """Persons recorded with more than one birth date."""
    dates = (
        master.where(F.col("FECHA_NACIMIENTO").isNotNull())
        .select("ID_PCTE", "FECHA_NACIMIENTO")
        .distinct()
        .groupBy("ID_PCTE")
        .agg(F.array_sort(F.collect_list("FECHA_NACIMIENTO")).alias("dates"))
        .where(F.size("dates") >= 2)
    )
    rows = master.groupBy("ID_PCTE").agg(F.count("*").alias("rows"))
    return dates.join(rows, "ID_PCTE").select("ID_PCTE", "dates", F.col("rows").cast("long").alias("rows"))


def sex_conflicts(master: DataFrame) -> DataFrame:
    """Persons recorded both as female and as male."""
    g = F.col("GENERO_NORMALIZADO")
    return (
        master.groupBy("ID_PCTE")
        .agg(F.count_if(g == "FEMENINO").alias("female_rows"), F.count_if(g == "MASCULINO").alias("male_rows"))
        .where((F.col("female_rows") > 0) & (F.col("male_rows") > 0))
    )


def id_variants(master: DataFrame) -> DataFrame:
    """ID bodies written as several person IDs (leading zero, appended check digit)."""
    with_body = master.select(id_body_unpadded(F.col("RUN")).alias("body"), "ID_PCTE")
    ids = (
        with_body.distinct()
        .groupBy("body")
        .agg(F.array_sort(F.collect_list("ID_PCTE")).alias("ids"))
        .withColumn("n", F.size("ids").cast("int"))
        .where(F.col("n") >= 2)
    )
    rows = with_body.groupBy("body").agg(F.count("*").alias("rows"))
    return ids.join(rows, "body").select("body", "ids", "n", F.col("rows").cast("long").alias("rows"))
