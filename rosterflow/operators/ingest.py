"""Landing area to raw layer: input listing, periods, raw rows, ledger and change detection.

The raw rows arrive as one row per data line with the file's relative path
(``source_path``).  Everything a load needs about a file follows from its
path, so building the raw layer needs no join with the listing: the listing
only adds header-only files (to the ledger) and sizes and times (to change
detection).
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.config import DEFAULT_RULES, RosterRules
from rosterflow.functions.paths import base_name, period_from_path, period_label
from rosterflow.functions.text import null_if_token

LEDGER_COLUMNS = ("Archivo", "Periodo", "Filas_Leidas", "Estado", "Timestamp")


def is_input_path(path: Column, rules: RosterRules = DEFAULT_RULES) -> Column:
    """True for paths the load picks up: the input suffix, case-sensitive, at any depth."""
    return path.endswith(rules.input_suffix)


def list_landing_inputs(files: DataFrame, rules: RosterRules = DEFAULT_RULES) -> DataFrame:
    """Text files of the landing area with size and modification time (empty ones too)."""
    return files.where(is_input_path(F.col("path"), rules)).select("path", "size_bytes", "modified_at")


def with_period(df: DataFrame, path_col: str, rules: RosterRules = DEFAULT_RULES) -> DataFrame:
    """Add anio, mes (from the parent folder) and source_file (the base name)."""
    anio, mes = period_from_path(F.col(path_col), rules.fallback_year)
    return df.withColumns({"anio": anio, "mes": mes, "source_file": base_name(F.col(path_col))})


def periods_of_files(files: DataFrame, rules: RosterRules = DEFAULT_RULES) -> DataFrame:
    """Each landing path with the period its folder names and its base name."""
    return with_period(files.select("path"), "path", rules)


def input_files(files: DataFrame, rules: RosterRules = DEFAULT_RULES) -> DataFrame:
    """Files a load reads: input suffix and a non-zero size, with their period."""
    picked = files.where(is_input_path(F.col("path"), rules) & (F.col("size_bytes") > 0))
    return with_period(picked, "path", rules)


def raw_layer_with_path(lines: DataFrame, rules: RosterRules = DEFAULT_RULES) -> DataFrame:
    """Raw rows of the input files, keeping ``source_path``: every source column as text.

    '' and 'NA' become NULL; a column the file lacks is NULL.  Repeated lines
    stay.  ``lines`` carries ``source_path`` and any subset of the source columns.
    """
    picked = lines.where(is_input_path(F.col("source_path"), rules))
    present = set(picked.columns)
    cols = [
        null_if_token(F.col(c).cast("string"), rules.null_tokens).alias(c)
        if c in present
        else F.lit(None).cast("string").alias(c)
        for c in rules.raw_columns
    ]
    anio, mes = period_from_path(F.col("source_path"), rules.fallback_year)
    return picked.select(
        "source_path", *cols, anio.alias("anio"), mes.alias("mes"), base_name(F.col("source_path")).alias("source_file")
    )


def raw_layer(lines: DataFrame, rules: RosterRules = DEFAULT_RULES) -> DataFrame:
    """The raw layer: source columns as text, then anio, mes and source_file."""
    return raw_layer_with_path(lines, rules).drop("source_path")


def gathered_by_file(raw: DataFrame, rules: RosterRules = DEFAULT_RULES) -> DataFrame:
    """Raw rows with those of a file in one task, or in several if there are many.

    Most fields of a row are NULL, so a row moves as one text, a third smaller than its columns.  Rows that can't be told
    from such a text move as they are.
    """
    mark, keys = rules.fingerprint_separator, ["anio", "mes", "source_file"]
    unclear = reduce(or_, [F.coalesce(F.col(c).contains(mark) | (F.col(c) == ""), F.lit(False)) for c in rules.raw_columns])
    text = F.concat_ws(mark, *[F.coalesce(c, F.lit("")) for c in rules.raw_columns])
    moved = raw.select(
        *keys, F.when(~unclear, text).alias("text"), F.when(unclear, F.struct(*rules.raw_columns)).alias("row")
    ).hint("rebalance", *keys)
    values = moved.select(*keys, F.split("text", mark, -1).alias("values"), "row")
    fields = [F.coalesce(F.nullif(F.get("values", F.lit(i)), F.lit("")), F.col("row")[c]).alias(c) for i, c in enumerate(rules.raw_columns)]
    return values.select(*fields, *keys)


def name_clashes(files: DataFrame, rules: RosterRules = DEFAULT_RULES) -> DataFrame:
    """Input files sharing base name and period, which would overwrite each other."""
    return (
        input_files(files, rules)
        .groupBy("anio", "mes", "source_file")
        .agg(F.count("*").alias("files"), F.sort_array(F.collect_list("path")).alias("paths"))
        .where(F.col("files") > 1)
    )


def assert_no_name_clash(files: DataFrame, rules: RosterRules = DEFAULT_RULES) -> None:
    """Fail the load when two input files share base name and period."""
    clash = name_clashes(files, rules).select("paths").limit(1).collect()
    if clash:
        raise ValueError(f"input files share base name and period: {clash[0]['paths']}")


def ingest_ledger(
    lines: DataFrame,
    files: DataFrame,
    run_ts: datetime,
    rules: RosterRules = DEFAULT_RULES,
) -> DataFrame:
    """One ledger row per input file: name, period label, lines read (0 if header-only), 'OK', time."""
    counts = (
        lines.where(is_input_path(F.col("source_path"), rules))
        .groupBy("source_path")
        .agg(F.count("*").alias("lines"))
    )
    listed = input_files(files, rules)
    return listed.join(counts, listed["path"] == counts["source_path"], "left").select(
        F.col("source_file").alias("Archivo"),
        period_label(F.col("anio"), F.col("mes")).alias("Periodo"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("Filas_Leidas"),
        F.lit("OK").alias("Estado"),
        F.lit(run_ts).cast("timestamp").alias("Timestamp"),
    )


def changed_inputs(files: DataFrame, manifest: DataFrame, rules: RosterRules = DEFAULT_RULES) -> DataFrame:
    """Input files that are new, or rewritten (other size or time), since the stored manifest."""
    current = files.where(is_input_path(F.col("path"), rules)).select("path", "size_bytes", "modified_at")
    prior = manifest.select(
        "path", F.col("size_bytes").alias("prior_size"), F.col("modified_at").alias("prior_modified")
    )
    joined = current.join(prior, "path", "left")
    change = (
        F.when(F.col("prior_size").isNull() & F.col("prior_modified").isNull(), "new")
        .when(
            ~F.col("size_bytes").eqNullSafe(F.col("prior_size"))
            | ~F.col("modified_at").eqNullSafe(F.col("prior_modified")),
            "changed",
        )
    )
    return (
        joined.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select("path", "change", "size_bytes", "modified_at")
    )


def header_validation(files: DataFrame, rules: RosterRules = DEFAULT_RULES) -> DataFrame:
    """Check each input file's header: unknown names, an ID column, repeated names."""
    known = F.array(*[F.lit(n) for n in rules.known_header_names])
    id_names = [F.lit(n) for n in rules.aliases[0][1]]
    names = F.transform(F.split(F.col("header"), ",", -1), lambda n: F.trim(n))
    checked = (
        files.where(is_input_path(F.col("path"), rules) & F.col("header").isNotNull())
        .select("path", names.alias("names"))
        .select(
            "path",
            F.size("names").cast("int").alias("n_columns"),
            F.filter("names", lambda n: ~F.array_contains(known, n)).alias("unknown_columns"),
            F.exists("names", lambda n: n.isin(*id_names)).alias("has_id"),
            (F.size(F.array_distinct("names")) < F.size("names")).alias("has_repeats"),
        )
    )
    return checked.withColumn("valid", F.col("has_id") & ~F.col("has_repeats"))
