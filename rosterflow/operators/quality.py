"""Data-quality profiles of the landing files and the cleaned layer.

All of them are grouped aggregates keyed by file, period or value, so they
run as partial (map-side) aggregations followed by one shuffle of the
partial results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.config import DEFAULT_RULES, MASTER_COLUMNS, RosterRules
from rosterflow.functions.dates import parse_date, parse_trimmed_date
from rosterflow.functions.enrich import gender_label, row_hash
from rosterflow.functions.identity import expected_check_digit, id_body, id_body_unpadded, id_format
from rosterflow.functions.text import normalize_text, strip_edge_spaces
from rosterflow.operators.gold import enrich
from rosterflow.operators.ingest import input_files, is_input_path
from rosterflow.operators.scope import NameList, catalogue_names, network_scope

FILE_KEYS = ("anio", "mes", "source_file")


# --- IDs ----------------------------------------------------------------------

def check_digit_validity(silver: DataFrame) -> DataFrame:
    """Per file: cleaned IDs whose check digit agrees with the modulo-11 rule."""
    body = id_body(F.col("RUN"))
    valid = (F.length(body) > 0) & (F.col("DV") == expected_check_digit(body))
    return (
        silver.groupBy(*FILE_KEYS)
        .agg(
            F.count("*").alias("rows"),
            F.count_if(valid).alias("valid"),
            F.count_if(F.col("DV") == "").alias("blank_dv"),
        )
        .select(
            *FILE_KEYS,
            "rows",
            "valid",
            (F.col("rows") - F.col("blank_dv") - F.col("valid")).alias("invalid"),
            "blank_dv",
        )
    )


def id_format_profile(aliased: DataFrame) -> DataFrame:
    """Per file: how raw IDs are written (plain, dotted, with check digit, padded, ...)."""
    return aliased.groupBy(*FILE_KEYS, id_format(F.col("RUN")).alias("category")).agg(F.count("*").alias("rows"))


# --- dates and ages -----------------------------------------------------------

def date_parse_failures(aliased: DataFrame, rules: RosterRules = DEFAULT_RULES) -> DataFrame:
    """Per kept file and date field: values missing and values present but unparseable."""
    kept = aliased.where(normalize_text(F.col(rules.canonical_fields[0])) != "")
    # A missing date is '' here, which has no date either.
    texts = kept.select(*FILE_KEYS, *[strip_edge_spaces(F.coalesce(f, F.lit(""))).alias(f) for f in rules.date_fields])
    found = texts.select(
        *FILE_KEYS,
        *[F.when(F.col(f) == "", "missing").when(parse_trimmed_date(F.col(f)).isNull(), "unparseable").alias(f) for f in rules.date_fields],
    )
    counts = [
        F.struct(F.lit(f).alias("field"), *[F.count_if(F.col(f) == fault).alias(fault) for fault in ("missing", "unparseable")])
        for f in rules.date_fields
    ]
    files = found.groupBy(*FILE_KEYS).agg(F.array(*counts).alias("counts"))
    return files.select(*FILE_KEYS, F.inline("counts"))


def implausible_ages(aged: DataFrame, limit: int = 110) -> DataFrame:
    """Cleaned rows whose age at cut-off is negative or above ``limit``."""
    age = F.col("EDAD_EN_FECHA_CORTE")
    reason = F.when(age < 0, "negative").when(age > limit, f"over_{limit}")
    return aged.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "RUN", "DV", "FECHA_NACIMIENTO", "FECHA_CORTE", "NOMBRE_CENTRO", "anio", "mes", "source_file",
        "EDAD_EN_FECHA_CORTE", "reason",
    )


def cutoff_period_mismatch(silver: DataFrame) -> DataFrame:
    """Rows whose cut-off date falls in another month than their folder period."""
    corte = F.col("FECHA_CORTE")
    return (
        silver.where(corte.isNotNull() & F.col("mes").between(1, 12))
        .withColumns({"corte_anio": F.year(corte), "corte_mes": F.month(corte)})
        .where((F.col("corte_anio") != F.col("anio")) | (F.col("corte_mes") != F.col("mes")))
        .groupBy(*FILE_KEYS, "corte_anio", "corte_mes")
        .agg(F.count("*").alias("rows"))
    )


# --- centres ------------------------------------------------------------------

def unknown_centres(silver: DataFrame, catalogue: NameList) -> DataFrame:
    """Cleaned centre names found nowhere in the catalogue, with rows, files and persons."""
    flagged = catalogue.contains(silver, "NOMBRE_CENTRO", "__known")
    return (
        flagged.where(~F.col("__known"))
        .groupBy("NOMBRE_CENTRO")
        .agg(
            F.count("*").alias("rows"),
            F.countDistinct(*FILE_KEYS).alias("files"),
            F.countDistinct("RUN").alias("persons"),
        )
    )


def centre_name_code_mismatch(silver: DataFrame, centres: DataFrame) -> DataFrame:
    """Rows whose centre name and centre code point to different catalogue centres."""
    codes = centres.select(F.col("nombre_centro").alias("NOMBRE_CENTRO"), F.col("cod_centro").alias("expected_code"))
    code = F.regexp_replace(F.col("COD_CENTRO"), "^0+", "")
    pairs = silver.groupBy("NOMBRE_CENTRO", "COD_CENTRO").agg(F.count("*").alias("rows"))
    return (
        pairs.join(codes, "NOMBRE_CENTRO")
        .where((code != "") & (code != F.col("expected_code")))
        .select("NOMBRE_CENTRO", "COD_CENTRO", "expected_code", "rows")
    )


def frequent_centre_spellings(aliased: DataFrame, catalogue_codes: NameList, top: int = 3) -> DataFrame:
    """The ``top`` most frequent raw name spellings of each catalogue centre, found by code."""
    code = F.regexp_replace(strip_edge_spaces(F.col("COD_CENTRO")), "^0+", "")
    spellings = (
        aliased.select(code.alias("cod_centro"), F.col("NOMBRE_CENTRO").alias("raw_name"))
        .transform(lambda df: catalogue_codes.contains(df, "cod_centro", "__listed"))
        .where(F.col("__listed"))
        .groupBy("cod_centro", "raw_name")
        .agg(F.count("*").alias("rows"))
    )
    w = Window.partitionBy("cod_centro").orderBy(F.col("rows").desc(), F.col("raw_name").asc())
    return (
        spellings.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("cod_centro", "rank", "raw_name", "rows")
    )


def fold_name(name: Column) -> Column:
    """Centre name without accents or Ñ, whitespace runs as one space, edges trimmed."""
    plain = F.translate(name, "ÁÉÍÓÚÜÑ", "AEIOUUN")
    return F.trim(F.regexp_replace(plain, r"[\s\p{Z}]+", " "))


def fuzzy_centre_matching(
    silver: DataFrame, centres: DataFrame, catalogue: NameList, max_distance: int = 3, block: int = 1000
) -> DataFrame:
    """Nearest catalogue centre (Levenshtein on folded names) for each unknown name.

    Every distinct name is compared with the catalogue in blocks of about ``block`` centres.  The names of two result
    columns differ only in case, so the session needs ``spark.sql.caseSensitive`` to write or select them.
    """
    blocks = 1 + centres.count() // block
    number = F.pmod(F.xxhash64("cod_centro"), F.lit(blocks)).cast("int").alias("block")
    entry = F.struct(F.col("cod_centro").alias("cod"), F.col("nombre_centro").alias("name"))
    entries = centres.groupBy(number).agg(F.collect_list(entry).alias("entries"))
    names = catalogue.contains(silver.select("NOMBRE_CENTRO").distinct(), "NOMBRE_CENTRO", "__known").where("NOT __known")
    folded = fold_name(F.col("NOMBRE_CENTRO"))
    scored = F.transform(
        "entries",
        lambda e: F.struct(F.levenshtein(folded, fold_name(e["name"])).alias("distance"), e["cod"], e["name"]),
    )
    compared = names.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(entries, "block")
    best = compared.groupBy("NOMBRE_CENTRO").agg(F.min(F.array_min(scored)).alias("best"))
    close = F.col("best.distance") <= max_distance
    return best.select(
        "NOMBRE_CENTRO",
        F.when(close, F.col("best.cod")).alias("cod_centro"),
        F.when(close, F.col("best.name")).alias("nombre_centro"),
        F.col("best.distance").cast("int").alias("distance"),
    )


def duplicate_persons_same_month(silver: DataFrame, rules: RosterRules = DEFAULT_RULES) -> DataFrame:
    """Persons listed in different spellings at one centre in one month, which exact duplicate detection misses.

    The ID's digits without leading zeros name the person, and the folded name the centre. Exact copies alone aren't
    listed.
    """
    return (
        silver.where(F.col("mes").between(1, 12))
        .withColumns({"centre": fold_name(F.col("NOMBRE_CENTRO")), "person": id_body_unpadded(F.col("RUN"))})
        .where("person != ''")
        .groupBy("anio", "mes", "centre", "person")
        .agg(
            F.size(F.collect_set(row_hash(rules, with_period=False))).cast("bigint").alias("spellings"),
            F.count("*").alias("rows"),
            F.array_sort(F.collect_set(gender_label(F.col("GENERO"), rules))).alias("genders"),
            F.array_sort(F.collect_set("source_file")).alias("files"),
        )
        .where("spellings > 1")
    )


def recover_misspelt_centres(
    survivors: DataFrame, master: DataFrame, centres: DataFrame, rules: RosterRules = DEFAULT_RULES
) -> DataFrame:
    """Rows the master lacks only because their centre's name is misspelt or blank, as master rows to add.

    The centre is found by its folded name or else by its code. ``written_as`` is the name as delivered and
    ``matched_by`` says how the centre was found. No row repeats another or one of the master.
    """
    official = centres.select("cod_centro", F.struct("nombre_centro", "en_red").alias("found"))
    names = official.groupBy(fold_name(F.col("found.nombre_centro")).alias("__folded")).agg(
        F.min_by("found", "cod_centro").alias("__by_name")
    )
    codes = official.select(F.col("cod_centro").alias("__code"), F.col("found").alias("__by_code"))
    unknown = catalogue_names(centres).contains(survivors, "NOMBRE_CENTRO", "__known").where("NOT __known")
    centre = F.coalesce("__by_name", "__by_code")
    matched = (
        unknown.join(names, fold_name(F.col("NOMBRE_CENTRO")) == F.col("__folded"), "left")
        .join(codes, F.regexp_replace("COD_CENTRO", "^0+", "") == F.col("__code"), "left")
        .where(centre["en_red"])
        .withColumns(
            {
                "written_as": F.col("NOMBRE_CENTRO"),
                "matched_by": F.when(F.col("__by_name").isNotNull(), "name").otherwise("code"),
                "NOMBRE_CENTRO": centre["nombre_centro"],
            }
        )
        .withColumn("ROW_HASH", row_hash(rules))
    )
    latest = Window.partitionBy("ROW_HASH").orderBy(F.col("source_file").desc(), "written_as")
    # The size of the master's hashes is underestimated from its compressed input, so Spark might send them all to the driver.
    published = master.select(row_hash(rules).alias("ROW_HASH")).hint("merge")
    new = matched.join(published, "ROW_HASH", "left_anti")
    rows = new.withColumn("__copy", F.row_number().over(latest)).where("__copy = 1")
    return enrich(rows, network_scope(centres), rules).select(*MASTER_COLUMNS, "written_as", "matched_by")


def out_of_scope_summary(out_of_scope: DataFrame, catalogue: NameList) -> DataFrame:
    """Surviving rows dropped as out of scope, per period and centre, marked if catalogued."""
    counted = out_of_scope.groupBy("anio", "mes", "NOMBRE_CENTRO").agg(F.count("*").alias("rows"))
    return catalogue.contains(counted, "NOMBRE_CENTRO", "in_catalogue").select(
        "anio", "mes", "NOMBRE_CENTRO", "in_catalogue", "rows"
    )


# --- files --------------------------------------------------------------------

def lines_per_path(lines: DataFrame, rules: RosterRules = DEFAULT_RULES) -> DataFrame:
    """Data lines per landing path."""
    return (
        lines.where(is_input_path(F.col("source_path"), rules))
        .groupBy("source_path")
        .agg(F.count("*").alias("lines"))
    )


def header_dialect_profile(files: DataFrame, lines: DataFrame, rules: RosterRules = DEFAULT_RULES) -> DataFrame:
    """Per distinct header spelling: files, data lines, first and last delivery time."""
    counted = lines_per_path(lines, rules)
    picked = files.where(is_input_path(F.col("path"), rules) & F.col("header").isNotNull())
    return (
        picked.join(counted, picked["path"] == counted["source_path"], "left")
        .groupBy("header")
        .agg(
            F.count("*").alias("files"),
            F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("rows"),
            F.min("modified_at").alias("first_modified"),
            F.max("modified_at").alias("last_modified"),
        )
    )


def resent_file_overlap(per_file: DataFrame) -> DataFrame:
    """Per file: cleaned rows whose fingerprint also occurs in another file of the period.

    Works on per-(fingerprint, file) copy counts, so a fingerprint's window
    holds one row per file that contains it.
    """
    files_with_hash = F.count("*").over(Window.partitionBy("ROW_HASH"))
    return (
        per_file.withColumn("files_with_hash", files_with_hash)
        .groupBy(*FILE_KEYS)
        .agg(
            F.sum("copies").cast("long").alias("rows"),
            F.sum(F.when(F.col("files_with_hash") > 1, F.col("copies")).otherwise(0)).cast("long").alias("shared"),
        )
        .withColumn("share", F.col("shared") / F.col("rows"))
    )


def late_file_report(files: DataFrame, rules: RosterRules = DEFAULT_RULES, grace_days: int = 31) -> DataFrame:
    """Input files delivered more than ``grace_days`` after the end of their folder's month."""
    dated = input_files(files, rules).where(F.col("mes").between(1, 12) & (F.col("anio") >= 1))
    period_end = F.last_day(F.make_date(F.col("anio"), F.col("mes"), F.lit(1)))
    days = F.datediff(F.to_date(F.col("modified_at")), period_end).cast("int")
    return dated.withColumn("days_late", days).where(F.col("days_late") > grace_days).select(
        "path", "anio", "mes", "modified_at", "days_late"
    )


def period_completeness(
    files: DataFrame, lines: DataFrame, rules: RosterRules = DEFAULT_RULES, first_year: int = 1900, last_year: int = 2100
) -> DataFrame:
    """Every calendar month between the first and last delivered period: files, lines, empty."""
    dated = input_files(files, rules).where(
        F.col("mes").between(1, 12) & F.col("anio").between(first_year, last_year)
    )
    counted = lines_per_path(lines, rules)
    per_month = (
        dated.join(counted, dated["path"] == counted["source_path"], "left")
        .groupBy((F.col("anio") * 12 + F.col("mes") - 1).alias("midx"))
        .agg(F.count("*").alias("files"), F.coalesce(F.sum("lines"), F.lit(0)).alias("rows"))
    )
    span = per_month.agg(F.min("midx").alias("lo"), F.max("midx").alias("hi")).where(F.col("lo").isNotNull())
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("midx"))
    return calendar.join(per_month, "midx", "left").select(
        F.floor(F.col("midx") / 12).cast("int").alias("anio"),
        (F.col("midx") % 12 + 1).cast("int").alias("mes"),
        F.coalesce(F.col("files"), F.lit(0)).cast("long").alias("files"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        (F.coalesce(F.col("files"), F.lit(0)) == 0).alias("empty"),
    )


def file_quality_scorecard(
    raw: DataFrame, quarantine_by_file: DataFrame, scope: NameList, rules: RosterRules = DEFAULT_RULES
) -> DataFrame:
    """One row per raw file: dropped rows, bad birth dates, out-of-scope, undefined gender, duplicates."""
    from rosterflow.operators.conform import coalesce_aliases

    aliased = coalesce_aliases(raw, rules)
    birth_raw = F.col("FECHA_NACIMIENTO")
    cleaned = aliased.select(
        *FILE_KEYS,
        (normalize_text(F.col("RUN")) != "").alias("kept"),
        (birth_raw.isNotNull() & (strip_edge_spaces(birth_raw) != "") & parse_date(birth_raw).isNull()).alias(
            "bad_birth"
        ),
        normalize_text(F.col("NOMBRE_CENTRO")).alias("NOMBRE_CENTRO"),
        gender_label(normalize_text(F.col("GENERO")), rules).alias("gender"),
    )
    flagged = scope.contains(cleaned, "NOMBRE_CENTRO", "in_scope")
    kept = F.col("kept")
    per_file = flagged.groupBy(*FILE_KEYS).agg(
        F.count("*").alias("raw_rows"),
        F.count_if(~kept).alias("dropped"),
        F.count_if(kept & F.col("bad_birth")).alias("bad_birth"),
        F.count_if(kept & ~F.col("in_scope")).alias("out_of_scope"),
        F.count_if(kept & (F.col("gender") == rules.gender_other)).alias("undefined_gender"),
    )
    return per_file.join(quarantine_by_file.select(*FILE_KEYS, "quarantined"), list(FILE_KEYS), "left").select(
        *FILE_KEYS,
        "raw_rows",
        "dropped",
        "bad_birth",
        "out_of_scope",
        "undefined_gender",
        F.coalesce(F.col("quarantined"), F.lit(0)).cast("long").alias("quarantined"),
    )
