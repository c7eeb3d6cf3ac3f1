"""Duplicate detection: one row per group of copies for the master, every later copy for the quarantine.

Copies of a row share every cleaned field and the period, so they can only differ by ``source_file``.  The survivors are
therefore one aggregate over those fields: the greatest file name and the number of copies.  A row that makes up a large
share of all rows shrinks to one row per task before anything is shuffled.

The quarantine needs the copies of each file too.  They are counted per (fingerprint, file), ranked with one row per file
in the window, and expanded back to one row per copy in bounded chunks spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.config import DEFAULT_RULES, SILVER_COLUMNS, RosterRules
from rosterflow.functions.enrich import row_hash

_FIELDS_BUT_FILE = tuple(c for c in SILVER_COLUMNS if c != "source_file")


def with_fingerprint(silver: DataFrame, rules: RosterRules = DEFAULT_RULES) -> DataFrame:
    """Cleaned rows with ``ROW_HASH``: SHA-256 over the nine fields, anio and mes."""
    return silver.withColumn("ROW_HASH", row_hash(rules))


def distinct_rows(silver: DataFrame) -> DataFrame:
    """One row per group of copies: the one from the greatest file name (byte order), and ``copies``, how many there are."""
    groups = silver.groupBy(*_FIELDS_BUT_FILE).agg(F.max("source_file").alias("source_file"), F.count("*").alias("copies"))
    return groups.select(*SILVER_COLUMNS, "copies")


def repeated_rows(silver: DataFrame, copies: Column | None = None) -> DataFrame:
    """Cleaned rows that may have copies: all that do, and few others.

    ``copies`` tells how many copies a row stands for, by default one.  Only a 64-bit hash of each row is shuffled to find
    them, so the rows themselves stay where they are.
    """
    key = F.xxhash64(*_FIELDS_BUT_FILE)
    counted = silver.groupBy(key.alias("__key")).agg(F.sum(F.lit(1) if copies is None else copies).alias("n"))
    return silver.join(counted.where("n > 1").select("__key"), key == F.col("__key"), "left_semi")


def counted_copies(silver: DataFrame, many: int = 100_000) -> DataFrame:
    """Cleaned rows with ``copies``, how many equal rows each stands for.

    Rows that make up more than a thousandth of all, and at least ``many``, are counted per file, so that no task gets all
    copies of one.  Any other row stands for itself and stays where it is.
    """
    keyed = silver.withColumn("__key", F.xxhash64(*_FIELDS_BUT_FILE))
    likely = keyed.stat.freqItems(["__key"], 0.001).first()[0]
    counts = keyed.where(F.col("__key").isin(likely)).groupBy("__key").count().where(F.col("count") >= many)
    often = F.col("__key").isin([r["__key"] for r in counts.collect()])
    single = keyed.where(~often).select(*SILVER_COLUMNS, F.lit(1).cast("long").alias("copies"))
    return single.unionByName(copies_per_file(keyed.where(often)))


def copies_per_file(silver: DataFrame) -> DataFrame:
    """One row per distinct cleaned row and file, with the number of copies.

    Rows are grouped before they get their fingerprint, which is long and would be shuffled with them.
    """
    return silver.groupBy(*SILVER_COLUMNS).agg(F.count("*").alias("copies"))


def hashes_per_file(hashed: DataFrame) -> DataFrame:
    """Copies per fingerprint and file without the rows' fields, for counting copies: far less is shuffled.

    ``ROW_HASH`` is binary here, half as long as its text.
    """
    key = F.unhex("ROW_HASH").alias("ROW_HASH")
    return hashed.groupBy(key, "anio", "mes", "source_file").agg(F.count("*").alias("copies"))


def rank_copies(per_file: DataFrame) -> DataFrame:
    """Add ``first_rank``: the rank of the file's first copy, files by name descending.

    Rank 1 is the survivor; a file holding k copies owns ranks
    ``first_rank .. first_rank + k - 1``.  Names compare in byte order.
    """
    before = (
        Window.partitionBy("ROW_HASH")
        .orderBy(F.col("source_file").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return per_file.withColumn("first_rank", F.coalesce(F.sum("copies").over(before), F.lit(0)) + 1)


def ranked_copies(silver: DataFrame, rules: RosterRules = DEFAULT_RULES) -> DataFrame:
    """Fingerprinted, per-file counted and ranked copies of the cleaned layer."""
    return rank_copies(with_fingerprint(copies_per_file(silver), rules))


def survivors(ranked: DataFrame) -> DataFrame:
    """One row per fingerprint: the copy from the greatest file name."""
    return ranked.where(F.col("first_rank") == 1).select(*SILVER_COLUMNS, "ROW_HASH")


def quarantined_copies(ranked: DataFrame, rules: RosterRules = DEFAULT_RULES) -> DataFrame:
    """Every copy ranked 2 or later, one row each, with its rank ``rn``.

    Large groups are cut into chunks of at most ``rules.expand_chunk`` copies
    that are spread over tasks before being expanded, so no task expands an
    unbounded group.
    """
    spark = ranked.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chunk = rules.expand_chunk
    lo = F.greatest(F.col("first_rank"), F.lit(2)).cast("long")
    hi = (F.col("first_rank") + F.col("copies") - 1).cast("long")
    spans = (
        ranked.withColumns({"lo": lo, "hi": hi})
        .where(F.col("hi") >= F.col("lo"))
        .withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("hi") - F.col("lo")) / chunk))))
        .repartition(parts, "ROW_HASH", "chunk")
    )
    start = F.col("lo") + F.col("chunk") * chunk
    end = F.least(F.col("hi"), start + (chunk - 1))
    return spans.withColumn("rn", F.explode(F.sequence(start, end))).select(*SILVER_COLUMNS, "ROW_HASH", "rn")


def duplicate_count(ranked: DataFrame) -> DataFrame:
    """One row: cleaned rows that are later copies of another row."""
    later = F.when(F.col("first_rank") == 1, F.col("copies") - 1).otherwise(F.col("copies"))
    return ranked.agg(F.coalesce(F.sum(later), F.lit(0)).cast("long").alias("duplicates"))


def copies_by_file(ranked: DataFrame) -> DataFrame:
    """Per delivering file: copies that survived and copies quarantined."""
    survived = F.when(F.col("first_rank") == 1, 1).otherwise(0)
    return ranked.groupBy("anio", "mes", "source_file").agg(
        F.sum(F.col("copies") - survived).cast("long").alias("quarantined"),
        F.sum(survived).cast("long").alias("survived"),
    )
