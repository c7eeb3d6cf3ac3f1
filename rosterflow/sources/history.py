"""Stored history of each person's centre, tier and status, into which months are merged as they arrive.

One row is a version: a run of consecutive months with the same state. Versions are stored by their last month, so merging
a month reads and rewrites only versions that reach the month before it; older ones stay untouched. A merged month replaces
what the table held for it, so months may arrive late, again or corrected, in any order. If a merge stops halfway, repeating
it mends the table, since all leftover rows agree on every month but the merged ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.functions.paths import month_start
from rosterflow.sources.layers import FileSystem

STATE = "state struct<NOMBRE_CENTRO: string, TRAMO: string, ACEPTADO_RECHAZADO: string>"
SCHEMA = f"ID_PCTE string, first int, {STATE}, last int"


def without_months(versions: DataFrame, months: list[int]) -> DataFrame:
    """Versions with these months cut out, which may leave several pieces of one or nothing."""
    cuts = F.filter(F.array(*map(F.lit, sorted(months))), lambda m: m.between(F.col("first"), F.col("last")))
    starts = F.concat(F.array("first"), F.transform(cuts, lambda m: m + 1))
    ends = F.concat(F.transform(cuts, lambda m: m - 1), F.array("last"))
    pieces = F.filter(F.arrays_zip(starts.alias("a"), ends.alias("b")), lambda p: p["a"] <= p["b"])
    return versions.select("ID_PCTE", "state", F.explode(pieces).alias("p")).select(
        "ID_PCTE", F.col("p.a").alias("first"), "state", F.col("p.b").alias("last")
    )


def joined_versions(versions: DataFrame) -> DataFrame:
    """One version for each run of versions with the same state that touch or overlap."""
    order = Window.partitionBy("ID_PCTE").orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = reach.isNull() | (F.col("first") > reach + 1) | (F.col("state") != F.lag("state").over(order))
    runs = versions.withColumn("new", new.cast("int")).withColumn("run", F.sum("new").over(order))
    return runs.groupBy("ID_PCTE", "run").agg(
        F.min("first").alias("first"), F.first("state").alias("state"), F.max("last").alias("last")
    ).drop("run")


class PersonHistory:
    """A history table in one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _stored(self) -> DataFrame:
        """All versions; a month that lost its last one holds a row without a person."""
        if not FileSystem(self.spark).exists(self.path):
            return self.spark.createDataFrame([], SCHEMA)
        return self.spark.read.schema(SCHEMA).parquet(self.path)

    def merge(self, states: DataFrame, months: list[int] | None = None) -> None:
        """Replace months by states (ID_PCTE, midx, state), one row per person and month.

        months are those that states covers, by default all that it has rows for. Name them if one may have lost all rows.
        """
        if months is None:
            months = [r["midx"] for r in states.select("midx").distinct().collect()]
        if not months:
            return
        # Whatever reaches the month before the first may change; so may versions that end later.
        touched = self._stored().where(F.col("last") >= min(months) - 1)
        emptied = touched.select("last").distinct().select(F.lit(None).cast("string").alias("ID_PCTE"), "last")
        month = F.col("midx").cast("int")
        new = states.where(F.col("midx").isin(months)).select("ID_PCTE", month.alias("first"), "state", month.alias("last"))
        merged = joined_versions(without_months(touched.where("ID_PCTE IS NOT NULL"), months).unionByName(new))
        (
            merged.unionByName(emptied, allowMissingColumns=True)
            .hint("rebalance", "last")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("last")
            .parquet(self.path)
        )

    def read(self) -> DataFrame:
        """Every version with its first and last month as dates. Those of the latest month of all are current."""
        versions = self._stored().where("ID_PCTE IS NOT NULL")
        latest = versions.agg(F.max("last")).first()[0]
        return versions.select(
            "ID_PCTE",
            month_start(F.col("first")).alias("valid_from"),
            month_start(F.col("last")).alias("valid_to"),
            "state.NOMBRE_CENTRO",
            "state.TRAMO",
            "state.ACEPTADO_RECHAZADO",
            (F.col("last") == F.lit(latest)).alias("is_current"),
        )
