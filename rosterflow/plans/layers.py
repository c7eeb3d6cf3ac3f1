"""Lazily built layers of one load, from the landing tables to the master.

Each property is a DataFrame defined once, so jobs that combine several
layers share the same plan fragments and Catalyst can reuse their exchanges.
Nothing is computed until a job runs an action or a write.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.config import DEFAULT_RULES, RosterRules
from rosterflow.operators import conform as conform_ops
from rosterflow.operators import dedup, gold, ingest
from rosterflow.operators.scope import NameList, catalogue_names, network_scope
from rosterflow.session import prepare
from rosterflow.sources.tables import LandingTables


def spread(lines: DataFrame) -> DataFrame:
    """``lines``, dealt out to all cores if their scan has fewer tasks, since cleaning a row costs more than moving it."""
    cores = lines.sparkSession.sparkContext.defaultParallelism
    return lines if lines.rdd.getNumPartitions() >= cores else lines.repartition(cores)


class RosterLayers:
    """Raw, cleaned, deduplicated and published layers of one load."""

    def __init__(self, tables: LandingTables, rules: RosterRules = DEFAULT_RULES, lines: DataFrame | None = None):
        self.tables = tables
        self.rules = rules
        self._lines = lines
        prepare(tables.spark)

    @classmethod
    def from_dir(cls, spark: SparkSession, base_dir: str, rules: RosterRules = DEFAULT_RULES) -> RosterLayers:
        return cls(LandingTables(spark, base_dir, rules), rules)

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    # landing -------------------------------------------------------------
    @cached_property
    def lines(self) -> DataFrame:
        """Raw data lines with their path; by default the roster_rows table."""
        return self._lines if self._lines is not None else self.tables.roster_rows

    @cached_property
    def files(self) -> DataFrame:
        return self.tables.landing_files

    @cached_property
    def centres(self) -> DataFrame:
        return self.tables.health_centres

    @cached_property
    def scope(self) -> NameList:
        return network_scope(self.centres)

    @cached_property
    def catalogue(self) -> NameList:
        return catalogue_names(self.centres)

    # raw and cleaned -----------------------------------------------------
    @cached_property
    def raw(self) -> DataFrame:
        return ingest.raw_layer(spread(self.lines), self.rules)

    @cached_property
    def aliased(self) -> DataFrame:
        return conform_ops.coalesce_aliases(self.raw, self.rules)

    @cached_property
    def silver(self) -> DataFrame:
        return conform_ops.conform(self.raw, self.rules)

    @cached_property
    def hashed(self) -> DataFrame:
        return dedup.with_fingerprint(self.silver, self.rules)

    # dedup and gold ------------------------------------------------------
    @cached_property
    def ranked(self) -> DataFrame:
        return dedup.ranked_copies(self.silver, self.rules)

    @cached_property
    def ranked_hashes(self) -> DataFrame:
        """``ranked`` without the rows' fields, for counting."""
        return dedup.rank_copies(dedup.hashes_per_file(self.hashed))

    @cached_property
    def survivors(self) -> DataFrame:
        return dedup.with_fingerprint(dedup.distinct_rows(self.silver), self.rules).drop("copies")

    @cached_property
    def quarantine(self) -> DataFrame:
        copies = dedup.ranked_copies(dedup.repeated_rows(self.silver), self.rules)
        return gold.quarantine_rows(dedup.quarantined_copies(copies, self.rules), self.scope, self.rules)

    @cached_property
    def master_with_hash(self) -> DataFrame:
        return gold.master_rows(self.survivors, self.scope, self.rules)

    @cached_property
    def master(self) -> DataFrame:
        return gold.publishable(self.master_with_hash)

    @cached_property
    def out_of_scope(self) -> DataFrame:
        return gold.out_of_scope_survivors(self.survivors, self.scope)

    @cached_property
    def enriched_silver(self) -> DataFrame:
        """Every cleaned row with the derived columns (before deduplication)."""
        return gold.enrich(self.silver, self.scope, self.rules)

    def monthly_master(self) -> DataFrame:
        """Master rows of calendar months (mes 1-12) with a month index."""
        return self.master.where(F.col("mes").between(1, 12)).withColumn(
            "midx", F.col("anio") * 12 + F.col("mes") - 1
        )
