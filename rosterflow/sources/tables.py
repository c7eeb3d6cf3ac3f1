"""The landing tables a load receives, read from one folder of Parquet tables.

``roster_rows`` holds one row per data line of a landing text file, with the
file's relative path; ``landing_files`` lists every file in the landing area;
``prior_manifest`` is the listing recorded at the previous load and
``health_centres`` the centre catalogue.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rosterflow.config import DEFAULT_RULES, RosterRules

TABLE_NAMES = ("roster_rows", "landing_files", "prior_manifest", "health_centres")


@dataclass(frozen=True)
class LandingTables:
    """Lazily read landing tables of one load."""

    spark: SparkSession
    base_dir: str
    rules: RosterRules = DEFAULT_RULES

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.base_dir.rstrip('/')}/{name}.parquet")

    @property
    def roster_rows(self) -> DataFrame:
        return self.table("roster_rows")

    @property
    def landing_files(self) -> DataFrame:
        return self.table("landing_files")

    @property
    def prior_manifest(self) -> DataFrame:
        return self.table("prior_manifest")

    @property
    def health_centres(self) -> DataFrame:
        return self.table("health_centres")
