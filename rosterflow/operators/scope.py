"""Membership of a value in a reference list (scope list, centre catalogue).

The list stays a DataFrame and is joined, whatever its length; Spark chooses the kind of join by its size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class NameList:
    """A set of distinct names in column ``name``."""

    frame: DataFrame

    @classmethod
    def from_column(cls, df: DataFrame, column: str) -> NameList:
        return cls(df.select(F.col(column).alias("name")).where(F.col("name").isNotNull()).distinct())

    def contains(self, df: DataFrame, column: str, out: str) -> DataFrame:
        """``df`` with boolean ``out``: whether ``column`` is exactly one of the names."""
        marks = self.frame.select(F.col("name").alias("__name"), F.lit(True).alias("__hit"))
        joined = df.join(marks, F.col(column) == F.col("__name"), "left")
        return joined.withColumn(out, F.coalesce(F.col("__hit"), F.lit(False))).drop("__name", "__hit")


def network_scope(centres: DataFrame) -> NameList:
    """Names of the centres in the municipal network (the roster's scope list)."""
    return NameList.from_column(centres.where(F.col("en_red")), "nombre_centro")


def catalogue_names(centres: DataFrame) -> NameList:
    """Every name of the centre catalogue, network or not."""
    return NameList.from_column(centres, "nombre_centro")
