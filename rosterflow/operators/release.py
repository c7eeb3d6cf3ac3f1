"""Release of the September extracts for research, without identities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP = ("anio", "GENERO_NORMALIZADO", "GRUPO_ETARIO")


def person_code(person: Column, key: str) -> Column:
    """A code for each person that can't be computed from the ID without the key."""
    return F.sha2(F.concat(F.lit(key), F.sha2(F.concat(F.lit(key), person), 256)), 256)


def research_release(extracts: DataFrame, key: str, min_persons: int = 10) -> DataFrame:
    """Extract rows with coded persons, in groups of at least ``min_persons`` persons.

    A group is a year, centre, gender and age band. Rows of smaller groups lose their centre and are grouped again
    without it; those whose group is still too small are withheld.
    """

    def large(rows: DataFrame, by: tuple[str, ...]) -> DataFrame:
        sizes = rows.groupBy(*by).agg(F.countDistinct("ID_PCTE").alias("persons"))
        return sizes.where(F.col("persons") >= min_persons).select(*by)

    by_centre = (*GROUP, "NOMBRE_CENTRO")
    named = large(extracts, by_centre)
    kept = extracts.join(named, [*by_centre], "left_semi")
    rest = extracts.join(named, [*by_centre], "left_anti").withColumn("NOMBRE_CENTRO", F.lit(None).cast("string"))
    released = kept.unionByName(rest.join(large(rest, GROUP), [*GROUP], "left_semi"))
    return released.select(
        person_code(F.col("ID_PCTE"), key).alias("person_code"),
        "anio", "NOMBRE_CENTRO", "GENERO_NORMALIZADO", "GRUPO_ETARIO", "TRAMO", "ACEPTADO_RECHAZADO",
    )
