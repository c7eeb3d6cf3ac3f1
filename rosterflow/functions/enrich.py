"""Derived master columns: fingerprint, scope flag, gender label, age and age band."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterflow.config import RosterRules


def fingerprint_text(cols: Sequence[Column], separator: str) -> Column:
    """Fields as text joined by ``separator``; NULL counts as '' and keeps its slot."""
    return F.concat_ws(separator, *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def fingerprint(cols: Sequence[Column], separator: str) -> Column:
    """Lower-case hex SHA-256 of :func:`fingerprint_text`.

    Dates are written yyyy-MM-dd and integers in plain decimal.
    """
    return F.sha2(fingerprint_text(cols, separator), 256)


def row_hash(rules: RosterRules, with_period: bool = True) -> Column:
    """Duplicate key: the nine cleaned fields, then anio and mes when ``with_period``."""
    names = list(rules.canonical_fields) + (["anio", "mes"] if with_period else [])
    return fingerprint([F.col(n) for n in names], rules.fingerprint_separator)


def gender_label(genero: Column, rules: RosterRules) -> Column:
    """Published gender label of a cleaned gender code."""
    expr = None
    for code, label in rules.gender_map:
        expr = F.when(genero == code, label) if expr is None else expr.when(genero == code, label)
    return expr.otherwise(rules.gender_other)


def age_at(birth: Column, cutoff: Column) -> Column:
    """Calendar years between the dates, counting year boundaries, not birthdays."""
    return (F.year(cutoff) - F.year(birth)).cast("long")


def age_band(age: Column, rules: RosterRules) -> Column:
    """Published age-band label; negative ages fall in the lowest band, NULL is unknown."""
    from rosterflow.config import AGE_BAND_UNKNOWN

    expr = F.when(age.isNull(), AGE_BAND_UNKNOWN)
    for lo, hi, label in rules.age_bands():
        if hi is None:
            expr = expr.otherwise(label)
        else:
            expr = expr.when(age < hi, label)
    return expr


def scope_flag(name: Column, scope_names: Sequence[str]) -> Column:
    """'SI' when the centre name is exactly one of the scope names, else 'NO'."""
    return F.when(name.isin(*scope_names), "SI").otherwise("NO")
