"""Raw layer to cleaned layer: header aliases, text cleaning, date parsing, ID check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.config import DEFAULT_RULES, SILVER_COLUMNS, RosterRules
from rosterflow.functions.dates import parse_trimmed_date
from rosterflow.functions.text import strip_column_spaces


def _alias_value(df: DataFrame, aliases: tuple[str, ...]) -> Column | None:
    present = [a for a in aliases if a in df.columns]
    if not present:
        return None
    return F.coalesce(*[F.col(a).cast("string") for a in present])


def coalesce_aliases(raw: DataFrame, rules: RosterRules = DEFAULT_RULES) -> DataFrame:
    """Nine canonical fields, each from the first alias with a value, copied unchanged.

    ``raw`` is the raw layer, where empty fields are NULL.  A value of spaces counts as present and hides later aliases.  With no
    value, dates are NULL and the other fields ''.
    """
    cols = []
    for name, aliases in rules.aliases:
        value = _alias_value(raw, aliases)
        default = F.lit(None).cast("string") if name in rules.date_fields else F.lit("")
        cols.append((F.coalesce(value, default) if value is not None else default).alias(name))
    return raw.select(*cols, "anio", "mes", "source_file")


def clean_fields(aliased: DataFrame, rules: RosterRules = DEFAULT_RULES) -> DataFrame:
    """Clean the canonical fields of :func:`coalesce_aliases` output, keeping every row.

    Date text is edge-trimmed in its own projection so that the parser's
    several references to it reuse one trimmed value.
    """
    trimmed = aliased.select(
        *[
            (strip_column_spaces(n) if n in rules.date_fields else F.upper(strip_column_spaces(n))).alias(n)
            for n in rules.canonical_fields
        ],
        "anio",
        "mes",
        "source_file",
    )
    cols = [parse_trimmed_date(F.col(n)).alias(n) if n in rules.date_fields else F.col(n) for n in rules.canonical_fields]
    return trimmed.select(*cols, "anio", "mes", "source_file")


def conform(raw: DataFrame, rules: RosterRules = DEFAULT_RULES) -> DataFrame:
    """The twelve-column cleaned layer: aliases resolved, text cleaned, dates parsed.

    Rows whose cleaned ID is '' are dropped; NOTA and other columns are not kept.
    """
    cleaned = clean_fields(coalesce_aliases(raw, rules), rules)
    return cleaned.where(F.col(rules.canonical_fields[0]) != "").select(*SILVER_COLUMNS)


def blank_id_rows(raw: DataFrame, rules: RosterRules = DEFAULT_RULES) -> DataFrame:
    """Raw rows the cleaned layer drops because their cleaned ID is ''."""
    cleaned = clean_fields(coalesce_aliases(raw, rules), rules)
    return cleaned.where(F.col(rules.canonical_fields[0]) == "")
