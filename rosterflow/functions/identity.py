"""National ID rules: person identifier, ID body and the modulo-11 check digit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def person_id(run: Column, dv: Column) -> Column:
    """ID followed by check digit, keeping only digits and the letter K (either case)."""
    return F.regexp_replace(F.concat(run, dv), "[^0-9Kk]", "")


def id_body(run: Column) -> Column:
    """Digits of the ID before any appended '-check digit'."""
    return F.regexp_replace(F.split(run, "-", 2).getItem(0), "[^0-9]", "")


def id_body_unpadded(run: Column) -> Column:
    """ID body without leading zeros, to relate IDs written with and without them."""
    return F.regexp_replace(id_body(run), "^0+", "")


def expected_check_digit(body: Column) -> Column:
    """Modulo-11 check digit of a digit string: weights 2..7 repeating from the right.

    11 - (sum mod 11) gives the digit, with 11 written '0' and 10 written 'K'.
    NULL for an empty body.
    """
    digits = F.split(F.reverse(body), "")
    total = F.aggregate(
        F.transform(digits, lambda d, i: d.cast("int") * ((i % 6) + 2)),
        F.lit(0).cast("long"),
        lambda acc, x: acc + x,
    )
    r = F.lit(11) - (total % 11)
    digit = F.when(r == 11, "0").when(r == 10, "K").otherwise(r.cast("string"))
    return F.when(F.length(body) > 0, digit)


# Ways an ID can be written, checked in this order; the first match wins.
ID_FORMATS: tuple[tuple[str, str], ...] = (
    ("blank", "empty once all whitespace is removed"),
    ("padded", "leading or trailing whitespace"),
    ("with_dv", "ends in '-' and a digit or K"),
    ("dotted", "contains '.'"),
    ("leading_zero", "starts with '0'"),
    ("plain", "digits only"),
    ("other", "anything else"),
)


# Any whitespace: ASCII controls such as tab and line break, and every Unicode
# separator, the no-break space included.
WHITESPACE = r"[\s\p{Z}]"


def id_format(raw_run: Column) -> Column:
    """Category of how a raw, uncleaned ID is written (see ID_FORMATS)."""
    value = F.coalesce(raw_run, F.lit(""))
    return (
        F.when(F.regexp_replace(value, WHITESPACE, "") == "", "blank")
        .when(value.rlike(f"^{WHITESPACE}|{WHITESPACE}$"), "padded")
        .when(value.rlike(r"-[0-9Kk]$"), "with_dv")
        .when(value.contains("."), "dotted")
        .when(value.startswith("0"), "leading_zero")
        .when(value.rlike(r"^[0-9]+$"), "plain")
        .otherwise("other")
    )
