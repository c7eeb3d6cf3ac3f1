"""Cleaning of free-text roster values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode space separators (category Zs): space, no-break space, ogham
# space mark, en quad through hair space, narrow no-break space, medium
# mathematical space and ideographic space.  Tabs and line breaks are not Zs.
SPACE_SEPARATORS = "\u0020\u00a0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u202f\u205f\u3000"

# The same set as a regular expression character class.
EDGE_SPACES = r"^\p{Zs}+|\p{Zs}+$"


def strip_edge_spaces(value: Column) -> Column:
    """Remove leading and trailing space separators (a character-set trim, no regex)."""
    return F.trim(value, F.lit(SPACE_SEPARATORS))


def strip_column_spaces(name: str) -> Column:
    """:func:`strip_edge_spaces` of a column, which is faster for ASCII text.

    Such text can only have plain spaces at its edges, so these aren't compared with the whole set.  The column is used
    several times and should therefore not be an expression of the same projection.
    """
    value = F.col(name)
    return F.when(F.octet_length(value) == F.char_length(value), F.trim(value)).otherwise(strip_edge_spaces(value))


def normalize_text(value: Column) -> Column:
    """Upper case, then drop edge space separators; inner spaces, tabs and accents stay."""
    return strip_edge_spaces(F.upper(value))


def null_if_token(value: Column, tokens: tuple[str, ...]) -> Column:
    """NULL when the value is exactly one of the reader's null tokens ('' and 'NA')."""
    return F.when(value.isin(*tokens), F.lit(None).cast("string")).otherwise(value)
