"""Parsing of dates written day-first or year-first.

Accepted layouts, in priority order: ``d/M/yyyy``, ``yyyy-M-d`` and
``d-M-yyyy``; day and month take one or two digits, the year exactly four,
and the whole (edge-trimmed) value must match.  Impossible dates, two-digit
years, time parts and anything else give NULL, never an error.

One pattern recognises the layouts and puts the parts in order; a cast then reads them and rejects impossible dates. The
value is used only once, so that a row's text isn't cleaned again for each use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterflow.functions.text import strip_edge_spaces

_DAY, _YEAR = "([0-9]{1,2})", "((?!0000)[0-9]{4})"

# Any other text matches the last branch, without parts.
LAYOUTS = rf"^(?:{_DAY}/{_DAY}/{_YEAR}|{_DAY}-{_DAY}-{_YEAR}|{_YEAR}-{_DAY}-{_DAY})\z|^[\s\S]*\z"
YEAR_FIRST = "$3$6$7-$2$5$8-$1$4$9"


def parse_trimmed_date(text: Column) -> Column:
    """DATE of an already edge-trimmed value (see module docstring)."""
    return F.regexp_replace(text, LAYOUTS, YEAR_FIRST).try_cast("date")


def parse_date(value: Column) -> Column:
    """DATE of a raw value in the first layout that matches it whole; NULL otherwise."""
    return parse_trimmed_date(strip_edge_spaces(value))
