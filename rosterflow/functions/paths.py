"""Period and file name of a landing path."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two ways a parent folder names a period.
_MONTH_FIRST = r"^[0-9]{6}\z"
_YEAR_FIRST = r"^[0-9]{4}-[0-9]{2}\z"


def base_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    """Name of the folder a path's file lies in; '' if the path names none."""
    return F.substring_index(F.substring_index(F.concat(F.lit("/"), path), "/", -2), "/", 1)


def period_from_path(path: Column, fallback_year: int) -> tuple[Column, Column]:
    """(anio, mes) named by a landing file's parent folder.

    ``MMYYYY`` gives month then year and ``YYYY-MM`` year then month, neither
    validated; any other folder gives ``fallback_year`` and month 0.
    """

    folder = parent_folder(path)
    month_first, year_first = folder.rlike(_MONTH_FIRST), folder.rlike(_YEAR_FIRST)
    anio = F.when(month_first, F.substring(folder, 3, 4)).when(year_first, F.substring(folder, 1, 4)).cast("int")
    mes = F.when(month_first, F.substring(folder, 1, 2)).when(year_first, F.substring(folder, 6, 2)).cast("int")
    return F.coalesce(anio, F.lit(fallback_year)), F.coalesce(mes, F.lit(0))


def period_label(anio: Column, mes: Column) -> Column:
    """'YYYY-MM' with a four-digit year and two-digit month."""
    return F.format_string("%04d-%02d", anio, mes)


def month_index(anio: Column, mes: Column) -> Column:
    """Months since year 0, so that consecutive calendar months differ by one."""
    return anio * 12 + (mes - 1)


def month_start(index: Column) -> Column:
    """First day of the month with the given month index."""
    return F.make_date(F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"), F.lit(1))
