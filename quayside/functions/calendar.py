"""Calendar attributes as text, the way the calendar dimension stores them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_text(year) -> Column:
    """Four-digit year text from an int year."""
    return F.lpad(F.col(year).cast("string") if isinstance(year, str) else year.cast("string"), 4, "0")


def month_text(month) -> Column:
    """Two-digit month text from an int month."""
    return F.lpad(F.col(month).cast("string") if isinstance(month, str) else month.cast("string"), 2, "0")


def calendar_columns(day) -> dict[str, Column]:
    """ano, mes, dia, ano_mes and trimestre (``yyyy-Q``, quarter unpadded) of a date."""
    d = F.col(day) if isinstance(day, str) else day
    return {
        "ano": F.date_format(d, "yyyy"),
        "mes": F.date_format(d, "MM"),
        "dia": F.date_format(d, "dd"),
        "ano_mes": F.date_format(d, "yyyy-MM"),
        "trimestre": F.concat(F.date_format(d, "yyyy"), F.lit("-"), F.quarter(d).cast("string")),
    }


def month_index(year, month) -> Column:
    """Months since year 0: consecutive months differ by one, the same month a year apart by 12."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return y.cast("int") * 12 + m.cast("int")
