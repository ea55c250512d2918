"""Strict parsers for the feeds' text values.

The feeds carry every value as text.  Malformed values become NULL rather
than failing the job, which matters with ANSI mode on: a plain cast or
``to_timestamp`` raises on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed timestamp layout: day-first, 24-hour clock, whole seconds.
TIMESTAMP_FORMAT = "dd/MM/yyyy HH:mm:ss"
TIMESTAMP_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# A plain decimal number: optional sign, digits with at most one dot, at least one digit.
DECIMAL_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White-space characters stripped around numbers: space, tab, LF, VT, FF, CR.
WHITE_SPACE = " \t\n\u000b\f\r"


def strip_space(c) -> Column:
    """Remove leading and trailing white space (space, tab, line breaks, form feeds)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def parse_timestamp(c, fmt: str = TIMESTAMP_FORMAT, shape: str = TIMESTAMP_SHAPE) -> Column:
    """Parse day-first timestamp text; anything not exactly in shape, or not a real
    date and time (31 February, hour 24), gives NULL.  The wall-clock value is read
    in the session time zone, which jobs pin to UTC."""
    c = _col(c)
    return F.when(c.rlike(shape), F.try_to_timestamp(c, F.lit(fmt)))


def parse_decimal_comma(c) -> Column:
    """Read a number written with a decimal comma (``12,5``) as a double.

    Commas become dots and surrounding white space is ignored; what remains must
    be a plain decimal number, otherwise NULL (``1.234,5`` has two dots)."""
    return decimal_from_stripped(comma_to_dot_stripped(c))


def comma_to_dot_stripped(c) -> Column:
    """Text with every comma made a dot and surrounding white space removed."""
    return strip_space(F.replace(_col(c), F.lit(","), F.lit(".")))


def parse_lenient_int(c) -> Column:
    """Read count text as an int, truncating any decimal part toward zero.

    ``2.9`` gives 2, ``-2.9`` gives -2 and ``.5`` gives 0; commas, exponents and
    values outside the int range give NULL."""
    t = strip_space(_col(c))
    return lenient_int_from_stripped(t)


def lenient_int_from_stripped(t: Column) -> Column:
    """``parse_lenient_int`` of text already stripped of surrounding white space."""
    return F.when(
        t.rlike(DECIMAL_SHAPE),
        F.when(t.rlike(r"^[+-]?\."), F.lit(0)).otherwise(F.regexp_replace(t, r"\..*$", "").try_cast("int")))


def decimal_from_stripped(t: Column) -> Column:
    """``parse_decimal_comma`` of text whose commas are dots and spaces are stripped."""
    return F.when(t.rlike(DECIMAL_SHAPE), t.try_cast("double"))
