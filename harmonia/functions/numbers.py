"""Lenient numeric parsing of answers that may be stored as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal numeral: outer white space, optional sign, digits, optional fraction.
DECIMAL_NUMERAL = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"


def integer_part(c: Column) -> Column:
    """Integer part of a decimal numeral as BIGINT; NULL for anything else.

    A numeral beyond 64 bits counts as the nearest BIGINT, so it stays the
    very large or very small number that it is.

    ``'24.5'`` gives 24, ``' -3 '`` gives -3, ``'NA'``, ``'1e+05'`` and NULL
    give NULL.  Numeric input columns are cast to text first, so the rule is
    the same whatever type a CSV reader inferred.
    """
    text = c.cast("string")
    digits = F.regexp_extract(text, DECIMAL_NUMERAL, 1)
    nearest = F.when(digits.startswith("-"), F.lit(-(2**63))).otherwise(F.lit(2**63 - 1))
    return F.when(text.rlike(DECIMAL_NUMERAL), F.coalesce(digits.try_cast("bigint"), nearest))


def is_whole_number_text(c: Column) -> Column:
    """True when the text is a plain whole number such as ``'7'``."""
    return c.rlike(r"^[0-9]+$")
