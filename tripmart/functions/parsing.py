"""Parsing of text columns that carry numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A zone id: ASCII digits, optionally surrounded by white space.
ZONE_ID_PATTERN = r"^\s*([0-9]+)\s*$"
# An amount: optional minus sign, digits, optionally a point and digits.
AMOUNT_PATTERN = r"^\s*(-?[0-9]+(\.[0-9]+)?)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_zone_id(c: Column | str) -> Column:
    """The trimmed digit-only id as a bigint; NULL for anything else.

    '17', ' 17' -> 17; '', 'n/a', '7.0', NULL -> NULL. try_cast keeps an absurdly
    long digit run from failing the job.
    """
    digits = F.regexp_extract(_col(c), ZONE_ID_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def parse_amount(c: Column | str) -> Column:
    """A money amount held as text, as a double; NULL unless it is a plain decimal."""
    text = F.regexp_extract(_col(c), AMOUNT_PATTERN, 1)
    return F.when(text != "", text.try_cast("double"))
