"""Column masking functions. :func:`onefold.operators.masking.masked_view` selects which one to apply."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Replacement values for masked data, and the characters that mask_initials hides by default.
MASKED_TEXT = "***MASKED***"
MASKED_NUMBER = 0
MASKED_DATE = "1900-01-01"
MASKED_TIMESTAMP = "1900-01-01 00:00:00"
MASKED_CHARS_PATTERN = "[a-z0-9]"


def mask_string() -> Column:
    """Return a constant string mask. Like all constant masks, it also hides whether a value is null."""
    return F.lit(MASKED_TEXT)


def mask_number(data_type: DataType | str = "bigint") -> Column:
    """Return a constant zero mask, cast to ``data_type``."""
    return F.lit(MASKED_NUMBER).cast(data_type)


def mask_date() -> Column:
    """Return a constant date mask."""
    return F.lit(MASKED_DATE).cast("date")


def mask_timestamp(data_type: DataType | str = "timestamp_ntz") -> Column:
    """Return a timestamp mask with a constant wall-clock time."""
    return F.lit(MASKED_TIMESTAMP).cast(data_type)


def mask_initials(column: Column, pattern: str = MASKED_CHARS_PATTERN) -> Column:
    r"""Title-case the text and replace ``pattern`` matches with ``*``: ``tava RELLIK`` becomes ``T*** R*****``.

    Only spaces delimit words. The default pattern leaves non-ASCII letters unmasked; use ``[\p{Ll}\p{Lo}\d]``
    to mask those too.
    """
    return F.regexp_replace(F.initcap(column), pattern, "*")


def mask_keep_length(column: Column, data_type: DataType | str = "bigint") -> Column:
    """Replace all but the first and last characters of a number with zeros: 52345678917 becomes 50000000007.

    Values with one or two characters become the first character followed by a zero. Returns null if the
    result does not fit in ``data_type``.
    """
    digits = column.cast("string")
    first_char = F.substring(digits, 1, 1)
    zeros = F.repeat(F.lit("0"), F.length(digits) - 2)
    suffix = F.when(
        F.length(digits) > 2, F.concat(zeros, F.substring(digits, -1, 1))
    ).otherwise("0")
    return F.concat(first_char, suffix).try_cast(data_type)
