"""Strict parsers for listing string columns. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_replace, when

AMOUNT_TYPE = "decimal(10,2)"

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DAY_FIRST_DATE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_AMOUNT_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"


def iso_date(column: str) -> Column:
    """Parse a valid date in exact yyyy-MM-dd format, for years 0001 to 9999."""
    return _cast_if_matches(column, _ISO_DATE_PATTERN, "date")


def day_first_date(column: str) -> Column:
    """Parse a valid date in d/M/yyyy format, with optional zero padding."""
    year_first = regexp_replace(column, _DAY_FIRST_DATE_PATTERN, "$3-$2-$1")
    return when(col(column).rlike(_DAY_FIRST_DATE_PATTERN), year_first.try_cast("date"))


def whole_number(column: str) -> Column:
    """Parse a 32-bit integer with an optional sign, ignoring leading and trailing spaces."""
    return _cast_if_matches(column, _INTEGER_PATTERN, "int")


def amount(column: str) -> Column:
    """Parse a number with optional decimals, rounding half away from zero to cents."""
    return _cast_if_matches(column, _AMOUNT_PATTERN, AMOUNT_TYPE)


def nearest_int(column: str) -> Column:
    """Convert a number or numeric string to the nearest 32-bit integer, rounding half away from zero."""
    return F.round(col(column).try_cast("double")).try_cast("int")


def _cast_if_matches(column: str, pattern: str, data_type: str) -> Column:
    text = col(column)
    return when(text.rlike(pattern), text.try_cast(data_type))
