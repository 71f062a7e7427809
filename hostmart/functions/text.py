"""Column helpers for missing values, flags, name normalisation and hash keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    lit,
    lower,
    md5,
    trim,
    when,
)

from hostmart.schema import MISSING

UNKNOWN = "unknown"


def is_not_missing(column: str) -> Column:
    """Return whether the column differs from the missing-value sentinel."""
    return col(column) != MISSING


def if_missing(column: str, default: object, otherwise: Column | None = None) -> Column:
    """Return `default` for the missing-value sentinel, else `otherwise` if given or the original value."""
    text = col(column)
    return when(text == MISSING, lit(default)).otherwise(
        text if otherwise is None else otherwise
    )


def is_flag_true(flag: str) -> Column:
    """Return whether a t/f flag is exactly 't'."""
    return col(flag) == "t"


def normalise_name(column: str) -> Column:
    """Trim and lowercase a name."""
    return lower(trim(column))


def census_key(lga_code: str) -> Column:
    """Build the census table join key for an LGA code."""
    return concat(lit("LGA"), lga_code)


def surrogate_key(*columns: str) -> Column:
    """Build a deterministic surrogate key: the MD5 hex digest of the key columns joined by '-'."""
    return md5(concat_ws("-", *columns))


def fingerprint(*columns: str) -> Column:
    """Hash non-null string columns into a 32-byte SHA-256 digest for row equality checks."""
    # The byte 0xFF never occurs in UTF-8, so it is an unambiguous column delimiter.
    concat_args = ", X'FF', ".join(f"binary(`{name}`)" for name in columns)
    return expr(f"unhex(sha2(concat({concat_args}), 256))")
