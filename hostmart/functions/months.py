"""Month key helpers. Models use MM/yyyy labels; the rest of the warehouse uses the first day of the month."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, make_date, substring, trunc

from hostmart.conventions import Conventions


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def format_month_label(date_column: str) -> Column:
    """Format a valid yyyy-MM-dd string as an MM/yyyy label."""
    return concat(substring(date_column, 6, 2), lit("/"), substring(date_column, 1, 4))


def parse_month_label(label: Column | str) -> Column:
    """Parse an MM/yyyy label into the first day of that month."""
    return make_date(
        substring(label, 4, 4).cast("int"), substring(label, 1, 2).cast("int"), lit(1)
    )


def month_sort_key(label: Column, conventions: Conventions) -> Column:
    """Return the key used to sort and compare MM/yyyy labels."""
    return parse_month_label(label) if conventions.calendar_months else label
