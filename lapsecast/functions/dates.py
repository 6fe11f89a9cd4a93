"""Date parsing and arithmetic for license records."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    datediff,
    lit,
    lpad,
    raise_error,
    replace,
    substring_index,
    when,
)

from lapsecast.functions import ColumnOrName, as_column

# Month/day/year with no surrounding characters; the year has four digits (1900 to 2099) or two (20yy).
DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/(?:19|20)?[0-9]{2}\z"


def parse_date(text: ColumnOrName) -> Column:
    """Parse a month/day/year string. Other formats and invalid calendar dates become null."""
    text = as_column(text)
    year = lpad(substring_index(text, "/", -1), 4, "20")
    month_and_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    return when(
        text.rlike(DATE_PATTERN), concat_ws("-", year, month_and_day).try_cast("date")
    )


def parse_date_strictly(text: ColumnOrName) -> Column:
    """Like :func:`parse_date`, but fail the job on an invalid date. Null input returns null."""
    text = as_column(text)
    parse_error = raise_error(concat(lit("not a month/day/year date: "), text))
    return when(text.isNotNull(), coalesce(parse_date(text), parse_error))


def days_between_or_zero(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of days from ``start`` to ``end``, or 0 if either date is null."""
    return coalesce(datediff(end, start), lit(0))


def calendar_years_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the year of ``end`` minus the year of ``start``."""
    return F.year(end) - F.year(start)
