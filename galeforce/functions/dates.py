"""Date parsing for the text formats the extracts and publications use.

* Rail departure dates: ``dd-MON-yy`` with the month in any case; two-digit years at or above a
  pivot (70) are 19xx, below it 20xx.
* Rail event times: ``dd-MON-yyyy HH:MM``.
* Call dates: ``d/m/yyyy`` with one- or two-digit day and month, or a spreadsheet day serial
  (days after 1899-12-30).

All parsers return null for text that does not form a real calendar date; none raises.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from galeforce.functions.text import col_of

# English three-letter month abbreviations, January first.
MONTH_ABBREVIATIONS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]

# Spreadsheet day serials count days from this date (serial 44864 is 2022-10-30).
SERIAL_EPOCH = "1899-12-30"

RAIL_DATE = r"^([0-9]{2})-([A-Za-z]{3})-([0-9]{2})\z"
RAIL_DATETIME = r"^([0-9]{2})-([A-Za-z]{3})-([0-9]{4}) ([0-9]{2}):([0-9]{2})\z"
DAY_MONTH_YEAR = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
DAY_SERIAL = r"^[0-9]+\z"
SHORT_SERIAL = r"^[0-9]{1,6}\z"
LAST_SERIAL = 2_958_465  # 9999-12-31, the last day that dates written with four-digit years can name


def month_number(abbrev: Column) -> Column:
    """Month 1-12 of an English three-letter month abbreviation in any case, else null."""
    months = F.create_map(*[x for i, m in enumerate(MONTH_ABBREVIATIONS) for x in (F.lit(m), F.lit(i + 1))])
    return F.try_element_at(months, F.upper(abbrev))


def parse_rail_date(c: Column | str, pivot: int = 70) -> Column:
    """Parse ``dd-MON-yy``; years ``pivot``-99 mean 19xx and 00-(pivot-1) mean 20xx.

    The fixed-width parts are cut out and assembled into a date; a day that does not exist in its
    month (``31-FEB-25``, ``00-JAN-00``) gives null. No time zone is involved.
    """
    c = col_of(c)
    yy = F.substring(c, 8, 2).try_cast("int")
    year = F.when(yy >= pivot, yy + 1900).otherwise(yy + 2000)
    day = F.substring(c, 1, 2).try_cast("int")
    midnight = F.try_make_timestamp_ntz(year, month_number(F.substring(c, 4, 3)), day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(c.rlike(RAIL_DATE), midnight.cast("date"))


def parse_rail_datetime(c: Column | str) -> Column:
    """Parse ``dd-MON-yyyy HH:MM`` (month in any case) to a timestamp without time zone, else null."""
    c = col_of(c)

    def part(pos: int, length: int) -> Column:
        return F.substring(c, pos, length).try_cast("int")

    month = month_number(F.substring(c, 4, 3))
    stamp = F.try_make_timestamp_ntz(part(8, 4), month, part(1, 2), part(13, 2), part(16, 2), F.lit(0))
    return F.when(c.rlike(RAIL_DATETIME), stamp)


def parse_day_month_year(c: Column | str) -> Column:
    """Parse ``d/m/yyyy`` with one- or two-digit day and month, else null."""
    c = col_of(c)
    parts = F.split(c, "/")
    stamp = F.try_make_timestamp_ntz(
        parts[2].try_cast("int"), parts[1].try_cast("int"), parts[0].try_cast("int"), F.lit(0), F.lit(0), F.lit(0)
    )
    return F.when(c.rlike(DAY_MONTH_YEAR), stamp.cast("date"))


def parse_day_serial(c: Column | str) -> Column:
    """A whole number as days after 1899-12-30, else null; so is a number of days beyond the year 9999."""
    c = col_of(c)
    days = c.try_cast("int")
    return F.when(c.rlike(DAY_SERIAL) & (days <= LAST_SERIAL), F.date_add(F.lit(SERIAL_EPOCH).cast("date"), days))


def parse_call_date(c: Column | str) -> Column:
    """A call date: ``d/m/yyyy`` or a spreadsheet day serial, else null."""
    c = col_of(c)
    return F.coalesce(parse_day_month_year(c), parse_day_serial(c))


def call_date_form(c: Column | str) -> Column:
    """``dmy``, ``serial`` (one to six digits) or ``invalid`` for a raw call date text."""
    c = col_of(c)
    return (
        F.when(parse_day_month_year(c).isNotNull(), F.lit("dmy"))
        .when(c.rlike(SHORT_SERIAL), F.lit("serial"))
        .otherwise(F.lit("invalid"))
    )


def month_label(year: Column, month: Column) -> Column:
    """Unpadded ``year-month`` label, e.g. ``2026-1``."""
    return F.concat_ws("-", year.cast("string"), month.cast("string"))


def day_label(year: Column, month: Column, day: Column) -> Column:
    """Unpadded ``year-month-day`` label, e.g. ``2026-1-8``."""
    return F.concat_ws("-", year.cast("string"), month.cast("string"), day.cast("string"))
