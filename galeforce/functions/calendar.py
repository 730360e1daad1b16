"""The railway's four-weekly reporting calendar.

A financial year starts on 1 April. Periods 1 to 12 are consecutive 28-day blocks from that day,
and period 13 runs from the end of period 12 to 31 March. Periods are labelled like
``2024/25_P07``. A period's ordinal (``13 * start_year + period - 1``) counts periods across years.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from galeforce.functions.text import col_of

PERIOD_DAYS = 28
PERIODS_PER_YEAR = 13
PERIOD_LABEL = r"^([0-9]{4})/([0-9]{2})_P([0-9]{2})\z"


def financial_year_start(d: Column | str) -> Column:
    """Calendar year in which the date's financial year began."""
    d = col_of(d)
    return F.when(F.month(d) >= 4, F.year(d)).otherwise(F.year(d) - 1)


def _year_start_date(fy: Column) -> Column:
    return F.make_date(fy, F.lit(4), F.lit(1))


def financial_period_number(d: Column | str) -> Column:
    """Period 1-13 of the date within its financial year."""
    d = col_of(d)
    offset = F.datediff(d, _year_start_date(financial_year_start(d)))
    return F.least(F.floor(offset / PERIOD_DAYS).cast("int") + 1, F.lit(PERIODS_PER_YEAR))


def financial_period_label(d: Column | str) -> Column:
    """Label such as ``2024/25_P07`` of the period containing the date."""
    fy = financial_year_start(d)
    return F.format_string("%d/%02d_P%02d", fy, (fy + 1) % 100, financial_period_number(d))


def financial_period_ordinal(d: Column | str) -> Column:
    """Ordinal of the period containing the date; consecutive periods differ by one."""
    return financial_year_start(d) * PERIODS_PER_YEAR + financial_period_number(d) - 1


def label_ordinal(label: Column | str) -> Column:
    """Ordinal of a period label such as ``2024/25_P07``; null when the label is malformed."""
    label = col_of(label)
    fy = F.regexp_extract(label, PERIOD_LABEL, 1).try_cast("int")
    period = F.regexp_extract(label, PERIOD_LABEL, 3).try_cast("int")
    ok = label.rlike(PERIOD_LABEL) & period.between(1, PERIODS_PER_YEAR)
    return F.when(ok, fy * PERIODS_PER_YEAR + period - 1)


def financial_period_start(d: Column | str) -> Column:
    fy = financial_year_start(d)
    return F.date_add(_year_start_date(fy), (financial_period_number(d) - 1) * PERIOD_DAYS)


def financial_period_end(d: Column | str) -> Column:
    fy = financial_year_start(d)
    n = financial_period_number(d)
    return F.when(n == PERIODS_PER_YEAR, F.make_date(fy + 1, F.lit(3), F.lit(31))).otherwise(
        F.date_add(_year_start_date(fy), n * PERIOD_DAYS - 1)
    )
