"""Column expressions shared by every job: text checks, date parsing, labels and calendars."""

from galeforce.functions.calendar import (
    financial_period_end,
    financial_period_label,
    financial_period_number,
    financial_period_ordinal,
    financial_period_start,
    label_ordinal,
)
from galeforce.functions.dates import (
    call_date_form,
    day_label,
    month_label,
    parse_call_date,
    parse_day_month_year,
    parse_day_serial,
    parse_rail_date,
    parse_rail_datetime,
)
from galeforce.functions.text import (
    blank_to_null,
    decimal_or_null,
    is_all_digits,
    is_blank,
    is_plain_decimal,
    trimmed_code_number,
    unsigned_int_or_null,
)

__all__ = [
    "blank_to_null",
    "call_date_form",
    "day_label",
    "decimal_or_null",
    "financial_period_end",
    "financial_period_label",
    "financial_period_number",
    "financial_period_ordinal",
    "financial_period_start",
    "is_all_digits",
    "is_blank",
    "is_plain_decimal",
    "label_ordinal",
    "month_label",
    "parse_call_date",
    "parse_day_month_year",
    "parse_day_serial",
    "parse_rail_date",
    "parse_rail_datetime",
    "trimmed_code_number",
    "unsigned_int_or_null",
]
