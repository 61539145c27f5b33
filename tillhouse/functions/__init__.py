"""Column expressions used across the warehouse jobs."""

from tillhouse.functions.dates import (
    date_key_of, day_name, from_date_key, is_calendar_day_key, month_name, sunday_based_day,
)
from tillhouse.functions.numbers import exact_amount, parse_population, percent_change, round_div
from tillhouse.functions.text import title_case

__all__ = [
    "date_key_of", "day_name", "from_date_key", "is_calendar_day_key", "month_name",
    "sunday_based_day", "exact_amount", "parse_population", "percent_change", "round_div",
    "title_case",
]
