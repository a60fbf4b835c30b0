"""Column expressions shared by the operators: clocks, calendars and price math."""

from .clocks import (
    CLOSED_HOURS,
    NEW_YORK,
    ZONE_TZ,
    calendar_fields,
    clock_to_utc,
    epoch_micros,
    exists_on_clock,
    format_minute,
    parse_minute,
    quarter_label,
    session_status,
    shift_minutes,
    shift_years,
    truncate_ntz,
    utc_to_clock,
    weekday,
)
from .prices import (
    contract_label,
    number_of_contract,
    percent_change,
    price_math,
    ratio_return,
    relative_range,
    row_mean,
    series_of_contract,
    zone_of_series,
)

__all__ = [
    "CLOSED_HOURS",
    "NEW_YORK",
    "ZONE_TZ",
    "calendar_fields",
    "clock_to_utc",
    "contract_label",
    "epoch_micros",
    "exists_on_clock",
    "format_minute",
    "number_of_contract",
    "parse_minute",
    "percent_change",
    "price_math",
    "quarter_label",
    "ratio_return",
    "relative_range",
    "row_mean",
    "series_of_contract",
    "session_status",
    "shift_minutes",
    "shift_years",
    "truncate_ntz",
    "utc_to_clock",
    "weekday",
    "zone_of_series",
]
