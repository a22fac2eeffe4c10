"""Column -> Column building blocks: calendar attributes, trip measures, text parsing."""

from tripmart.functions.calendar import (
    calendar_attributes,
    day_name,
    fiscal_quarter,
    is_holiday,
    is_weekend,
    month_name,
    time_key,
    time_period,
    year_month,
)
from tripmart.functions.measures import (
    cost_per_mile,
    round_half_up,
    speed_mph,
    tip_percentage,
    trip_duration_minutes,
)
from tripmart.functions.parsing import parse_amount, parse_zone_id

__all__ = [
    "calendar_attributes", "day_name", "fiscal_quarter", "is_holiday", "is_weekend",
    "month_name", "time_key", "time_period", "year_month", "cost_per_mile",
    "round_half_up", "speed_mph", "tip_percentage", "trip_duration_minutes",
    "parse_amount", "parse_zone_id",
]
