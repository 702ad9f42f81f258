"""Column expressions: everything here returns a ``Column`` and runs JVM-side."""

from shoplytics.functions.categories import category_digits, category_number
from shoplytics.functions.epoch import (
    epoch_seconds,
    epoch_text,
    utc_day,
    utc_hour_start,
    within_calendar,
)
from shoplytics.functions.payloads import payload_items

__all__ = [
    "category_digits",
    "category_number",
    "epoch_seconds",
    "epoch_text",
    "payload_items",
    "utc_day",
    "utc_hour_start",
    "within_calendar",
]
