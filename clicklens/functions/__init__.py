"""Column expressions shared by the parsers (all built from Spark built-ins)."""

from clicklens.functions.text import finite_decimal, java_split, strict_int
from clicklens.functions.time import access_request_epoch, click_event_time, epoch_day, epoch_hour_start, utc_instant

__all__ = [
    "access_request_epoch",
    "click_event_time",
    "epoch_day",
    "epoch_hour_start",
    "finite_decimal",
    "java_split",
    "strict_int",
    "utc_instant",
]
