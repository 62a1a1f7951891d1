"""Column-level helpers (no Python UDFs): NaN handling, keys, times, formats."""

from vitalspark.functions.scalar import (
    canonical_methods,
    event_time,
    format_number,
    metric_key,
    methods_from_flags,
    micros_between,
    nan_to_null,
    round3,
    timestamp_text,
)

__all__ = [
    "canonical_methods",
    "event_time",
    "format_number",
    "metric_key",
    "methods_from_flags",
    "micros_between",
    "nan_to_null",
    "round3",
    "timestamp_text",
]
