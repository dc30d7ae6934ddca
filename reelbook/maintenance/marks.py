"""Encode timestamps as integer watermarks, which tables store as batch numbers to track progress through a feed."""

from datetime import datetime, timedelta

from reelbook.functions.times import TimestampLike

TICK = timedelta(microseconds=1)


def to_watermark(timestamp: TimestampLike) -> int:
    """Convert a timestamp to a non-negative, order-preserving watermark: microseconds since `datetime.min`."""
    return (datetime.fromisoformat(str(timestamp)) - datetime.min) // TICK


def from_watermark(watermark: int) -> datetime:
    """Convert a watermark back to a timestamp. Watermark 0 is `datetime.min`."""
    return datetime.min + watermark * TICK
