"""Count the points inside intervals without a range join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from gamekin.operators.skew import add_running_total
from gamekin.sources.workspace import materialize

# Sort order for events at the same instant, which makes both interval bounds inclusive.
_START, _POINT, _END = range(3)


def count_points(intervals: DataFrame, points: DataFrame, key: str) -> DataFrame:
    """Count the points with a matching `key` between each interval's `start` and `end`, inclusive.

    Returns the interval `id`, `n_points` and the earliest point as `first_at`. Interval bounds and
    points (`at`) are merged into one timeline per key. The count is the difference between the
    running totals at the two bounds, so the work stays linear however many intervals overlap.
    """
    events = materialize(
        points.groupBy(key, "at")
        .agg(lit(_POINT).alias("tick"), count("*").alias("n"), lit(None).alias("id"))
        .union(intervals.select(key, "start", lit(_START), lit(0), "id"))
        .union(intervals.select(key, "end", lit(_END), lit(0), "id"))
    )
    events = materialize(
        add_running_total(events, [key], ["at", "tick", "id"], col("n"), "seen")
    )
    is_point = col("tick") == _POINT
    points_before = (col("seen") - col("n")).alias("before")
    next_point = events.where(is_point).select(key, points_before, "at")
    return (
        events.where(~is_point)
        .groupBy(key, "id")
        .agg(
            F.min("seen").alias("before"),
            (F.max("seen") - F.min("seen")).alias("n_points"),
        )
        .join(next_point, [key, "before"], "left")
        .select(
            "id", "n_points", when(col("n_points") > 0, col("at")).alias("first_at")
        )
    )
