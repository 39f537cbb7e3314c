"""Data-quality checks on trip records, in the order they are reported.

Each check is a predicate that is never NULL.  ``unknown_zone`` needs the zone
lookup: the caller provides the boolean columns ``_pu_known`` and
``_do_known``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martflow.functions.calendar import utc_date
from martflow.functions.trips import SPAN_END, SPAN_START, parts_sum

EXCESS_MILES = 500
# Totals are in dollars and cents: a difference of 1.5 cents or more is a mismatch.
MISMATCH_TOLERANCE = 0.015

CHECK_NAMES = [
    "pickup_out_of_span",
    "dropoff_before_pickup",
    "null_distance_or_total",
    "zero_distance",
    "excess_distance",
    "negative_total",
    "total_mismatch",
    "unknown_zone",
]


def _never_null(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def trip_checks() -> list[tuple[str, Column]]:
    """(name, predicate) for each check, in reporting order."""
    pickup_date = utc_date(F.col("tpep_pickup_datetime"))
    distance, total = F.col("trip_distance"), F.col("total_amount")
    conditions = [
        ~pickup_date.between(F.lit(SPAN_START), F.lit(SPAN_END)),
        F.col("tpep_dropoff_datetime") < F.col("tpep_pickup_datetime"),
        distance.isNull() | total.isNull(),
        distance == 0,
        distance > EXCESS_MILES,
        total < 0,
        F.abs(total - parts_sum()) >= MISMATCH_TOLERANCE,
        ~(F.col("_pu_known") & F.col("_do_known")),
    ]
    return [(name, _never_null(cond)) for name, cond in zip(CHECK_NAMES, conditions)]


def first_failed_check() -> Column:
    """Name of the first failed check, NULL when the trip passes all of them."""
    result = F.lit(None).cast("string")
    for name, cond in reversed(trip_checks()):
        result = F.when(cond, F.lit(name)).otherwise(result)
    return result
