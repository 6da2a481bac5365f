"""Business rules for full occupancy, capping forecasts at capacity and report status colors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FULL_PERCENT = 100

# Occupancy rate thresholds at which the report changes from green to orange and from orange to red.
BUSY_RATE = 0.80
CRITICAL_RATE = 0.90


def round_half_even(value: Column) -> Column:
    """Round to the nearest whole number, with ties to even. Adding zero normalizes -0.0 to 0.0."""
    return F.rint(value) + 0.0


def to_yes_no(condition: Column) -> Column:
    """Map a boolean to ``Yes`` or ``No``, preserving nulls."""
    return F.when(condition, "Yes").when(~condition, "No")


def is_full(percent: Column) -> Column:
    """Return whether a published occupancy percentage is exactly 100. Values above 100 do not count as full."""
    return percent == FULL_PERCENT


def full_label(percent: Column) -> Column:
    """Return the classifier's target label: ``Yes`` if full, ``No`` if not, and null for a null percentage."""
    return to_yes_no(is_full(percent))


def cap_at_capacity(count: Column, capacity: Column) -> Column:
    """Cap ``count`` at ``capacity`` if the capacity is not null. Unlike with ``least``, a null count stays null."""
    return F.when(count > capacity, capacity).otherwise(count)


def capacity_kind(capacity_type: Column) -> Column:
    """Return ``Bed`` if the capacity type contains ``Bed``, otherwise ``Room``."""
    return F.when(capacity_type.contains("Bed"), "Bed").otherwise("Room")


def traffic_light(rate: Column) -> Column:
    """Return a report row's status color. A rate equal to a threshold gets the lower severity; null maps to red."""
    return (
        F.when(rate <= BUSY_RATE, "green")
        .when(rate <= CRITICAL_RATE, "orange")
        .otherwise("red")
    )


def marker_color(rate: Column) -> Column:
    """Return a map marker's color. A rate equal to a threshold gets the higher severity; null stays null."""
    return (
        F.when(rate >= CRITICAL_RATE, "red")
        .when(rate >= BUSY_RATE, "orange")
        .when(rate.isNotNull(), "green")
    )
