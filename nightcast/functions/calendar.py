"""Calendar features of the occupancy date, as SQL expressions keyed by column name.

``wday`` starts on Sunday. ``week`` counts seven-day blocks from 1 January and is not the ISO week.
Calendar libraries disagree on ``mday7`` and ``mweek``, so they are defined explicitly: ``mday7`` increments on the
7th, 14th, 21st and 28th, and ``mweek`` is the calendar week of the month, with weeks starting on Sunday.
"""

from pyspark.sql import DataFrame

_WEEK_OF_YEAR_SQL = "((dayofyear(occupancy_date) - 1) div 7 + 1)"
_CALENDAR_EXPRESSIONS = {
    "year": "year(occupancy_date)",
    "half": "(month(occupancy_date) + 5) div 6",
    "quarter": "quarter(occupancy_date)",
    "month": "month(occupancy_date)",
    "day": "day(occupancy_date)",
    "mday": "day(occupancy_date)",
    "qday": "datediff(occupancy_date, trunc(occupancy_date, 'quarter')) + 1",
    "yday": "dayofyear(occupancy_date)",
    "wday": "dayofweek(occupancy_date)",
    "week": _WEEK_OF_YEAR_SQL,
    "week2": f"{_WEEK_OF_YEAR_SQL} % 2",
    "week3": f"{_WEEK_OF_YEAR_SQL} % 3",
    "week4": f"{_WEEK_OF_YEAR_SQL} % 4",
    "mday7": "day(occupancy_date) div 7 + 1",
    "mweek": "(day(occupancy_date) + dayofweek(trunc(occupancy_date, 'month')) - 2) div 7 + 1",
}

CALENDAR_FEATURES = {
    f"occupancy_date_{name}": f"({expr})"
    for name, expr in _CALENDAR_EXPRESSIONS.items()
}


def add_calendar_features(df: DataFrame) -> DataFrame:
    """Add calendar feature columns derived from ``occupancy_date``."""
    return df.selectExpr(
        "*", *(f"int({expr}) AS {name}" for name, expr in CALENDAR_FEATURES.items())
    )
