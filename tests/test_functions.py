"""Tests for column expressions against hand-computed values. All malformed strings are synthetic."""

from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from nightcast.functions import aggregates, dates, occupancy, parsing, text
from nightcast.functions.calendar import add_calendar_features
from tests.building import nov_timestamp, nov_date
from tests.comparing import collect_sorted

# Maps each function to (input data type, {input: expected output}).
CASES = {
    occupancy.round_half_even: (
        "double",
        {0.5: 0, 1.5: 2, 2.5: 2, -2.5: -2, 2.51: 3, None: None},
    ),
    occupancy.full_label: ("double", {100: "Yes", 99.9: "No", 104: "No", None: None}),
    occupancy.capacity_kind: (
        "string",
        {"Counted by Bed": "Bed", "bed mats": "Room", None: "Room"},
    ),
    occupancy.traffic_light: (
        "double",
        {0.8: "green", 0.81: "orange", 0.9: "orange", 0.91: "red", None: "red"},
    ),
    occupancy.marker_color: (
        "double",
        {0.79: "green", 0.8: "orange", 0.89: "orange", 0.9: "red", None: None},
    ),
    text.percent_text: (
        "double",
        {
            0.93333: "93.34%",
            1: "100.00%",
            -0.00001: "0.00%",
            12.5: "1250.00%",
            None: None,
        },
    ),
    text.whole_percent_text: (
        "double",
        {0.93333: "93%", 0.125: "12%", 0.375: "38%", None: None},
    ),
    text.trim_white_space: (
        "string",
        {"\t a  b\xa0\n": "a  b", "\u3000": "", "é": "é", None: None},
    ),
    text.snake_case: (
        "string",
        {
            "OrganizationID": "organization_id",
            " Program  Id ": "program_id",
            "_id": "id",
            "2nd": "x2nd",
            "%": "x",
        },
    ),
    parsing.parse_number: (
        "string",
        {
            "12": 12,
            "-.5": -0.5,
            "1e2": 100,
            "n/a": None,
            "NaN": None,
            "inf": None,
            "1d": None,
            "": None,
        },
    ),
    parsing.parse_feed_date: (
        "string",
        {
            "2023-11-05": nov_date(5),
            "23-11-05": nov_date(5),
            "2023-02-30": None,
            "2023-11": None,
            "2023-11-05 x": None,
        },
    ),
    parsing.parse_instant: (
        "string",
        {
            "2023-11-04T23:00:00-04:00": nov_timestamp(5, 3),
            "2023-11-05T03:00:00Z": nov_timestamp(5, 3),
            "2023-11-05T03:00:00": None,
        },
    ),
    parsing.parse_epoch_millis: (
        "string",
        {
            "1700057100000": nov_timestamp(15, 14, 5),
            "17000571000000": None,
            "-1": None,
            "1\n": None,
            "soon": None,
        },
    ),
    dates.utc_date: (
        "timestamp",
        {
            nov_timestamp(5, 0): nov_date(5),
            nov_timestamp(5, 23, 59): nov_date(5),
            None: None,
        },
    ),
    dates.local_date: (
        "timestamp",
        {
            nov_timestamp(2, 3, 59): nov_date(1),
            nov_timestamp(2, 4): nov_date(2),
            nov_timestamp(15, 4): nov_date(14),
        },
    ),
    dates.weekday_label: (
        "date",
        {nov_date(12): "Sun", nov_date(15): "Wed", nov_date(18): "Sat", None: None},
    ),
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_scalar_function(make, function):
    data_type, expected = CASES[function]
    df = make.frame(f"value {data_type}", *((value,) for value in expected))
    assert dict(collect_sorted(df, "value", function(F.col("value")))) == expected


@pytest.mark.parametrize(
    "start", [datetime(2023, 3, 11, tzinfo=UTC), datetime(2023, 11, 4, tzinfo=UTC)]
)
def test_format_local_time_handles_dst_transitions(make, start):
    timestamps = [
        start + timedelta(minutes=29 * step, seconds=59) for step in range(150)
    ]
    expected = [
        (ts, f"{ts.astimezone(ZoneInfo('America/New_York')):%Y-%m-%d %I:%M %p}")
        for ts in timestamps
    ]
    df = make.frame("value timestamp", *((ts,) for ts in timestamps))
    assert (
        collect_sorted(df, "value", dates.format_local_time(F.col("value"))) == expected
    )


def test_keys_labels_and_addresses_render_nulls_as_na(make):
    df = make.table(
        "shelter_nights",
        dict(organization_id=1, location_id=12, location_city=" Vale ", sector_id=4),
    )
    assert collect_sorted(
        df,
        text.program_key(),
        text.format_picker_label("location"),
        text.format_address(),
    ) == [("1-NA-12-NA-4-NA-NA-NA-NA", "12 :  NA", "NA,  Vale , NA, NA")]


def test_strict_aggregates_do_not_ignore_nulls(make):
    df = make.frame(
        "key string, value double",
        ("gap", 1),
        ("gap", 1),
        ("gap", None),
        ("whole", 1),
        ("whole", 3),
    )
    value = F.col("value")
    agg_exprs = (
        aggregates.strict_sum(value),
        aggregates.strict_mean(value),
        aggregates.count_distinct_with_null(value),
    )
    assert collect_sorted(df.groupBy("key").agg(*agg_exprs)) == [
        ("gap", None, None, 2),
        ("whole", 4, 2, 2),
    ]


def test_calendar_features(make):
    dates_df = make.frame(
        "occupancy_date date",
        (date(2022, 12, 31),),
        (date(2023, 1, 1),),
        (date(2024, 5, 7),),
    )
    # Columns: year, half, quarter, month, day, mday, qday, yday, wday, week, week2, week3, week4, mday7, mweek.
    assert [row[1:] for row in collect_sorted(add_calendar_features(dates_df))] == [
        (2022, 2, 4, 12, 31, 31, 92, 365, 7, 53, 1, 2, 1, 5, 5),
        (2023, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1),
        (2024, 1, 2, 5, 7, 7, 37, 128, 3, 19, 1, 1, 3, 2, 2),
    ]
