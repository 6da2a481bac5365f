"""Test the feed and weather readers. All records and malformed lines, pages and responses are synthetic."""

import csv
import io
import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightcast.sources import csv_feed
from nightcast.sources.feed import Feed
from nightcast.sources.geojson_feed import geojson_records
from nightcast.sources.manifest import get_latest_resources, get_latest_resource_id
from nightcast.sources.weather_replies import (
    documents,
    build_extract_log,
    parse_responses,
)
from tests.building import nov_timestamp, nov_date, set_mtime
from tests.comparing import collect_sorted

HEADER = "Occupancy Date,ProgramID,PROGRAM_NAME,occupied,note"


def test_csv_fields_are_resolved_by_name_and_cast(make):
    feed = make.feed(
        HEADER,
        '23-11-05,7," Inn, ""East"" ",12.5,x',
        '2023-02-30,seven,"",n/a,',
        "#,,\\N,,",
    )
    records_df = csv_feed.csv_records(feed.resources, feed.lines)
    assert collect_sorted(
        records_df,
        "line_id",
        "occupancy_date",
        "program_id",
        "program_name",
        "occupied",
        "sector",
    ) == [
        (1, nov_date(5), 7, ' Inn, "East" ', 12.5, None),
        (2, None, None, None, None, None),
        (3, None, None, "\\N", None, None),
    ]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(*[st.text(' ,"\\\té字a#', max_size=8)] * 3), min_size=40, max_size=40
    )
)
def test_arbitrary_text_round_trips_through_csv_quoting(make, texts):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(texts)
    feed = make.feed(
        "sector,program_name,location_name", *buffer.getvalue().splitlines()
    )
    records_df = csv_feed.csv_records(feed.resources, feed.lines)
    expected = [
        (line_id, *(text or None for text in row))
        for line_id, row in enumerate(texts, start=1)
    ]
    assert (
        collect_sorted(records_df, "line_id", "sector", "program_name", "location_name")
        == expected
    )


@pytest.mark.parametrize("broadcast_bytes", [0, csv_feed.BROADCAST_HEADER_BYTES])
def test_invalid_lines_report_first_failure_reason(make, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(csv_feed, "BROADCAST_HEADER_BYTES", broadcast_bytes)
    expected_reasons = {
        None: "blank",
        "": "blank",
        HEADER: "header_repeat",
        " ": "bad_shape",
        "2023-11-05,7,a,1": "bad_shape",
        "2023-11-05,7,a,1,,": "bad_shape",
        '2023-11-05,7,a,1,"open': "bad_shape",
        '2023-11-05,7,"open,1,x': "bad_shape",
        '2023-11-05,7,"open,"1,5",x': "bad_shape",
        ",,a,many,": "bad_date",
        "2023-11-05,,a,many,": "no_program",
        "2023-11-05,7.5,a,1,": "bad_number",
        "2023-11-05,7,a,many,": "bad_number",
    }
    feed = make.feed(
        HEADER, "2023-11-05,7," + "long" * 10_000 + ",,", *expected_reasons
    )
    assert (
        dict(
            collect_sorted(
                csv_feed.find_invalid_lines(feed.resources, feed.lines),
                "line_text",
                "reason",
            )
        )
        == expected_reasons
    )


def test_lines_without_a_header_are_malformed(make):
    feed = make.feed("", "2023-11-05")
    assert collect_sorted(
        csv_feed.find_invalid_lines(feed.resources, feed.lines), "reason"
    ) == [("bad_shape",)]


def test_header_profile_suffixes_duplicate_column_names(make):
    feed = make.feed('Note,"note ",', "a,,", "a,b,", "short")
    assert collect_sorted(
        csv_feed.profile_headers(feed.resources, feed.lines).drop("resource_id")
    ) == [
        (1, "Note", "note", 2, 0),
        (2, "note ", "note_2", 2, 1),
        (3, "", "x", 2, 2),
    ]


def _make_geojson_page(*records: dict) -> str:
    return json.dumps(
        {"features": [{"properties": record, "geometry": None} for record in records]},
        indent=1,
    )


def test_only_well_formed_geojson_pages_yield_records(make):
    page = _make_geojson_page(
        {"PROGRAM_ID": 7, "SECTOR": "é\n", "OCCUPIED": 1.5},
        {"PROGRAM_ID": "x", "SECTOR": ""},
        None,
    )
    payloads = [
        page,
        page[:-5],
        page + "}",
        page + page,
        None,
        "",
        "[]",
        '{"features": []}',
    ]
    payloads += [
        f"{page},1",
        page.replace('"', "'"),
        *(page.replace("null", token) for token in ("nul", "NaN", "01")),
    ]
    pages_df = make.table(
        "feed_geojson",
        *(dict(page_id=n, payload=payload) for n, payload in enumerate(payloads)),
    )
    assert collect_sorted(
        geojson_records(pages_df),
        "page_id",
        "feature_no",
        "program_id",
        "sector",
        "occupied",
    ) == [
        (0, 1, 7, "é\n", 1.5),
        (0, 2, None, None, None),
        (0, 3, None, None, None),
    ]


def test_duplicate_json_keys_and_unexpected_types_do_not_drop_records(make):
    features = """{"geometry": {"x": 1, "x": 2}, "properties": {"PROGRAM_ID": 1}}, 7, {"properties": [1, {}]},
        {"properties": {"OCCUPIED": {"a": []}, "PROGRAM_ID": 3, "PROGRAM_ID": 4}}"""
    pages_df = make.table(
        "feed_geojson",
        dict(payload=f'{{"type": 1, "type": 2, "features": [{features}]}}'),
    )
    assert collect_sorted(geojson_records(pages_df), "feature_no", "program_id") == [
        (1, 1),
        (2, None),
        (3, None),
        (4, 4),
    ]
    response_body = '{"Link": 1, "Link": 2, "Headline": "none", "DailyForecasts": [3, {"Temperature": 1, "Date": "x"}]}'
    parsed_df = documents(
        make.table("weather_responses", dict(status_code=200, payload=response_body))
    )
    assert collect_sorted(
        parsed_df, "outcome", "headline", "daily_forecasts.date_text"
    ) == [("ok", None, [None, "x"])]


def test_140_mib_geojson_file_is_fully_read_across_multiple_partitions(spark, tmp_path):
    names = [random.Random(seed).randbytes(1000).hex() for seed in range(70_000)]
    page = _make_geojson_page(
        *({"PROGRAM_ID": i, "PROGRAM_NAME": name} for i, name in enumerate(names))
    )
    assert (tmp_path / "places.geojson").write_text(page) > 140 * 2**20
    records_df = (
        Feed.from_files(spark, str(tmp_path))
        .records()
        .selectExpr("*", "spark_partition_id() AS task")
    )
    in_order_count, partition_count = records_df.selectExpr(
        "count_if(program_id = line_id)", "count(DISTINCT task)"
    ).first()
    assert in_order_count == 70_000 and partition_count > 1


def test_file_too_large_for_one_row_is_read_in_blocks(spark, tmp_path, configure):
    configure("spark.sql.sources.binaryFile.maxLength", "1000")
    configure("spark.sql.files.maxPartitionBytes", "1000")
    rng = random.Random(3)
    names = ["".join(rng.choices(',,"\\{}[]:é', k=20)) for _ in range(100)]
    page = _make_geojson_page(
        *({"PROGRAM_ID": i, "PROGRAM_NAME": name} for i, name in enumerate(names))
    )
    (tmp_path / "places.geojson").write_text(
        json.dumps(json.loads(page), ensure_ascii=False), encoding="utf-8-sig"
    )
    actual = collect_sorted(
        Feed.from_files(spark, str(tmp_path)).records(),
        "line_id",
        "program_id",
        "program_name",
    )
    assert actual == [(i, i, name) for i, name in enumerate(names)]


def test_irregular_and_corrupt_geojson_files_match_whole_page_parsing(
    spark, make, tmp_path
):
    first, second = (
        '{"properties":{"PROGRAM_ID":%d,"SECTOR":"a,\\"]"},"bbox":[1,2]}' % program_id
        for program_id in (1, 2)
    )
    page = f'{{"crs":{{"features":[1,2],"b":3}},"features":[{first},7,null,[1,2],{second}],"bbox":[{first},4]}}\n'
    payloads = [
        page,
        f"{page},",
        f"{page},{page}",
        page + page,
        f"[{page},{page}]",
        '{"features":[]}',
        "{}",
    ]
    payloads += [
        f'{{"features":[{first},{first}],"features":{last}}}'
        for last in (f"[{second}]", "[]", "null")
    ]
    for offset in (
        offset for offset, character in enumerate(page) if character in ",{}[]\\"
    ):
        payloads += [
            page[:offset],
            page[:offset] + page[offset + 1 :],
            f"{page[:offset]},{page[offset:]}",
        ]
    for page_id, payload in enumerate(payloads):
        (tmp_path / f"{page_id}.geojson").write_text(payload)
    pages_df = make.table(
        "feed_geojson",
        *(dict(page_id=n, payload=payload) for n, payload in enumerate(payloads)),
    )
    expected = collect_sorted(
        geojson_records(pages_df), "page_id", "feature_no", "program_id", "sector"
    )

    feed = Feed.from_files(spark, str(tmp_path))
    records_df = geojson_records(feed.pages).join(feed.resources, "resource_id")
    actual_df = records_df.selectExpr(
        "int(split_part(resource_name, '.', 1)) AS n",
        "page_id + 1",
        "program_id",
        "sector",
    )
    assert collect_sorted(actual_df) == expected and expected[4] == (0, 5, 2, 'a,"]')


def test_quote_in_unquoted_field_is_literal(make):
    feed = make.feed(HEADER, '2023-11-05,7,6" mats,1,"a, b"')
    assert collect_sorted(
        csv_feed.csv_records(feed.resources, feed.lines), "program_name", "occupied"
    ) == [('6" mats', 1)]


def test_feed_from_files_reads_resources_and_ordered_records(
    spark, tmp_path, configure
):
    # Split the large file into blocks so that its last block shares a partition with the small file.
    configure("spark.sql.files.maxPartitionBytes", "500")
    configure("spark.sql.files.openCostInBytes", "0")
    configure("spark.sql.files.minPartitionNum", "1")
    files = {
        "places now.csv": "PROGRAM_ID,OCCUPIED\r\n"
        + "".join(f"{program_id},1\r\n" for program_id in range(400)),
        "places-2022.csv": "\ufeffOccupied,Program Id\n2,1000\n",
        "places-2021.geojson": _make_geojson_page({"PROGRAM_ID": 2000, "OCCUPIED": 3}),
        "notes.txt": "no feed",
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content, encoding="utf-8", newline="")
        set_mtime(tmp_path / name, nov_timestamp(15, 23))

    feed = Feed.from_files(spark, str(tmp_path))
    assert collect_sorted(
        get_latest_resources(feed.resources, 2023),
        "data_year",
        "resource_name",
        "last_modified",
    ) == [
        (2021, "places-2021.geojson", nov_date(15)),
        (2022, "places-2022.csv", nov_date(15)),
        (2023, "places now.csv", nov_date(15)),
    ]
    expected = [*((program_id, 1) for program_id in range(400)), (1000, 2), (2000, 3)]
    assert collect_sorted(feed.records(), "program_id", "occupied") == expected
    ordered_rows = collect_sorted(feed.current_csv(2023), "line_id", "program_id")
    assert [program_id for _, program_id in ordered_rows] == list(range(400))
    assert len({line_id for line_id, _ in ordered_rows}) == 400


def test_selects_latest_loadable_resource(make):
    resources_df = make.frame(
        "resource_id bigint, resource_name string, file_format string, last_modified date",
        (1, "places", "XML", nov_date(15)),
        (2, None, "CSV", nov_date(15)),
        (3, "places", "CSV", None),
        (4, "places", "GeoJSON", nov_date(14)),
        (5, "places", "csv", nov_date(14)),
        (6, "places 2021-2022", "CSV", nov_date(15)),
        (7, "places 2023", "CSV", nov_date(1)),
    )
    assert collect_sorted(
        get_latest_resources(resources_df, 2023), "data_year", "resource_id"
    ) == [(2021, 6), (2022, 6), (2023, 4)]
    assert (
        get_latest_resource_id(resources_df, 2023, current_year=2023, formats=["csv"])
        == 5
    )
    assert get_latest_resource_id(resources_df, 2023, current_year=2024) == 7
    assert get_latest_resource_id(resources_df, 2020, current_year=2023) is None


@pytest.fixture
def responses(make):
    daily_forecasts = [
        {
            "Date": "2023-11-04T23:00:00-04:00",
            "Temperature": {"Minimum": {"Value": 30}, "Maximum": {"Value": 41.0}},
        },
        {
            "Date": "2023-11-31T07:00:00Z",
            "Temperature": {"Minimum": {"Value": "cold"}, "Maximum": {"Value": 40}},
        },
    ]
    body = json.dumps(
        {"Headline": {"Text": "Snow ❄"}, "DailyForecasts": daily_forecasts}
    )
    raw_responses = [
        (200, body),
        (503, body),
        (None, body),
        (200, body[:-1]),
        (200, "[]"),
        (200, None),
        (200, "{}"),
    ]
    rows = (
        dict(response_id=n, status_code=code, payload=payload)
        for n, (code, payload) in enumerate(raw_responses)
    )
    return make.table("weather_responses", *rows)


def test_every_response_is_assigned_an_outcome(responses):
    parsed_rows = collect_sorted(
        parse_responses(responses, "document"), "response_id", "outcome", "headline"
    )
    assert parsed_rows[0] == (0, "ok", "Snow ❄")
    assert [row[1] for row in parsed_rows[1:]] == [
        *["http_error"] * 2,
        *["unreadable"] * 3,
        "no_forecasts",
    ]


def test_forecast_dates_use_utc_and_unparseable_values_become_null(responses):
    daily_forecasts = collect_sorted(
        parse_responses(responses),
        "day_no",
        "forecast_date",
        "temp_min",
        "temp_max",
        "temp_avg",
    )
    assert daily_forecasts == [
        (1, nov_date(5), 30, 41, 35.5),
        (2, None, None, 40, None),
    ]
    assert collect_sorted(
        build_extract_log(documents(responses)), "min_date", "n_rows", "n_undated"
    ) == [(None, 2, 1)]


def test_parse_responses_supports_raw_text_and_rejects_unknown_formats(responses):
    assert collect_sorted(parse_responses(responses, "text"), "response_id", "payload")[
        -1
    ] == (6, "{}")
    with pytest.raises(ValueError, match="xml"):
        parse_responses(responses, "xml")
