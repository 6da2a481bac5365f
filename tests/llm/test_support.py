"""Tests for the Spark utilities shared by the corpus operators."""

import random
from datetime import UTC, datetime
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from nightcast.llm import warc
from nightcast.llm.__main__ import main
from nightcast.llm.support import lookups
from nightcast.llm.support.arrays import prefix_scan
from nightcast.llm.support.batches import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    map_batches,
    slice_by_bytes,
)
from nightcast.llm.support.components import connected_components
from nightcast.llm.support.sampling import bounded_sample
from tests.comparing import collect_sorted
from tests.llm.corpus import prose


def test_connected_components_of_chain_and_star_graphs(make):
    chain = random.Random(1).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in pairwise(chain)] + [
        (9999, leaf) for leaf in range(1000, 1500)
    ]
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 1000) for node in [*range(1001, 1500), 9999]
    ]
    assert (
        collect_sorted(
            connected_components(
                make.frame("node long, parent long", *edges, *edges[:9])
            )
        )
        == expected
    )


def test_prefix_scan_across_block_boundaries(make):
    arrays = [list(range(size)) for size in (0, 1, 511, 512, 513, 1300)]
    totals = collect_sorted(
        make.frame("values array<int>", *zip(arrays)),
        prefix_scan(F.col("values"), lambda acc, x: acc + x),
    )
    assert totals == [(list(accumulate(values, initial=0)),) for values in arrays]


def test_slice_by_bytes_covers_all_texts_without_splitting_any():
    texts = pa.array(["a" * 5000, None, "b", "c" * 700, "d" * 700, ""])
    assert [(part.start, part.stop) for part in slice_by_bytes(texts, 1000)] == [
        (0, 1),
        (1, 4),
        (4, 5),
        (5, 6),
    ]


@pytest.mark.parametrize("chosen_bytes", [None, 1 << 20])
def test_map_batches_uses_default_batch_size_unless_configured(spark, chosen_bytes):
    session, text_bytes = spark.newSession(), 10_000
    if chosen_bytes:
        session.conf.set(BATCH_BYTES_CONFIG_KEY, chosen_bytes)
    texts_df = session.range(1000, numPartitions=1).select(
        F.repeat(F.lit("a"), text_bytes).alias("text")
    )
    batch_sizes = [
        row_count
        for (row_count,) in map_batches(
            texts_df, lambda batch: {"rows": [len(batch)]}, "rows long"
        ).collect()
    ]
    assert sum(batch_sizes) == 1000 and max(batch_sizes) == pytest.approx(
        (chosen_bytes or BATCH_BYTES) / text_bytes, abs=2
    )


def test_bounded_sample_respects_row_and_size_limits_regardless_of_partitioning(make):
    df = make.frame(
        "text string", *((prose(n % 300, n % 300),) for n in range(600)), (None,)
    )
    assert len(bounded_sample(df, "text", 10, 10**6)) == 10
    sample = bounded_sample(df, "text", 1000, 20_000)
    assert (
        17_000 < sum(len(text or "") for text in sample["text"].to_pylist()) <= 20_000
    )
    assert sample == bounded_sample(df.repartition(5), "text", 1000, 20_000)


@pytest.mark.parametrize(("bound", "is_broadcast"), [(10, True), (9, False)])
def test_lookup_table_is_broadcast_only_within_row_limit(
    spark, configure, monkeypatch, capsys, bound, is_broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", bound)
    joined_df = spark.range(30).join(
        lookups.materialize_lookup_table(spark.range(10)), "id", "left_anti"
    )
    joined_df.explain()
    assert (
        "Broadcast" in capsys.readouterr().out
    ) == is_broadcast and joined_df.count() == 20


def test_cli_runs_query(spark, small_data, tmp_path):
    main(
        [
            "pseudonymized_documents",
            "--data",
            small_data,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    output_df, documents_df = (
        spark.read.parquet(path)
        for path in (f"{tmp_path}/out", f"{small_data}/documents.parquet")
    )
    assert collect_sorted(output_df, "doc_id") == collect_sorted(documents_df, "doc_id")


def test_cli_warc_import_export_round_trip(spark, small_data, tmp_path):
    crawl_dir, archive_dir, export_dir = (
        str(tmp_path / name) for name in ("crawl", "archive", "exported")
    )
    records_df = warc.build_page_records(
        spark.read.parquet(f"{small_data}/pages.parquet"),
        datetime(2024, 1, 1, tzinfo=UTC),
    )
    warc.write_warc_files(records_df, crawl_dir)
    main(["import_warc", "--input", crawl_dir, "--archive", archive_dir])
    main(["export_warc", "--archive", archive_dir, "--output", export_dir])
    assert collect_sorted(warc.read_warc_files(spark, export_dir)) == collect_sorted(
        records_df
    )
