"""Split GeoJSON files of any size into features, processing file blocks in parallel.

Each file is read as comma-delimited fragments. The quotes and brackets before a comma determine whether it is in
the top two nesting levels of the document. Those commas delimit chunks, each containing at most one feature.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightcast.functions.parsing import once, parse_json_document
from nightcast.storage.scratch import materialize

_BLOCK_KEY = ["resource_id", "block_start"]
_BYTE_ORDER_MARK_BYTES = 3

# Padding that makes a chunk standalone JSON, keyed by (open objects, open arrays) at the chunk's start or end.
_JSON_PREFIXES = {(1, 0): '{"":0,', (2, 0): '{"":{"":0,', (1, 1): '{"features":[0,'}
_JSON_SUFFIXES = {(0, 0): "", (1, 0): ',"":0}', (2, 0): ',"":0}}', (1, 1): ",0]}"}


def extract_file_features(fragments: DataFrame) -> DataFrame:
    """Return ``resource_id, index, text`` for each feature. Truncated or invalid files yield no rows.

    ``fragments`` must have ``resource_id, file_size, block_start, text``, with each block's rows in file order.
    """
    chunks = materialize(_parse_chunks(_pieces(fragments)))
    file_stats = chunks.groupBy("resource_id").agg(
        (F.bool_and("is_valid") & F.bool_or("ends_document")).alias("is_whole"),
        (F.max("file_size") + 1 - F.sum("bytes")).alias("unread"),
        F.max(F.when(F.col("opens_features"), F.col("member"))).alias("member"),
        F.max(F.when(F.col("opens_features"), F.col("piece"))).alias("first_piece"),
    )
    # The text reader silently drops a byte order mark (harmless) and a trailing comma (invalid JSON).
    valid_files = materialize(
        file_stats.filter(
            F.col("is_whole") & F.col("unread").isin(0, _BYTE_ORDER_MARK_BYTES)
        )
    )
    features = chunks.filter("has_feature").join(valid_files, ["resource_id", "member"])
    return features.select(
        "resource_id", (F.col("piece") - F.col("first_piece")).alias("index"), "text"
    )


def _pieces(fragments: DataFrame) -> DataFrame:
    """Group fragments into chunks, each with a standalone ``document``, ``piece`` number and top-level ``member``."""
    segments = F.split(F.regexp_replace("text", r"(?s)\\.", ""), '"')
    df = fragments.withColumns(
        {"place": F.monotonically_increasing_id(), "quotes": F.size(segments) - 1}
    )
    df = _with_prefix_sums(df, "quotes")

    unquoted = F.filter(
        segments, lambda _, index: (F.col("quotes_before") + index) % 2 == 0
    )
    df = df.withColumn("syntax", once(F.array_join(unquoted, "")))
    df = df.withColumns(
        {
            "objects": _bracket_depth_delta("{", "}"),
            "lists": _bracket_depth_delta("[", "]"),
        }
    )
    df = _with_prefix_sums(df, "objects", "lists")

    def flag_boundary(max_depth: int) -> Column:
        return F.expr(
            f"int(quotes_before % 2 = 0 AND objects_before + lists_before <= {max_depth})"
        )

    df = _with_prefix_sums(
        df.withColumns({"members": flag_boundary(1), "pieces": flag_boundary(2)}),
        "members",
        "pieces",
    )
    numbered = df.selectExpr(
        "*", "members_before + members AS member", "pieces_before + pieces AS piece"
    )
    chunks = numbered.groupBy("resource_id", "file_size", "member", "piece").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("block_start", "place", "text")))[
                "text"
            ],
            ",",
        ).alias("text"),
        *(
            F.max_by(name, "pieces").alias(name)
            for name in ("objects_before", "lists_before")
        ),
        *(F.sum(name).alias(name) for name in ("objects", "lists")),
    )
    object_depth = F.col("objects_before")
    array_depth = F.col("lists_before")
    prefix = F.when(F.col("piece") == 1, "").otherwise(
        _padding_for_depth(_JSON_PREFIXES, object_depth, array_depth)
    )
    suffix = _padding_for_depth(
        _JSON_SUFFIXES, object_depth + F.col("objects"), array_depth + F.col("lists")
    )
    return chunks.withColumns(
        {"document": F.concat(prefix, "text", suffix), "ends_document": suffix == ""}
    )


def _parse_chunks(chunks: DataFrame) -> DataFrame:
    """Parse each chunk. A file is valid if and only if all its chunks are valid and the last ends the document."""
    is_continuation = F.col("objects_before") + F.col("lists_before") == 2
    features = F.col("parsed.features")
    parsed = parse_json_document(F.col("document"), "struct<features:array<string>>")
    return chunks.withColumn("parsed", once(parsed)).select(
        *("resource_id", "file_size", "member", "piece", "ends_document"),
        (F.octet_length("text") + 1).alias("bytes"),
        F.col("parsed").isNotNull().alias("is_valid"),
        (
            ~is_continuation
            & F.array_contains(F.json_object_keys("document"), "features")
        ).alias("opens_features"),
        (F.array_size(features) > 0).alias("has_feature"),
        F.get(features, is_continuation.cast("int")).alias("text"),
    )


def _with_prefix_sums(df: DataFrame, *columns: str) -> DataFrame:
    """Add ``<name>_before``, each column's exclusive prefix sum per file. Only block totals are summed serially."""
    file_window = Window.partitionBy("resource_id").orderBy("block_start")
    block_window = (
        Window.partitionBy(*_BLOCK_KEY)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    block_totals = df.groupBy(*_BLOCK_KEY).agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    block_offsets = F.struct(
        *((F.sum(name).over(file_window) - F.col(name)).alias(name) for name in columns)
    )
    joined = df.join(
        materialize(block_totals.select(*_BLOCK_KEY, block_offsets.alias("carried"))),
        _BLOCK_KEY,
    )
    prefix_sums = {
        f"{name}_before": F.col("carried")[name]
        + F.sum(name).over(block_window)
        - F.col(name)
        for name in columns
    }
    return joined.withColumns(prefix_sums).drop("carried")


def _bracket_depth_delta(opening: str, closing: str) -> Column:
    """Return a fragment's net change in nesting depth for one bracket type."""
    return F.length(F.replace("syntax", F.lit(closing))) - F.length(
        F.replace("syntax", F.lit(opening))
    )


def _padding_for_depth(
    paddings: dict[tuple[int, int], str], object_depth: Column, array_depth: Column
) -> Column:
    return F.coalesce(
        *(
            F.when((object_depth == key[0]) & (array_depth == key[1]), text)
            for key, text in paddings.items()
        )
    )
