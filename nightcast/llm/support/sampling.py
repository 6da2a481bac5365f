"""Training samples with bounded row count and byte size, regardless of corpus contents."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Exclude texts larger than this fraction of the sample's byte budget.
_MAX_DOCUMENT_BYTE_FRACTION = 1 / 8


def bounded_sample(
    df: DataFrame, text_column: str, max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample up to ``max_rows`` distinct rows whose untruncated texts total at most ``max_bytes``.

    Rows are selected in content hash order, so the sample is independent of partitioning.
    """
    row_hash = F.xxhash64(*df.columns)
    text_bytes = F.coalesce(F.octet_length(text_column), F.lit(0))
    eligible_df = df.filter(text_bytes <= max_bytes * _MAX_DOCUMENT_BYTE_FRACTION)
    candidates = (
        eligible_df.select(row_hash.alias("draw"), text_bytes.alias("size"))
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
        .collect()
    )
    cumulative_bytes = accumulate(row.size for row in candidates)
    selected_hashes = [
        row.draw
        for row, total in zip(candidates, cumulative_bytes)
        if total <= max_bytes
    ]
    sampled_df = eligible_df.filter(
        row_hash <= selected_hashes[-1] if selected_hashes else F.lit(False)
    ).distinct()
    return sampled_df.toArrow().sort_by([(name, "ascending") for name in df.columns])
