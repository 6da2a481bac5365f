"""Tests for stacked ensembles on large datasets, using synthetic scores."""

from nightcast.ml import search
from nightcast.ml.learners import RIDGE, LinearLearner
from nightcast.ml.targets import Target
from nightcast.operators.partitioning import TASK_ROWS


def test_meta_learner_uses_all_cores_for_large_dataset(spark, monkeypatch):
    n_cores = spark.sparkContext.defaultParallelism
    partition_counts = []

    def record_partition_count(blocks, fits, target):
        partition_counts.append(blocks.getNumPartitions())
        return [LinearLearner(target, 0.0, [1.0])] * len(fits)

    monkeypatch.setattr(search, "solve_together", record_partition_count)
    out_of_fold_df = spark.range(10).selectExpr(
        "int(id % 2) AS fold", "double(id) AS label", f"id AS {RIDGE.score_column}"
    )
    search._stack(
        search.ALL_MODELS,
        [RIDGE],
        out_of_fold_df,
        Target.OCCUPIED,
        2,
        n_cores * TASK_ROWS,
    )
    assert partition_counts == [n_cores]
