"""Leaderboard of model search results."""

import statistics

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from nightcast.ml.learners import Candidate
from nightcast.ml.model import meta_learner_inputs
from nightcast.ml.search import STACKED, SearchEntry, SearchResult, evaluate_models
from nightcast.operators.columns import create_literal_df
from nightcast.operators.dedup import deduplicate_by_key
from nightcast.schemas import BIGINT, DOUBLE, INT, STRING, build_schema

LEADERBOARD_SCHEMA = build_schema(
    {
        **dict.fromkeys(
            ("target", "model", "family", "settings", "status", "metric"), STRING
        ),
        "fold_scores": ArrayType(DOUBLE),
        **dict.fromkeys(("cv_score", "cv_score_sd", "test_score"), DOUBLE),
        "n_train": BIGINT,
        "n_test": BIGINT,
        "label_sd": DOUBLE,
        "model_rank": INT,
    }
)


def build_leaderboard(search: SearchResult, test_df: DataFrame) -> DataFrame:
    """Return every search entry with its metric on ``test_df``. The test metric does not affect the ranking."""
    target, (training_view,) = search.preparation.target, search.preparation.views
    test_metrics = _evaluate_entries(search, test_df)
    common_fields = {
        "target": str(target),
        "metric": target.metric,
        "n_train": training_view.n_rows,
        "n_test": max((row.n_rows for row in test_metrics.values()), default=0),
        "label_sd": training_view.label_sd,
    }
    records = [
        {
            **_model_metadata(entry),
            "status": "shortened" if entry.name in search.shortened else "fitted",
            "fold_scores": entry.fold_scores,
            "cv_score": entry.cv_score,
            "cv_score_sd": statistics.stdev(entry.fold_scores),
            "test_score": test_metrics[entry.name].value if test_metrics else None,
            "model_rank": rank,
        }
        for rank, entry in enumerate(search.entries, start=1)
    ]
    records += [
        {**_model_metadata(candidate), "status": "timed_out"}
        for candidate in search.timed_out
    ]
    rows = [
        [(common_fields | record).get(name) for name in LEADERBOARD_SCHEMA.names]
        for record in records
    ]
    return create_literal_df(test_df.sparkSession, rows, LEADERBOARD_SCHEMA)


def get_best_per_family(leaderboard_df: DataFrame) -> DataFrame:
    """Return the best non-stacked model of each family, re-ranked within each target."""
    base_models_df = leaderboard_df.filter(
        F.col("model_rank").isNotNull() & (F.col("family") != STACKED)
    )
    best_df = deduplicate_by_key(
        base_models_df, ["target", "family"], [F.asc("model_rank")]
    )
    return best_df.withColumn(
        "model_rank",
        F.row_number().over(Window.partitionBy("target").orderBy("model_rank")),
    )


def _evaluate_entries(search: SearchResult, test_df: DataFrame) -> dict[str, Row]:
    """Score the test set once per candidate, and evaluate all entries from those scores."""
    target = search.preparation.target
    candidates = [entry.members[0] for entry in search.entries if not entry.combiner]
    scored_df = search.assemble(candidates).score(target.labelled(test_df), "score")
    scores = {candidate.name: F.col(candidate.score_column) for candidate in candidates}
    for entry in search.entries:
        if entry.combiner:
            scores[entry.name] = entry.combiner.expression(
                meta_learner_inputs(entry.members, target)
            )
    metrics_df = evaluate_models(
        scored_df, scores, target, search.preparation.views[0].n_rows, F.lit(0)
    )
    return {row.model: row for row in metrics_df.collect()}


def _model_metadata(model: SearchEntry | Candidate) -> dict[str, str]:
    return {"model": model.name, "family": model.family, "settings": model.describe()}
