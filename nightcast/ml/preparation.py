"""Feature preprocessing: turn input rows into feature vectors for the learners.

The predictors are the nine ID columns, the calendar features and the three temperatures. Capacity and the other
target are never used. IDs are categorical and target-encoded as the offset of each level's mean label from the
global mean, so the vector size does not grow with the number of programs. Levels not seen in training are
encoded as zero. Missing temperatures are imputed with the training mean, and predictors that are constant in
the training data are dropped.

Cross-validation and backtests need separate preprocessing per fold or forecast origin. These *views* of the same
rows are fitted in one pass and applied with one join. Each is fitted only on the rows matching its filter condition.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from nightcast.concurrency import run_concurrently
from nightcast.functions.calendar import CALENDAR_FEATURES
from nightcast.ml.levels import LEVEL_KEY, explode_id_levels, with_level_aggregates
from nightcast.ml.targets import Target
from nightcast.operators.columns import unpivot_columns, union_by_name
from nightcast.schemas import KEY_ID_COLUMNS, TEMPERATURE_COLUMNS
from nightcast.session import apply_codegen_method_limit
from nightcast.storage.files import Folder, escape_glob
from nightcast.storage.scratch import materialize

# Label sum and count per category level, with one array element per view.
LEVEL_SCHEMA = (
    "predictor string, level bigint, totals array<double>, counts array<bigint>"
)

# Smoothing weight of the global mean, in rows. Stabilizes the encoding of rare levels.
PRIOR_ROWS = 1


@dataclass(frozen=True)
class ViewSummary:
    """A view's fitted statistics and selected predictors, excluding per-level aggregates."""

    n_rows: int
    label_mean: float
    label_sd: float
    temperature_means: dict[str, float]
    predictors: list[str]


@dataclass(frozen=True)
class Preparation:
    """Fitted feature preprocessing for one or more views."""

    target: Target
    views: list[ViewSummary]
    levels: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, targets: Sequence[Target], conditions: Sequence[Column]
    ) -> list["Preparation"]:
        """Fit one view per target and condition on the matching labelled rows. All views share the same scans."""
        view_flags = {
            f"_in_view_{view}": condition for view, condition in enumerate(conditions)
        }
        labels = unpivot_columns(
            {str(target): [target.label()] for target in targets}, "target", "label"
        )
        flagged_df = (
            df.withColumns(view_flags)
            .select("*", labels)
            .filter(F.col("label").isNotNull())
        )
        column_stats, levels_df = run_concurrently(
            df.sparkSession,
            lambda: _compute_column_statistics(flagged_df, list(view_flags)).collect(),
            lambda: materialize(_aggregate_level_totals(flagged_df, list(view_flags))),
        )

        def build_preparation(target: Target) -> "Preparation":
            target_stats = [row for row in column_stats if row.target == target]
            views = [
                _build_view_summary(
                    {row.column: row for row in target_stats if row.view == view}
                )
                for view in range(len(view_flags))
            ]
            return cls(
                target,
                views,
                levels_df.filter(F.col("target") == str(target)).drop("target"),
            )

        return [build_preparation(target) for target in targets]

    def features(self, view: int = 0) -> list[str]:
        """Return a view's predictors as SQL expressions over the output of ``encode``."""
        summary = self.views[view]
        expressions = {
            **{
                name: _encoded_column_name(self.target, name, view)
                for name in KEY_ID_COLUMNS
            },
            # A mean's low-order bits depend on summation order. Cast to float so they do not affect tree splits.
            **{
                name: f"float(coalesce({name}, {mean!r}D))"
                for name, mean in summary.temperature_means.items()
            },
            **CALENDAR_FEATURES,
        }
        # Learners reject empty vectors, so fall back to a constant feature if no predictor varies.
        return [expressions[name] for name in summary.predictors] or ["0"]

    def only(self, view: int) -> "Preparation":
        """Return a preparation containing only the given view."""
        levels_df = self.levels.withColumns(
            {name: F.slice(name, view + 1, 1) for name in ("totals", "counts")}
        )
        return Preparation(self.target, [self.views[view]], levels_df)

    def save(self, folder: Folder) -> None:
        """Save the state needed to preprocess new rows without the training data."""
        self.levels.write.parquet(folder.child("levels").path)
        metadata = {
            "target": self.target,
            "views": [asdict(view) for view in self.views],
        }
        folder.write_text("preparation.json", json.dumps(metadata, indent=2))

    @classmethod
    def load(cls, folder: Folder) -> "Preparation":
        """Load a preparation written by ``save``."""
        metadata = json.loads(folder.read_text("preparation.json"))
        levels_df = folder.spark.read.schema(LEVEL_SCHEMA).parquet(
            escape_glob(folder.child("levels").path)
        )
        return cls(
            Target(metadata["target"]),
            [ViewSummary(**view) for view in metadata["views"]],
            levels_df,
        )


def encode(df: DataFrame, *preparations: Preparation) -> DataFrame:
    """Add a target-encoded column for each ID and view. Accepts at most one preparation per target."""
    apply_codegen_method_limit(df.sparkSession)
    level_dfs, encodings = [], []
    for preparation in preparations:
        target, offset_exprs = preparation.target, []
        for view, summary in enumerate(preparation.views):
            global_mean = f"{summary.label_mean!r}D"
            smoothed_mean = f"(totals[{view}] + {PRIOR_ROWS} * {global_mean}) / (counts[{view}] + {PRIOR_ROWS})"
            offset_exprs.append(
                f"{target.link(smoothed_mean)} - {target.link(global_mean)} AS {target}_{view}"
            )
            for name in KEY_ID_COLUMNS:
                level_offset = (
                    f"max({target}_{view}) FILTER (WHERE predictor = '{name}')"
                )
                encodings.append(
                    F.expr(
                        f"coalesce({level_offset}, 0) AS {_encoded_column_name(target, name, view)}"
                    )
                )
        level_dfs.append(preparation.levels.selectExpr(*LEVEL_KEY, *offset_exprs))
    return with_level_aggregates(df, union_by_name(level_dfs), encodings)


def _encoded_column_name(target: Target, name: str, view: int) -> str:
    return f"_{target}_{name}_{view}"


def _aggregate_level_totals(df: DataFrame, flag_columns: Sequence[str]) -> DataFrame:
    id_totals_df = df.groupBy("target", *KEY_ID_COLUMNS, *flag_columns).agg(
        F.sum("label").alias("total"), F.count("*").alias("n")
    )
    return (
        id_totals_df.select("target", explode_id_levels(), *flag_columns, "total", "n")
        .groupBy("target", *LEVEL_KEY)
        .agg(
            F.array(
                *(F.expr(f"sum(total) FILTER (WHERE {flag})") for flag in flag_columns)
            ).alias("totals"),
            F.array(
                *(F.expr(f"sum(n) FILTER (WHERE {flag})") for flag in flag_columns)
            ).alias("counts"),
        )
    )


def _compute_column_statistics(df: DataFrame, flag_columns: Sequence[str]) -> DataFrame:
    """Compute a ``varies`` flag per target, view and column, plus the count and mean of numeric measures.

    Rows are pre-aggregated by date, so views and calendar features add no per-row cost.
    """
    measures = {
        "label": "label",
        "square": "label * label",
        **{name: name for name in TEMPERATURE_COLUMNS},
    }
    # Min, max, sum and count expressions for each column.
    agg_exprs = {
        **{
            name: f"min({expr}), max({expr}), sum({expr}), count({expr})"
            for name, expr in measures.items()
        },
        **{
            name: f"double(min({name})), double(max({name})), NULL, NULL"
            for name in KEY_ID_COLUMNS
        },
        **{
            name: f"double({expr}), double({expr}), NULL, NULL"
            for name, expr in CALENDAR_FEATURES.items()
        },
    }
    stack_args = ", ".join(f"'{name}', {exprs}" for name, exprs in agg_exprs.items())
    daily_stats_df = df.groupBy("target", "occupancy_date", *flag_columns).agg(
        F.expr(
            f"stack({len(agg_exprs)}, {stack_args}) AS (column, low, high, total, n)"
        )
    )
    view_stats_df = daily_stats_df.select(
        "*", F.posexplode(F.array(*flag_columns)).alias("view", "is_in")
    ).filter("is_in")
    return view_stats_df.groupBy("target", "view", "column").agg(
        (F.min("low") < F.max("high")).alias("varies"),
        F.sum("n").alias("n"),
        F.try_divide(F.sum("total"), F.sum("n")).alias("mean"),
    )


def _build_view_summary(column_stats: dict[str, Row]) -> ViewSummary:
    if not column_stats:
        raise ValueError("there are no labelled rows to train on")
    label_stats = column_stats["label"]
    predictors = [
        name
        for name in (*KEY_ID_COLUMNS, *TEMPERATURE_COLUMNS, *CALENDAR_FEATURES)
        if column_stats[name].varies
    ]
    temperature_means = {
        name: column_stats[name].mean
        for name in TEMPERATURE_COLUMNS
        if name in predictors
    }
    label_sd = math.sqrt(abs(column_stats["square"].mean - label_stats.mean**2))
    return ViewSummary(
        label_stats.n, label_stats.mean, label_sd, temperature_means, predictors
    )
