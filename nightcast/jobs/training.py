"""Training jobs. Each fits on the training period and persists the result; later steps use the persisted copy."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcast.concurrency import parallel_map
from nightcast.functions.occupancy import round_half_even
from nightcast.ml.effects import (
    FitResult,
    fit_full_occupancy_logit,
    fit_program_effects,
)
from nightcast.ml.leaderboard import build_leaderboard
from nightcast.ml.levels import get_known_levels
from nightcast.ml.model import score_both_targets
from nightcast.ml.search import (
    ALL_MODELS,
    BEST_OF_FAMILY,
    FULL_SEARCH,
    SearchResult,
    SearchConfig,
    search_models,
)
from nightcast.ml.targets import Target
from nightcast.ml.training import fit_models
from nightcast.ml.validation import backtest
from nightcast.operators.joins import join_dimension
from nightcast.plans.modeling import in_training, build_window_examples
from nightcast.settings import (
    COHORT_ORGANIZATION_IDS,
    HORIZON_NIGHTS,
    MODELING_WINDOW,
    ModelingWindow,
)
from nightcast.storage.files import Folder
from nightcast.storage.scratch import materialize
from nightcast.storage.table import Table
from nightcast.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Leaderboard models used for scoring in the nightly forecast.
PRODUCTION_MODELS = {Target.FULL: ALL_MODELS, Target.OCCUPIED: BEST_OF_FAMILY}


@dataclass(frozen=True)
class ModelingSets:
    """Training and test sets, split at the cutoff date."""

    train: DataFrame
    test: DataFrame

    @classmethod
    def build(
        cls,
        history: DataFrame,
        observations: DataFrame,
        cohort: Sequence[int] | None = COHORT_ORGANIZATION_IDS,
        window: ModelingWindow = MODELING_WINDOW,
    ) -> "ModelingSets":
        """Build and split the cohort's examples, materializing them because training makes many passes."""
        examples = materialize(
            build_window_examples(history, observations, cohort, window)
        )
        return cls(
            examples.filter(F.col("split") == "train"),
            examples.filter(F.col("split") == "test"),
        )


def train(
    datasets: ModelingSets,
    model_names: Mapping[Target, str | None],
    warehouse: Warehouse,
    search_config: SearchConfig = FULL_SEARCH,
    model_dir: Folder | None = None,
) -> None:
    """Run a model search per target, write its leaderboard and save the named model (the best one if ``None``)."""

    def save_result(result: SearchResult) -> None:
        target = result.preparation.target
        get_leaderboard_table(warehouse, target).replace(
            build_leaderboard(result, datasets.test)
        )
        result.model(model_names[target]).save(model_dir or warehouse.models)

    parallel_map(
        warehouse.spark,
        save_result,
        search_models(datasets.train, list(model_names), search_config),
    )


def get_leaderboard_table(warehouse: Warehouse, target: Target) -> Table:
    """Return the leaderboard table from the latest model search for ``target``."""
    return warehouse.table(f"leaderboard_{target}")


def train_linear_models(
    train_df: DataFrame, model_dir: Folder, targets: Sequence[Target] = tuple(Target)
) -> None:
    """Fit and save a linear model per target. This takes a few passes over the data, versus hundreds for a search."""
    parallel_map(
        model_dir.spark,
        lambda model: model.save(model_dir),
        fit_models(train_df, targets),
    )


def score_history(
    examples: DataFrame,
    warehouse: Warehouse,
    model_dir: Folder,
    window: ModelingWindow = MODELING_WINDOW,
) -> Table:
    """Write both saved models' scores for all examples, flagging programs seen in training."""
    seen_programs = (
        examples.filter(in_training(window))
        .select("program_id", F.lit(True).alias("seen_program"))
        .distinct()
    )
    scored = join_dimension(
        score_both_targets(examples, model_dir), seen_programs, ["program_id"]
    ).fillna(False, ["seen_program"])
    pred_occupied = round_half_even(F.col("occupied_score")).alias("pred_occupied")
    table = warehouse.table("history_scores")
    table.replace(
        scored.select(
            "record_id", "occupancy_date", "seen_program", "prob_yes", pred_occupied
        )
    )
    return table


def save_backtest(
    history: DataFrame,
    observations: DataFrame,
    warehouse: Warehouse,
    origins: Sequence[date],
    start: date = MODELING_WINDOW.start,
) -> Table:
    """Write backtest occupancy forecasts for all organizations, training from ``start`` through each origin."""
    window = ModelingWindow(
        start, max(origins), max(origins) + timedelta(days=HORIZON_NIGHTS)
    )
    table = warehouse.table("backtest")
    table.replace(
        backtest(build_window_examples(history, observations, None, window), origins)
    )
    return table


def save_category_levels(train_df: DataFrame, warehouse: Warehouse) -> Table:
    """Write the levels of the nine categorical ID columns seen in the training set."""
    table = warehouse.table("category_levels")
    table.replace(get_known_levels(train_df))
    return table


def save_full_occupancy_odds(examples: DataFrame, warehouse: Warehouse) -> Table:
    """Write the effects of temperature, weekends and bed capacity on the odds of full occupancy."""
    return _save_fit(fit_full_occupancy_logit(examples), warehouse.table("full_odds"))


def save_program_effects(examples: DataFrame, warehouse: Warehouse) -> Table:
    """Write the effect of every program, month and weekday on the occupied count."""
    return _save_fit(fit_program_effects(examples), warehouse.table("program_effects"))


def _save_fit(fit: FitResult, table: Table) -> Table:
    log_level = logging.INFO if fit.converged else logging.WARNING
    logger.log(
        log_level,
        "%s: %d iterations, converged: %s",
        table.home.path,
        fit.iterations,
        fit.converged,
    )
    convergence_cols = {
        "iterations": F.lit(fit.iterations),
        "converged": F.lit(fit.converged),
    }
    table.replace(fit.coefficients.withColumns(convergence_cols))
    return table
