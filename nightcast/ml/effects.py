"""Two explanatory linear models: the drivers of full occupancy, and per-program effects on the occupied count."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightcast.functions.occupancy import capacity_kind
from nightcast.ml.targets import Target
from nightcast.operators.columns import create_literal_df
from nightcast.operators.joins import join_dimension
from nightcast.storage.scratch import materialize

FRIDAY, SATURDAY = 6, 7
MAX_ITERATIONS = 50

# The effects that all programs share, as (term, level).
SHARED_EFFECTS = (
    ("intercept", 1),
    *(("month", month) for month in range(1, 13)),
    *(("weekday", weekday) for weekday in range(1, 8)),
)


@dataclass(frozen=True)
class FitResult:
    """Fitted coefficients and convergence status."""

    coefficients: DataFrame
    iterations: int
    converged: bool


def fit_full_occupancy_logit(df: DataFrame) -> FitResult:
    """Fit an unpenalized logistic regression of full occupancy on ``temp_avg`` and weekend and bed-capacity flags.

    Rows with identical predictors are first aggregated into one weighted proportion. The likelihood is unchanged,
    and each iteration scans the distinct temperatures instead of the full history. Constant terms get coefficient 0.
    """
    terms = {
        "temp_avg": F.col("temp_avg"),
        "weekend": F.dayofweek("occupancy_date").isin(FRIDAY, SATURDAY).cast("double"),
        "bed": (capacity_kind(F.col("capacity_type")) == "Bed").cast("double"),
    }
    grouped = (
        df.dropna(subset=["temp_avg", "occupancy_rate"])
        .withColumns(terms)
        .groupBy(*terms)
    )
    proportions = materialize(
        grouped.agg(
            F.avg(Target.FULL.label()).alias("label"), F.count("*").alias("weight")
        )
    )
    varying_flags = ((F.min(term) < F.max(term)).alias(term) for term in terms)
    stats = proportions.agg(F.sum("weight").alias("n"), *varying_flags).first()
    estimates, iterations = {}, 0
    if stats.n:
        varying_terms = [term for term in terms if stats[term]]
        features_df = VectorAssembler(
            inputCols=varying_terms, outputCol="features"
        ).transform(proportions)
        estimator = GeneralizedLinearRegression(
            family="binomial", weightCol="weight", maxIter=MAX_ITERATIONS, tol=1e-8
        )
        model = estimator.fit(features_df)
        estimates = {
            "intercept": model.intercept,
            **dict(zip(varying_terms, model.coefficients.toArray().tolist())),
        }
        iterations = model.summary.numIterations
    coefficient_rows = [
        (term, estimates.get(term, 0.0), stats.n or 0) for term in ("intercept", *terms)
    ]
    coefficients = create_literal_df(
        df.sparkSession,
        coefficient_rows,
        "term string, coefficient double, n_rows bigint",
    )
    return FitResult(
        coefficients, iterations, converged=0 < iterations < MAX_ITERATIONS
    )


def fit_program_effects(df: DataFrame, penalty: float = 1.0) -> FitResult:
    """Fit a ridge regression of ``occupied`` on an intercept and program, month and weekday effects.

    Given the shared effects, each program's effect is its shrunken mean residual. Substituting that into the
    normal equations (their Schur complement) leaves a system of 20 unknowns whose entries are sums over the
    programs. This gives the exact solution in one pass over the data, regardless of the number of programs.
    """
    levels = _shared_effect_levels()
    cell_totals = materialize(
        df.groupBy(
            "program_id", *(level.alias(term) for term, level in levels.items())
        ).agg(F.count("occupied").alias("n"), F.sum("occupied").alias("total"))
    )
    indicators = [
        (F.col(term) == level).cast("double") for term, level in SHARED_EFFECTS
    ]
    level_totals = cell_totals.groupBy(*levels).agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )
    program_totals = cell_totals.groupBy("program_id").agg(
        F.array(*(F.sum(indicator * F.col("n")) for indicator in indicators)).alias(
            "counts"
        ),
        F.sum("total").alias("total"),
        (1 / (F.sum("n") + penalty)).alias("shrink"),
    )
    # Both parts of the Schur complement are sums of weighted outer products; the program terms are negated.
    shared_terms = level_totals.select(
        F.array(*indicators).alias("x"), F.col("n").alias("weight"), "total"
    )
    program_terms = program_totals.selectExpr(
        "counts AS x", "-shrink AS weight", "-shrink * total AS total"
    )
    matrix, rhs = _build_normal_equations(shared_terms.unionByName(program_terms))
    matrix += np.diag(
        [0.0 if term == "intercept" else penalty for term, _ in SHARED_EFFECTS]
    )
    shared_effects = np.linalg.lstsq(matrix, rhs, rcond=None)[0].tolist()

    explained = sum(
        F.col("counts")[index] * effect for index, effect in enumerate(shared_effects)
    )
    program_effects = program_totals.select(
        F.lit("program"), "program_id", (F.col("total") - explained) * F.col("shrink")
    )
    shared_rows = [
        (*term_level, effect)
        for term_level, effect in zip(SHARED_EFFECTS, shared_effects, strict=True)
    ]
    effects = create_literal_df(
        df.sparkSession, shared_rows, "term string, level bigint, effect double"
    ).union(program_effects)
    residual = np.linalg.norm(matrix @ shared_effects - rhs)
    return FitResult(
        effects,
        iterations=1,
        converged=bool(residual <= 1e-8 * max(np.linalg.norm(rhs), 1.0)),
    )


def with_fitted_counts(df: DataFrame, effects: DataFrame) -> DataFrame:
    """Add ``fitted_occupied`` using the effects from ``fit_program_effects``. Unseen programs get an effect of 0."""
    is_program = F.col("term") == "program"
    program_effects = effects.filter(is_program).select(
        F.col("level").alias("program_id"), F.col("effect").alias("_effect")
    )
    shared_effects = sorted(effects.filter(~is_program).collect())
    fitted = F.zeroifnull("_effect")
    for term, level in _shared_effect_levels().items():
        fitted += F.element_at(
            F.lit([row.effect for row in shared_effects if row.term == term]), level
        )
    return (
        join_dimension(df, program_effects, ["program_id"])
        .withColumn("fitted_occupied", fitted)
        .drop("_effect")
    )


def _shared_effect_levels() -> dict[str, Column]:
    return {
        "intercept": F.lit(1),
        "month": F.month("occupancy_date"),
        "weekday": F.dayofweek("occupancy_date"),
    }


def _build_normal_equations(terms_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the matrix ``sum(weight * x * x')`` and the right-hand side ``sum(total * x)``."""
    size = len(SHARED_EFFECTS)
    exploded = terms_df.select("*", F.posexplode("x").alias("index", "value"))
    sums = exploded.groupBy("index").agg(
        F.array(
            *(
                F.sum(F.col("weight") * F.col("value") * F.col("x")[j])
                for j in range(size)
            )
        ).alias("row"),
        F.sum(F.col("total") * F.col("value")).alias("right"),
    )
    matrix = np.zeros((size, size))
    rhs = np.zeros(size)
    for equation in sums.collect():
        matrix[equation["index"]], rhs[equation["index"]] = (
            equation["row"],
            equation["right"],
        )
    return matrix, rhs
