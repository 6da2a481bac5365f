"""Learners for the model search: three model families with several hyperparameter sets, and no deep learning.

Features are passed as SQL expressions over the input DataFrame.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml import Model, classification, regression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightcast.ml.targets import Target
from nightcast.ml.trees import Tree
from nightcast.settings import SEED
from nightcast.shipping import ship_library
from nightcast.storage.files import Folder

LINEAR, FOREST, BOOSTED = FAMILIES = "linear", "random_forest", "boosted_trees"

# Boosting holds out one in this many rows for validation, and continues while a round cuts their loss by this fraction.
VALIDATION_MODULUS = 10
MIN_ROUND_GAIN = 0.01
MAX_ROUNDS = 100

_TREE_COUNT_PARAMS = {FOREST: "numTrees", BOOSTED: "maxIter"}

_TREES_FILE = "trees.json"

_INTERMEDIATE_COLUMNS = ("features", "rawPrediction", "probability", "prediction")

# Declares two classes to tree classifiers, even if the training data contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

# Estimator class and fitted model class for each tree family and target.
_TREE_CLASSES = {
    (FOREST, Target.FULL): (
        classification.RandomForestClassifier,
        classification.RandomForestClassificationModel,
    ),
    (FOREST, Target.OCCUPIED): (
        regression.RandomForestRegressor,
        regression.RandomForestRegressionModel,
    ),
    (BOOSTED, Target.FULL): (
        classification.GBTClassifier,
        classification.GBTClassificationModel,
    ),
    (BOOSTED, Target.OCCUPIED): (
        regression.GBTRegressor,
        regression.GBTRegressionModel,
    ),
}


def assemble_feature_vector(features: Sequence[str]) -> Column:
    """Build the ``features`` vector column. Size metadata keeps Spark ML from running the plan to infer the size."""
    feature_sql = ", ".join(f"double({feature})" for feature in features)
    size_metadata = {"ml_attr": {"num_attrs": len(features)}}
    return array_to_vector(F.expr(f"array({feature_sql})")).alias(
        "features", metadata=size_metadata
    )


@dataclass(frozen=True)
class LinearLearner:
    """A fitted linear or logistic regression. Scoring uses column arithmetic, so no feature vectors are needed."""

    target: Target
    intercept: float
    weights: list[float]

    def expression(self, features: Sequence[str]) -> Column:
        """Return an expression for the predicted count, or the probability of full occupancy."""
        terms = (
            f"{weight!r}D * {feature}"
            for weight, feature in zip(self.weights, features, strict=True)
        )
        return self.target.unlink(F.expr(" + ".join(terms)) + self.intercept)

    def score(
        self, df: DataFrame, features: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add the score as ``output_col``."""
        return df.withColumn(output_col, self.expression(features))

    def predictor(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function for use on executors that scores an ``(n_features, n_rows)`` matrix."""
        weights = np.array(self.weights)
        intercept = self.intercept
        is_classifier = self.target is Target.FULL

        def predict(feature_matrix: np.ndarray) -> np.ndarray:
            raw_score = np.einsum("f,fr->r", weights, feature_matrix) + intercept
            return (1 + np.tanh(raw_score / 2)) / 2 if is_classifier else raw_score

        return predict

    def save(self, folder: Folder) -> None:
        """Write the coefficients."""
        folder.write_text(
            "linear.json",
            json.dumps({"intercept": self.intercept, "weights": self.weights}),
        )


@dataclass(frozen=True)
class TreeLearner:
    """A fitted Spark ML random forest or gradient-boosted trees model."""

    target: Target
    model: Model

    def score(
        self, df: DataFrame, features: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add the predicted count, or the probability of full occupancy, as ``output_col``."""
        score = (
            vector_to_array("probability")[1]
            if self.target is Target.FULL
            else F.col("prediction")
        )
        assembled_df = df.select("*", assemble_feature_vector(features))
        return (
            self.model.transform(assembled_df)
            .withColumn(output_col, score)
            .drop(*_INTERMEDIATE_COLUMNS)
        )

    def save(self, folder: Folder) -> None:
        """Write the trees in Spark ML's format."""
        self.model.save(folder.path)


@dataclass(frozen=True)
class HistogramTreeLearner:
    """A random forest or gradient-boosted trees model trained jointly with others on a large training set."""

    target: Target
    family: str
    trees: Sequence[Tree]

    def score(
        self, df: DataFrame, features: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add the predicted count, or the probability of full occupancy, as ``output_col``."""
        ship_library(df.sparkSession)
        predictor = self.predictor()

        @F.arrow_udf("double")
        def predict(*columns: pa.Array) -> pa.Array:
            return pa.array(
                predictor(
                    np.array(
                        [column.to_numpy(zero_copy_only=False) for column in columns]
                    )
                )
            )

        return df.withColumn(
            output_col, predict(*(F.expr(f"double({feature})") for feature in features))
        )

    def predictor(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function for use on executors that scores an ``(n_features, n_rows)`` matrix."""
        trees = self.trees
        is_forest = self.family == FOREST
        is_classifier = self.target is Target.FULL

        def predict(feature_matrix: np.ndarray) -> np.ndarray:
            raw_score = sum(tree.predict(feature_matrix) for tree in trees)
            if is_forest:
                return raw_score / len(trees)
            return (1 + np.tanh(raw_score)) / 2 if is_classifier else raw_score

        return predict

    def save(self, folder: Folder) -> None:
        """Write the tree nodes as JSON."""
        folder.write_text(
            _TREES_FILE, json.dumps(self.trees, default=np.ndarray.tolist)
        )


Learner = LinearLearner | TreeLearner | HistogramTreeLearner


@dataclass(frozen=True)
class Candidate:
    """A model family with one set of Spark ML hyperparameters. It can be fitted for either target."""

    name: str
    family: str
    settings: Mapping[str, float | int | str]

    @property
    def score_column(self) -> str:
        """Name of the column that holds this candidate's scores."""
        return f"score_{self.name}"

    def describe(self) -> str:
        """Format the settings for display on leaderboards."""
        return ", ".join(f"{name}={value}" for name, value in self.settings.items())

    def sizes(self) -> list["Candidate"]:
        """Return this candidate, then fallbacks for a tight time budget that quarter the tree count down to one."""
        tree_count_param = _TREE_COUNT_PARAMS.get(self.family)
        if self.settings.get(tree_count_param, 1) == 1:
            return [self]
        return [
            self,
            *replace(
                self,
                settings={
                    **self.settings,
                    tree_count_param: self.settings[tree_count_param] // 4 or 1,
                },
            ).sizes(),
        ]

    def stopped_early(self, learner: Learner) -> bool:
        """Return whether boosting stopped early for ``learner``, so allowing more rounds would give the same trees."""
        return self.family == BOOSTED and learner.model.getNumTrees < self.settings.get(
            "maxIter", 1
        )

    def fit(self, train_df: DataFrame, target: Target, seed: int = SEED) -> Learner:
        """Fit ``label`` on the ``features`` vector column. Boosting uses the ``aside`` rows for early stopping."""
        input_df = train_df.select(
            "label", "features", *(["aside"] if self.family == BOOSTED else [])
        )
        if self.family != LINEAR:
            if target is Target.FULL:
                input_df = input_df.withMetadata("label", _BINARY_LABEL_METADATA)
            estimator_cls, _ = _TREE_CLASSES[self.family, target]
            early_stopping_params = {
                "validationIndicatorCol": "aside",
                "validationTol": MIN_ROUND_GAIN,
            }
            if self.family != BOOSTED or not has_train_and_validation_rows(input_df):
                early_stopping_params = {}
            return TreeLearner(
                target,
                estimator_cls(seed=seed, **early_stopping_params, **self.settings).fit(
                    input_df
                ),
            )
        if target is Target.FULL:
            model = classification.LogisticRegression(tol=1e-4, **self.settings).fit(
                input_df
            )
        else:
            model = regression.GeneralizedLinearRegression(**self.settings).fit(
                input_df
            )
        return LinearLearner(
            target, model.intercept, model.coefficients.toArray().tolist()
        )

    def load(self, folder: Folder, target: Target) -> Learner:
        """Load the learner saved in ``folder``."""
        if self.family == LINEAR:
            return LinearLearner(target, **json.loads(folder.read_text("linear.json")))
        if folder.find(_TREES_FILE):
            saved_trees = json.loads(folder.read_text(_TREES_FILE))
            return HistogramTreeLearner(
                target,
                self.family,
                [Tree(*map(np.array, nodes), depth) for *nodes, depth in saved_trees],
            )
        _, model_cls = _TREE_CLASSES[self.family, target]
        return TreeLearner(target, model_cls.load(folder.path))


def has_train_and_validation_rows(df: DataFrame) -> bool:
    """Return whether ``df`` has both training and validation rows. Only very small datasets can lack either."""
    return bool(df.agg(F.min("aside") != F.max("aside")).first()[0])


RIDGE = Candidate("ridge", LINEAR, {"regParam": 0.01})

# Families are interleaved because limiting the number of models selects the first candidates.
CANDIDATES = (
    RIDGE,
    Candidate(
        "forest",
        FOREST,
        {"numTrees": 10, "maxDepth": 7, "maxBins": 64, "featureSubsetStrategy": "0.5"},
    ),
    Candidate(
        "boosted",
        BOOSTED,
        {"maxIter": MAX_ROUNDS, "maxDepth": 5, "maxBins": 64, "stepSize": 0.3},
    ),
    Candidate("strong_ridge", LINEAR, {"regParam": 0.3}),
    Candidate(
        "shallow_forest",
        FOREST,
        {"numTrees": 10, "maxDepth": 5, "featureSubsetStrategy": "onethird"},
    ),
    Candidate(
        "shallow_boosted",
        BOOSTED,
        {"maxIter": MAX_ROUNDS, "maxDepth": 3, "stepSize": 0.4},
    ),
    Candidate(
        "deep_forest",
        FOREST,
        {"numTrees": 16, "maxDepth": 9, "maxBins": 64, "minInstancesPerNode": 20},
    ),
    Candidate(
        "slow_boosted",
        BOOSTED,
        {"maxIter": MAX_ROUNDS, "maxDepth": 4, "maxBins": 128, "stepSize": 0.2},
    ),
    Candidate("weak_ridge", LINEAR, {"regParam": 0.001}),
    Candidate(
        "deep_boosted",
        BOOSTED,
        {"maxIter": MAX_ROUNDS, "maxDepth": 7, "maxBins": 128, "stepSize": 0.2},
    ),
)
