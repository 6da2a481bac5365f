"""Scoring and persistence for a trained model: its feature preparation, base learners and optional meta-learner."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightcast.concurrency import parallel_map
from nightcast.functions.occupancy import to_yes_no
from nightcast.ml.learners import RIDGE, Candidate, Learner, LinearLearner
from nightcast.ml.metrics import DEFAULT_THRESHOLD
from nightcast.ml.preparation import Preparation, encode
from nightcast.ml.targets import Target
from nightcast.operators.columns import find_matching_columns
from nightcast.storage.commits import iter_commits, new_commit
from nightcast.storage.files import Folder

# Combines the base learners of a stacked ensemble.
META_LEARNER = RIDGE


def meta_learner_inputs(members: Sequence[Candidate], target: Target) -> list[str]:
    """Return the meta-learner's feature expressions: each member's predicted count or log odds."""
    return [target.link(member.score_column) for member in members]


@dataclass(frozen=True)
class OccupancyModel:
    """Feature preparation followed by a single learner, or by several learners stacked with a ``combiner``.

    A classifier predicts full occupancy when the probability is at least ``threshold``.
    """

    preparation: Preparation
    members: Sequence[Candidate]
    learners: Sequence[Learner]
    combiner: LinearLearner | None = None
    threshold: float = DEFAULT_THRESHOLD

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the model's score as ``output_col``, plus one score column per member. Rows are scored independently."""
        scored_df = self.score_encoded(encode(df, self.preparation), output_col)
        return scored_df.select(*df.columns, *self.member_columns, output_col)

    def score_encoded(self, df: DataFrame, output_col: str) -> DataFrame:
        """Like ``score``, for rows that are already encoded, possibly for another model as well."""
        for column, learner in zip(self.member_columns, self.learners, strict=True):
            df = learner.score(df, self.preparation.features(), column)
        if self.combiner is None:
            return df.withColumn(output_col, F.col(self.member_columns[0]))
        return df.withColumn(
            output_col,
            self.combiner.expression(
                meta_learner_inputs(self.members, self.preparation.target)
            ),
        )

    @property
    def member_columns(self) -> list[str]:
        """Names of the member score columns added by ``score``."""
        return [member.score_column for member in self.members]

    def label(self, probability: Column) -> Column:
        """Convert a probability to a ``Yes`` or ``No`` label using the threshold."""
        return to_yes_no(probability >= self.threshold)

    def save(self, models_dir: Folder) -> None:
        """Commit this as the current model for its target. Earlier versions are kept, and partial writes are ignored."""
        components = {
            f"members/{member.name}": learner
            for member, learner in zip(self.members, self.learners, strict=True)
        }
        components["preparation"] = self.preparation
        if self.combiner:
            components["combiner"] = self.combiner
        metadata = {
            "members": [asdict(member) for member in self.members],
            "stacked": bool(self.combiner),
            "threshold": self.threshold,
        }
        with new_commit(models_dir.child(self.preparation.target), "replace") as folder:
            parallel_map(
                folder.spark,
                lambda name: components[name].save(folder.child(name)),
                components,
            )
            folder.write_text("model.json", json.dumps(metadata, indent=2))

    @staticmethod
    def is_saved(models_dir: Folder, target: Target) -> bool:
        """Return whether ``models_dir`` contains a saved model for ``target``."""
        return any(iter_commits(models_dir.child(target)))

    @classmethod
    def load(cls, models_dir: Folder, target: Target) -> "OccupancyModel":
        """Load the most recently saved model for ``target``."""
        folder = next(iter_commits(models_dir.child(target)), None)
        if folder is None:
            raise FileNotFoundError(
                f"{models_dir.path} holds no model of the target {target}"
            )
        metadata = json.loads(folder.read_text("model.json"))
        members = [Candidate(**member) for member in metadata["members"]]
        learners = parallel_map(
            folder.spark,
            lambda member: member.load(folder.child(f"members/{member.name}"), target),
            members,
        )
        combiner = (
            META_LEARNER.load(folder.child("combiner"), target)
            if metadata["stacked"]
            else None
        )
        preparation = Preparation.load(folder.child("preparation"))
        return cls(preparation, members, learners, combiner, metadata["threshold"])


def score_both_targets(df: DataFrame, models_dir: Folder) -> DataFrame:
    """Add ``prob_yes``, ``pred_fully_occupied`` and ``occupied_score`` from the two saved models.

    ``base_probs`` and ``base_scores`` list what their members said. The models get to see only the night and the
    columns that are named like ids or temperatures.
    """
    classifier, regressor = parallel_map(
        models_dir.spark, lambda target: OccupancyModel.load(models_dir, target), Target
    )
    input_df = df.select(
        F.struct("*").alias("_row"),
        "occupancy_date",
        *find_matching_columns(df, "*_id", "temp*"),
    )
    encoded_df = encode(input_df, classifier.preparation, regressor.preparation)
    classified_df = classifier.score_encoded(encoded_df, "prob_yes")
    base_probs_df = classified_df.withColumn(
        "base_probs", F.array(classifier.member_columns)
    ).drop(*classifier.member_columns)
    scored_df = regressor.score_encoded(base_probs_df, "occupied_score")
    predicted_label = classifier.label(F.col("prob_yes")).alias("pred_fully_occupied")
    base_scores = F.array(regressor.member_columns).alias("base_scores")
    return scored_df.select(
        "_row.*",
        "base_probs",
        "prob_yes",
        predicted_label,
        base_scores,
        "occupied_score",
    )
