"""Document quality classifier, trained on document-level labels with attention pooling over passages."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightcast.llm.models import attention
from nightcast.llm.models.learning import Weights
from nightcast.llm.support.batches import slice_by_bytes, make_text_udf
from nightcast.llm.support.sampling import bounded_sample
from nightcast.llm.text.passages import NUM_FEATURES, featurize_passages

QUALITY_THRESHOLD = 0.5
MAX_TRAINING_DOCUMENTS = 6000
MAX_TRAINING_BYTES = 16 << 20


@dataclass(frozen=True)
class QualityModel:
    """Scores document quality using only the document's text."""

    weights: Weights

    def assess(self, text: Column | str) -> Column:
        """Return a struct of ``score`` (the probability of label 1) and ``attention`` (per-passage weights).

        All passages contribute to the score. Null and empty texts are both scored as a single empty passage.
        """
        return make_text_udf(self._assess, "score double, attention array<double>")(
            text
        )

    def _assess(self, texts: pa.Array) -> pa.Array:
        passages = featurize_passages(texts)
        result = attention.forward(self.weights, *passages)
        attention_weights = pa.ListArray.from_arrays(passages.offsets, result.attention)
        return pa.StructArray.from_arrays(
            [pa.array(result.probability), attention_weights], ["score", "attention"]
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_bytes: int = MAX_TRAINING_BYTES,
    steps: int = 600,
    seed: int = 0,
) -> QualityModel:
    """Train on the rows of ``docs`` (``doc_id, text``) labelled 0 or 1 in ``labels`` (``doc_id, quality``).

    The training sample is capped at ``max_documents`` untruncated texts and ``max_bytes`` bytes. Null ids, null
    labels and ids with conflicting labels are excluded, and duplicate rows count once. With no labelled text, the
    model scores every document 0.5.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    sampled_labels = consistent_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    labelled_docs = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "label")
    )
    sample = bounded_sample(labelled_docs, "text", max_documents, max_bytes)

    texts, bags = sample["text"].combine_chunks(), []
    for row_slice in slice_by_bytes(texts):
        features, offsets = featurize_passages(texts[row_slice])
        bags += np.split(features.astype(np.float16), offsets[1:])[:-1]
    return QualityModel(
        attention.train(
            bags,
            sample["label"].to_numpy().astype(np.float32),
            NUM_FEATURES,
            steps,
            seed,
        )
    )


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id, score, attention`` for each row of ``docs``, including duplicate rows and null ids."""
    return docs.select("doc_id", model.assess("text").alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def keep_good_documents(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to rows scoring at least ``threshold``, preserving all columns. Requires no shuffle."""
    return docs.filter(model.assess("text")["score"] >= threshold)
