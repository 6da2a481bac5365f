"""Executor-side processing of stretches: consecutive rows with the same IDs, packed into one row of nightly records.

The ID encodings (nine per fold and target) are then joined, stored and read once per stretch instead of once per row.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from nightcast.ml.blocks import RUN_ROWS, Block, with_nights
from nightcast.ml.bundles import FeatureBundle, bundled, unbundled
from nightcast.ml.targets import Target
from nightcast.schemas import KEY_ID_COLUMNS, TEMPERATURE_COLUMNS

# Record layout for one night. Missing labels and temperatures are stored as NaN.
NIGHT = np.dtype(
    [
        *((str(target), "f8") for target in Target),
        *((name, "f4") for name in TEMPERATURE_COLUMNS),
        *((name, "i4") for name in ("day", "fold", "key")),
        ("aside", "?"),
    ],
    align=True,
)


class FeatureSpec(NamedTuple):
    """A view's feature definition: ``n_ids`` ID encodings, the temperatures and ``calendar`` features for ``days``."""

    target: Target
    n_ids: int
    temperature_means: Mapping[str, float]
    days: np.ndarray
    calendar: np.ndarray

    def block(
        self, nights: np.ndarray, encodings: FeatureBundle, mask: np.ndarray
    ) -> Block | None:
        """Build a block from the labelled records selected by ``mask``, or return None if there are none."""
        row_indices = np.flatnonzero(mask & ~np.isnan(nights[self.target]))
        if not len(row_indices):
            return None
        records, bundles = nights.take(row_indices), []
        if self.n_ids:
            (used_codes,), codes = bundled(encodings.codes.take(row_indices)[None])
            bundles.append(
                FeatureBundle(encodings.table.take(used_codes, axis=1), codes)
            )
        for name, mean in self.temperature_means.items():
            bundles.append(
                bundled(
                    np.where(
                        np.isnan(records[name]), np.float32(mean), records[name]
                    ).astype(float)[None]
                )
            )
        if len(self.calendar) or not bundles:
            bundles.append(
                bundled(
                    records["day"][None]
                    if len(self.calendar)
                    else np.zeros((1, len(row_indices)))
                )
            )
        labels = records[self.target].copy()
        if np.array_equal(labels, labels_float32 := labels.astype(np.float32)):
            labels = labels_float32
        block = Block(
            bundles,
            labels,
            records["aside"].copy(),
            records["key"].astype(np.uint32),
            {},
        )
        return (
            with_nights(self.days, self.calendar, block)
            if len(self.calendar)
            else block
        )


def stretched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows of ID columns and ``NIGHT`` fields into stretches. A stretch never spans batches."""
    for batch in filter(len, batches):
        ids, nights = batch.select(KEY_ID_COLUMNS), np.zeros(len(batch), NIGHT)
        for name in NIGHT.names:
            nights[name] = np.asarray(batch[name])
        id_matrix = np.array(
            [
                np.asarray(values)
                for column in ids.columns
                for values in (column.is_null(), column.fill_null(0))
            ]
        )
        boundaries = (
            np.flatnonzero((id_matrix[:, 1:] != id_matrix[:, :-1]).any(axis=0)) + 1
        )
        packed_records = pa.array(
            [stretch.tobytes() for stretch in np.split(nights, boundaries)]
        )
        yield ids.take([0, *boundaries]).append_column("nights", packed_records)


def training_blocks(
    recipe: FeatureSpec, left_out: int, stretches: Iterable[Sequence]
) -> Iterator[Block]:
    """Yield training blocks excluding fold ``left_out``. Each stretch holds its records and the view's encodings."""
    for nights, encodings in _runs(stretches):
        if block := recipe.block(nights, encodings, nights["fold"] != left_out):
            yield block


def held_out_scores(
    folds: Sequence[tuple[FeatureSpec, Mapping[str, Callable]]],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each labelled record's fold, label and out-of-fold scores. Stretches must include every fold's encodings."""
    fold_offsets = np.cumsum([recipe.n_ids for recipe, _ in folds])
    stretches = (
        [cell.as_py() for cell in row]
        for batch in batches
        for row in zip(*batch.columns)
    )
    for nights, (table, codes) in _runs(stretches):
        for fold, ((recipe, predict_fns), fold_table) in enumerate(
            zip(folds, np.split(table, fold_offsets))
        ):
            if block := recipe.block(
                nights, FeatureBundle(fold_table, codes), nights["fold"] == fold
            ):
                features, labels = unbundled(block.bundles), block.label.astype(float)
                scores = {
                    name: predict(features) for name, predict in predict_fns.items()
                }
                yield pa.record_batch(
                    {
                        "fold": np.full(len(labels), fold, np.int32),
                        "label": labels,
                        **scores,
                    }
                )


def _runs(stretches: Iterable[Sequence]) -> Iterator[tuple[np.ndarray, FeatureBundle]]:
    """Yield records and their encodings in chunks of whole stretches, flushing at ``RUN_ROWS`` records or more."""

    def concat_stretches(buffer: list[Sequence]) -> tuple[np.ndarray, FeatureBundle]:
        packed_records, *encodings = zip(*buffer)
        codes = np.repeat(
            np.arange(len(buffer)),
            [len(payload) // NIGHT.itemsize for payload in packed_records],
        )
        return np.frombuffer(b"".join(packed_records), NIGHT), FeatureBundle(
            np.array(encodings, float), codes
        )

    buffer, buffered_bytes = [], 0
    for stretch in stretches:
        buffer.append(stretch)
        buffered_bytes += len(stretch[0])
        if buffered_bytes >= RUN_ROWS * NIGHT.itemsize:
            yield concat_stretches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield concat_stretches(buffer)
