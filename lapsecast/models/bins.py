"""Feature binning: encode training rows as small integer codes that identify the bin of each value."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from lapsecast.models.vectors import (
    THRESHOLD_SAMPLE_ROWS,
    TrainingSet,
    extract_dense_columns,
    stored_entries,
    unwrap_vector,
)
from lapsecast.sources.workspace import materialize


@dataclass(frozen=True)
class Bins:
    """Bin definitions. Code c means feature ``positions[c]`` exceeds ``thresholds[c]`` but not its next threshold.

    Code 0 means the value exceeds no threshold. An encoded row holds the label, one code for each of the first
    ``numbers`` (numeric) features, and then the codes of the indicator features that are 1, padded with zeros.
    """

    numbers: int
    width: int
    positions: np.ndarray
    thresholds: np.ndarray

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(len(self.positions))

    def encode(self, labels: np.ndarray, vectors: pa.StructArray) -> np.ndarray:
        """Encode labels and feature vectors as a matrix of binned rows."""
        rows, indices, values = stored_entries(
            vectors if self.width > self.numbers else vectors[:0]
        )
        rows, indices = (
            entries[(indices >= self.numbers) & (values != 0)]
            for entries in (rows, indices)
        )
        slots = np.arange(len(rows)) - np.searchsorted(rows, rows)
        encoded = np.zeros(
            (len(labels), 2 + max(self.numbers + slots.max(initial=-1), 0)), self.dtype
        )
        encoded[:, 0], encoded[rows, 1 + self.numbers + slots] = (
            labels,
            np.searchsorted(self.positions, indices),
        )
        for position, column in enumerate(_numeric_columns(vectors, self.numbers)):
            start, end = np.searchsorted(self.positions, [position, position + 1])
            bin_indices = np.searchsorted(self.thresholds[start:end], column)
            encoded[:, 1 + position] = np.where(bin_indices, start + bin_indices - 1, 0)
        return encoded

    def exceed(
        self, encoded: np.ndarray, rows: np.ndarray, codes: np.ndarray
    ) -> np.ndarray:
        """Return whether each of the given ``rows`` exceeds the threshold of its corresponding entry in ``codes``."""
        positions = self.positions[codes]
        is_numeric = positions < self.numbers
        is_above = (
            encoded.ravel()[rows * encoded.shape[1] + 1 + positions * is_numeric]
            >= codes
        )
        if len(indicator_idx := np.flatnonzero(~is_numeric)):
            is_above[indicator_idx] = (
                encoded[rows[indicator_idx], 1 + self.numbers :]
                == codes[indicator_idx, None]
            ).any(axis=1)
        return is_above


@dataclass(frozen=True)
class BinnedDataset:
    """A binned training set. Each ``block`` stores a serialized ``coded`` matrix with at most ``columns`` columns."""

    blocks: DataFrame
    bins: Bins
    columns: int


def binned_set(train: TrainingSet, max_bins: int) -> BinnedDataset:
    """Bin and materialize the training rows once, so that all trees can reuse them."""
    bins = _learn_bins(train, max_bins)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(filter(len, batches)):
            block, labels, vectors = (
                column.combine_chunks()
                for column in pa.Table.from_batches(batches).columns
            )
            encoded = bins.encode(labels.to_numpy(), vectors)
            yield pa.record_batch(
                {
                    "block": block[:1],
                    "columns": [encoded.shape[1]],
                    "coded": [encoded.tobytes()],
                }
            )

    df = train.rows.select(
        spark_partition_id().alias("block"), "label", unwrap_vector()
    )
    blocks_df = materialize(
        df.mapInArrow(encode_partition, "block int, columns bigint, coded binary")
    )
    return BinnedDataset(blocks_df, bins, blocks_df.agg(F.max("columns")).first()[0])


def _learn_bins(train: TrainingSet, max_bins: int) -> Bins:
    """Compute thresholds at the quantiles of a bounded sample, using midpoints between values as MLlib does."""
    num_numeric = len(train.encoder.numbers)
    fraction = max(max_bins**2, THRESHOLD_SAMPLE_ROWS) / train.size
    sample = (
        train.rows.sample(min(fraction, 1.0), seed=0)
        .select(unwrap_vector())
        .toArrow()[0]
        .combine_chunks()
    )
    splits = [
        _compute_thresholds(column, max_bins, train.size)
        for column in _numeric_columns(sample, num_numeric)
    ]
    counts = [1, *map(len, splits), *[1] * (train.width - num_numeric)]
    thresholds = np.concatenate(
        [[0.0], *splits, np.full(train.width - num_numeric, 0.5)]
    )
    return Bins(
        num_numeric,
        train.width,
        np.repeat(np.arange(-1, train.width), counts),
        thresholds,
    )


def _compute_thresholds(sample: np.ndarray, max_bins: int, num_rows: int) -> np.ndarray:
    values, counts = np.unique(sample, return_counts=True)
    # Always split a binary feature, since the sample may be missing its rare value.
    if np.isin(values, (0, 1)).all():
        return np.array([0.5])
    split_idx = np.arange(min(len(values), max_bins) - 1)
    if len(values) > max_bins and num_rows <= THRESHOLD_SAMPLE_ROWS:
        split_idx = _quantile_split_indices(counts, max_bins)
    elif len(values) > max_bins:
        quantiles = np.searchsorted(
            np.cumsum(counts), (split_idx + 1) * len(sample) / max_bins
        )
        # When several quantiles fall on one frequent value, shift the duplicates to the next distinct values.
        split_idx = np.unique(
            np.minimum(
                np.maximum.accumulate(quantiles - split_idx) + split_idx,
                len(values) - 2,
            )
        )
    return values[split_idx] / 2 + values[split_idx + 1] / 2


def _quantile_split_indices(counts: np.ndarray, max_bins: int) -> np.ndarray:
    """Return the indices of the values MLlib splits after. Thresholds match MLlib's exactly when it does not subsample."""
    split_idx, target = [], (stride := int(counts.sum()) / max_bins)
    for i, (cum_count, next_cum_count) in enumerate(pairwise(counts.cumsum().tolist())):
        if abs(cum_count - target) < abs(next_cum_count - target):
            split_idx.append(i)
            target += stride
    return np.array(split_idx, np.int64)


def _numeric_columns(vectors: pa.StructArray, num_numeric: int) -> np.ndarray:
    return (
        extract_dense_columns(vectors, np.arange(num_numeric)).T
        if num_numeric
        else np.empty((0, len(vectors)))
    )
