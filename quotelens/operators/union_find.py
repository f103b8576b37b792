"""Union-find for computing connected components within a Spark task, on a partition of bounded size."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of ``left[i]`` and ``right[i]`` for every i. An item's label is the smallest index in its set."""
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := labels[labels]) != labels).any():
            labels = grandparents
    return labels


def label_components(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield (node, label) for each node in a partition's (src, dst) edges, where label is its component's root node."""
    edges = pa.Table.from_batches(batches)
    endpoints = pa.concat_arrays(
        [*edges["src"].chunks, *edges["dst"].chunks]
    ).dictionary_encode()
    nodes = endpoints.dictionary
    labels = merge_labels(
        np.arange(len(nodes)), *np.split(endpoints.indices.to_numpy(), 2)
    )
    yield pa.record_batch({"node": nodes, "label": nodes.take(labels)})
