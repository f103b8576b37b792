"""Tests for tree models: brute-force comparisons where deterministic, otherwise invariants and holdout error."""

import math
import tracemalloc
import zlib
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from quotelens.models.evaluation import compare_models_on_holdout
from quotelens.models.features import FEATURES
from quotelens.queries import STANDARD, margins
from quotelens.session import materialize
from tests.support import values


def brute_force_tree(features, labels, weights, max_depth=math.inf):
    """Fit a regression tree by trying every split at every node and return its prediction function."""

    def weighted_sse(mask):
        return np.sum(
            weights[mask]
            * (labels[mask] - np.average(labels[mask], weights=weights[mask])) ** 2
        )

    splits = [
        (
            weighted_sse(column <= threshold) + weighted_sse(column > threshold),
            feature_index,
            threshold,
        )
        for feature_index, column in enumerate(features.T)
        for threshold in np.convolve(np.unique(column), [0.5, 0.5], "full")[1:-1]
    ]
    if not max_depth or not splits or np.ptp(labels) == 0:
        return lambda row: np.average(labels, weights=weights)
    _, feature_index, threshold = min(splits)
    masks = (
        features[:, feature_index] <= threshold,
        features[:, feature_index] > threshold,
    )
    predict_left, predict_right = (
        brute_force_tree(features[mask], labels[mask], weights[mask], max_depth - 1)
        for mask in masks
    )
    return lambda row: (
        predict_left(row) if row[feature_index] <= threshold else predict_right(row)
    )


def brute_force_boosting(features, labels, weights, max_trees):
    """Fit AdaBoost.R2 and return the number of trees and the training set predictions."""
    tree_predictions, tree_weights = [], []
    for _ in range(max_trees):
        predictions = np.array(
            list(map(brute_force_tree(features, labels, weights, 3), features))
        )
        losses = abs(labels - predictions) / abs(labels - predictions).max()
        avg_loss = np.average(losses, weights=weights)
        if avg_loss >= 0.5:
            break
        tree_predictions.append(predictions)
        tree_weights.append(math.log((1 - avg_loss) / avg_loss))
        weights = weights * (avg_loss / (1 - avg_loss)) ** (1 - losses)
    return len(tree_predictions), np.quantile(
        tree_predictions, 0.5, axis=0, weights=tree_weights, method="inverted_cdf"
    )


def measure_peak_memory(func, *args):
    tracemalloc.start()
    try:
        func(*args)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def measure_task_peak_memory(batches):
    """Return the peak memory of a task that streams its batches without buffering them."""
    return measure_peak_memory(sum, map(len, batches))


def table(spark, labels, weights=1, **features):
    columns = {name: features.get(name, 1.0) for name in FEATURES}
    pandas_df = pd.DataFrame(
        {
            "sheet_row": range(len(labels)),
            "new_dm": labels,
            "row_weight": weights,
            **columns,
        }
    )
    return materialize(spark.createDataFrame(pandas_df).coalesce(2))


@pytest.fixture(scope="module")
def noisy(spark):
    """Build a dataset with noisy step-plus-linear labels, where a third of the rows share one feature vector."""
    rng = np.random.default_rng(1)
    wal, margin = rng.uniform(0, 10, (2, 600)).round(1)
    wal[::3], margin[::3] = 5.0, 2.0
    labels = 50 * margin + 200 * (wal > 7) + rng.normal(0, 10, 600)
    return table(spark, labels, rng.integers(1, 3, 600), wal=wal, floater_margin=margin)


def test_all_models_beat_mean_baseline_on_holdout_securities(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    sec_ids = [
        row.sec_id for row in margins.margin_training_set(spark, data_dir).collect()
    ]
    holdout_count = sum(
        sec_id is not None and zlib.crc32(sec_id.encode()) % 10 < 3
        for sec_id in sec_ids
    )
    (train_count, test_count, baseline_error, *model_errors), *extra_rows = (
        margins.margin_holdout_comparison(spark, data_dir).collect()
    )
    assert (train_count, test_count, extra_rows) == (
        len(sec_ids) - holdout_count,
        holdout_count,
        [],
    )
    assert max(model_errors) < baseline_error


def test_comparison_returns_null_metrics_for_empty_holdout(noisy):
    null_ids_df = noisy.withColumn("sec_id", lit(None).cast("string"))
    assert values(compare_models_on_holdout(null_ids_df, STANDARD.models)) == [
        (600, 0, None, None, None, None, None)
    ]
