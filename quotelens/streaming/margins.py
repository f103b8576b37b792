"""Streaming margin suggestions from a saved linear model."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from quotelens.models.features import column_medians, training_rows, with_features
from quotelens.models.linear import fit_linear, linear_prediction
from quotelens.settings import Settings
from quotelens.sources.store import Store
from quotelens.streaming.job import LiveJob
from quotelens.sources.keyed import append_idempotent

_MODEL_FILE = "margin_model.json"


@dataclass(frozen=True)
class MarginModel:
    """A linear margin model, with the imputation values and pricing year needed to score raw analyst sheet rows."""

    medians: dict[str, float]
    year: int
    coefficients: list[float]

    @classmethod
    def fit(cls, sheet_df: DataFrame, settings: Settings) -> MarginModel:
        """Compute the medians and fit a least-squares model from a full analyst sheet."""
        medians = column_medians(sheet_df)
        year = settings.as_of.year
        training_df = training_rows(
            with_features(sheet_df, medians, year), settings.as_of, settings.models
        )
        return cls(medians, year, fit_linear(training_df))

    @staticmethod
    def is_saved(store: Store) -> bool:
        """Return whether the store contains a saved model."""
        return (store.folder / _MODEL_FILE).exists()

    @classmethod
    def load(cls, store: Store) -> MarginModel:
        """Load the saved model from the store."""
        return cls(**json.loads(store.folder.read_text(_MODEL_FILE)))

    def save(self, store: Store) -> None:
        """Save the model. A store holds only one, so that all its scores are comparable."""
        store.folder.create_text(_MODEL_FILE, json.dumps(asdict(self)))

    def score(self, sheet_df: DataFrame) -> DataFrame:
        """Add the features and the ``dm_linear`` prediction to a batch or streaming DataFrame of sheet rows."""
        features_df = with_features(sheet_df, self.medians, self.year)
        return features_df.withColumn("dm_linear", linear_prediction(self.coefficients))


class MarginScoring(LiveJob):
    """Appends a margin suggestion for each incoming sheet row, using the saved model without retraining."""

    name = "live_margin_suggestions"
    source = "analyst_sheet"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            MarginModel.load(self.store)
            .score(stream)
            .select("sheet_row", "sec_id", "dm_linear", "filled_count")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        append_idempotent(self.store.table(self.name), batch, batch_id)

    def result(self) -> DataFrame:
        return self.store.table(self.name).read()
