"""Business rules and per-run settings. Invalid values are rejected on construction."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Any

from quotelens.functions.dates import check_date_style
from quotelens.sources.database import DatabaseConfig

# Priority of quote types within a single day; lower values take precedence.
BIAS_PRIORITY = {
    "TRADE": 1,
    "TRADE CONFIRM": 1,
    "BWIC COVER": 2,
    "BID": 3,
    "MARKET": 3,
    "BUYER": 3,
    "BWIC REO": 5,
    "BWIC TALK": 5,
    "BWIC": 5,
    "OFFER": 6,
    "VALUATION": 7,
}

# Rank of quote types across a lookback window; lower values take precedence and unlisted types rank last.
BIAS_RANK = {
    "TRADE CONFIRM": 1,
    "BWIC COVER": 2,
    "BID": 3,
    "MARKET": 3,
    "BWIC REO": 3,
    "COLOR": 3,
    "OFFER": 4,
    "BWIC TALK": 5,
    "VALUATION": 6,
}

# Each bin index is stored in a single byte.
MAX_BOOSTING_BINS = 256


def _check_whole_number(name: str, value: object, minimum: int) -> None:
    if type(value) is not int or value < minimum:
        raise ValueError(
            f"{name} must be a whole number of at least {minimum}, not {value!r}"
        )


def _check_text_lists(config: object, *field_names: str) -> None:
    for name in field_names:
        value = getattr(config, name)
        if not isinstance(value, (list, tuple)) or not all(
            isinstance(item, str) for item in value
        ):
            raise ValueError(f"{name} must be a list of names, not {value!r}")


@dataclass(frozen=True)
class UniverseRules:
    """Rules that define the pricing universe. Securities in ``excluded_sectors`` are priced but receive no color."""

    sec_type: str = "CLO"
    status: str = "Approved"
    excluded_sectors: Sequence[str] = ("All", "CDO", "CDO_Flat", "TruPS", "CRT")

    def __post_init__(self) -> None:
        _check_text_lists(self, "excluded_sectors")


@dataclass(frozen=True)
class ColorRules:
    """Rules for filtering and ranking quotes.

    Attributes:
        tainted: Untrusted dealers, whose quotes need a confidence of at least ``min_confidence``.
        blocked: Dealers whose quotes are always excluded.
        test_owner: The account that receives test traffic.
        min_confidence: The parser confidence at or above which a quote is always trusted.
        other_priority: The default priority for a bias not listed in ``bias_priority``.
        band: The minimum and maximum plausible price in ``banded_sectors``.
        currency: Only securities in this currency get color records.
    """

    tainted: Sequence[str] = ()
    blocked: Sequence[str] = ()
    test_owner: str = "DEMO"
    min_confidence: int = 8
    bias_priority: Mapping[str, int] = field(default_factory=BIAS_PRIORITY.copy)
    other_priority: int = 10
    bias_rank: Mapping[str, int] = field(default_factory=BIAS_RANK.copy)
    band: tuple[float, float] = (10.0, 105.0)
    banded_sectors: Sequence[str] = ("1.0_Mezz", "2.0_Mezz", "2.0_Senior")
    currency: str = "USD"

    def __post_init__(self) -> None:
        _check_text_lists(self, "tainted", "blocked", "banded_sectors")
        _check_whole_number("min_confidence", self.min_confidence, 0)
        if len(self.band) != 2 or self.band[0] > self.band[1]:
            raise ValueError(f"band must be a low and a high price, not {self.band!r}")


@dataclass(frozen=True)
class ModelRules:
    """Training data selection and hyperparameters for the margin models.

    Attributes:
        train_days: Training uses only rows quoted fewer than this many days before the pricing date.
        training_biases: The color types whose margins are used for training.
        reliable_biases: The subset of ``training_biases`` that gets double weight.
        boosting_bins: Number of bins per feature for AdaBoost split search. None tries every split, which is slower.
        default_index: The floating-rate index for securities that do not specify one.
        comparables: Number of similar quoted securities listed as evidence for a row's margin.
    """

    train_days: int = 7
    training_biases: Sequence[str] = (
        "BID",
        "TRADE CONFIRM",
        "BWIC COVER",
        "BWIC REO",
        "MARKET",
    )
    reliable_biases: Sequence[str] = ("TRADE CONFIRM", "BWIC COVER")
    forest_trees: int = 50
    boosted_trees: int = 50
    boosting_bins: int | None = 64
    seed: int = 0
    default_index: str = "TERM3M"
    comparables: int = 5

    def __post_init__(self) -> None:
        _check_text_lists(self, "training_biases", "reliable_biases")
        for name in ("train_days", "forest_trees", "boosted_trees", "comparables"):
            _check_whole_number(name, getattr(self, name), 1)
        _check_whole_number("seed", self.seed, 0)
        if self.boosting_bins not in (None, *range(2, MAX_BOOSTING_BINS + 1)):
            raise ValueError(
                f"boosting_bins must be null or from 2 to {MAX_BOOSTING_BINS}, not {self.boosting_bins!r}"
            )


@dataclass(frozen=True)
class Settings:
    """Configuration shared by all jobs in a run. Jobs never read the system clock.

    Attributes:
        as_of: The run date for the Color job and the pricing date for all other jobs.
        lag_days: Number of days before ``as_of`` that the quote lookback window starts.
        keep: Number of history rows to retain per security.
        batch: The batch of desk prices shown on the pricing sheet.
        sectors: The sectors shown on the pricing sheet.
        date_style: ``US`` (month first) or ``EU`` (day first), for dates in an exported pricing sheet.
        run_id: Identifies an intentional rerun of a date. A run that reuses an existing name is treated as a retry.
        history_csv: Path to the history CSV files that analysts edit. Every job ingests changes from this path, and
            Color runs refresh the export stored there.
        history_date_style: The date style of those files and of history exports.
        database: A database that provides some of the input tables.
        store_dir: The folder for output tables. If unset, each run writes them to a new scratch folder.
    """

    as_of: date
    lag_days: int
    keep: int
    batch: str
    sectors: Sequence[str]
    date_style: str = "US"
    run_id: str | None = None
    history_csv: str | None = field(default=None, repr=False)
    history_date_style: str = "US"
    database: DatabaseConfig | None = None
    store_dir: str | None = field(default=None, repr=False)
    universe: UniverseRules = field(default_factory=UniverseRules)
    color: ColorRules = field(default_factory=ColorRules)
    models: ModelRules = field(default_factory=ModelRules)

    def __post_init__(self) -> None:
        if type(self.as_of) is not date:
            raise ValueError(f"as_of must be a date, not {self.as_of!r}")
        _check_whole_number("lag_days", self.lag_days, 0)
        _check_whole_number("keep", self.keep, 1)
        _check_text_lists(self, "sectors")
        if not self.batch or not self.sectors:
            raise ValueError("a batch and at least one sector are required")
        check_date_style(self.date_style)
        check_date_style(self.history_date_style)

    @property
    def run_name(self) -> str:
        """The ``run_id`` if set, otherwise the run date."""
        return self.run_id or str(self.as_of)

    @classmethod
    def from_dict(cls, values: Mapping[str, Any]) -> Settings:
        """Build settings from parsed JSON, where ``as_of`` is an ISO date and the rules are nested objects."""
        try:
            parsed = {
                "as_of": date.fromisoformat(values["as_of"]),
                "universe": UniverseRules(**values.get("universe", {})),
                "color": ColorRules(**values.get("color", {})),
                "models": ModelRules(**values.get("models", {})),
                "database": (
                    DatabaseConfig(**values["database"])
                    if values.get("database")
                    else None
                ),
            }
            return cls(**{**values, **parsed})
        except (KeyError, TypeError) as error:
            raise ValueError(f"missing or unknown setting: {error}") from error
