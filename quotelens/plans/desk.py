"""Intermediate tables shared by jobs, streams and reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quotelens.functions.dates import timestamp_ntz_literal
from quotelens.operators import aliases, color, pricing, universe
from quotelens.operators.attributes import AttributeField, read_attribute_fields
from quotelens.operators.layout import SheetField, read_layout
from quotelens.operators.matching import AliasIndex
from quotelens.operators.picking import daily_picks, detailed_picks
from quotelens.operators.quotes import eligible_quotes, filter_lookback_window
from quotelens.operators.rates import with_index_rate
from quotelens.plans.closure import StoredClosure
from quotelens.session import run_in_parallel, materialize, scratch_path
from quotelens.settings import Settings
from quotelens.sources.catalog import Catalog
from quotelens.sources.database import DatabaseCatalog
from quotelens.sources.store import Store


class Desk:
    """Run context that derives shared DataFrames from the input tables and the run's settings.

    Tables are read lazily. The alias table requires an iterative graph traversal and is computed only once.
    """

    def __init__(self, tables: Catalog, settings: Settings) -> None:
        self.spark = tables.spark
        self.tables = tables
        self.settings = settings

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str, settings: Settings) -> Desk:
        """Create a desk backed by the configured database, or by the Parquet files in ``data_dir`` if none is set."""
        if settings.database:
            return cls(DatabaseCatalog(spark, data_dir, settings.database), settings)
        return cls(Catalog(spark, data_dir), settings)

    @cached_property
    def store(self) -> Store:
        """The store for job output tables."""
        return Store(
            self.spark, self.settings.store_dir or scratch_path(self.spark, "store")
        )

    @cached_property
    def _securities(self) -> DataFrame:
        rules = self.settings.universe
        return self.tables.having(
            "securities", sec_type=[rules.sec_type], status=[rules.status]
        )

    @cached_property
    def approved(self) -> DataFrame:
        """The securities approved for pricing."""
        return universe.approved(self._securities, self.settings.universe)

    @cached_property
    def universe(self) -> DataFrame:
        """The securities eligible for color."""
        return universe.color_universe(self._securities, self.settings.universe)

    def _attribute(self, field_name: str, output_col: str) -> DataFrame:
        attributes = self.tables.having("security_attributes", field_name=[field_name])
        return universe.lookup_attribute(
            self.universe, attributes, field_name, output_col
        )

    @cached_property
    def master_tickers(self) -> DataFrame:
        """The distinct (sec_id, ticker) pairs in the universe."""
        return self._attribute(universe.TICKER, "ticker")

    @cached_property
    def ratings(self) -> DataFrame:
        """The distinct (sec_id, orig_best_rating) pairs in the universe."""
        return self._attribute(universe.RATING, "orig_best_rating")

    @cached_property
    def currencies(self) -> DataFrame:
        """The distinct (sec_id, currency) pairs in the universe."""
        return self._attribute(universe.CURRENCY, "currency")

    @cached_property
    def traits(self) -> DataFrame:
        """Flags for whether each security has a price band and is in the desk's currency."""
        return color.build_security_flags(
            self.approved, self.currencies, self.settings.color
        )

    @cached_property
    def closure(self) -> DataFrame:
        """All identifiers reachable from a universe security via the mappings. Persisted if ``store_dir`` is set."""
        if self.settings.store_dir:
            return StoredClosure(self.store).refresh(
                self.universe, self.tables["id_mappings"]
            )
        return aliases.identifier_closure(self.universe, self.tables["id_mappings"])

    @cached_property
    def aliases(self) -> DataFrame:
        """The identifiers under which dealers may quote each universe security."""
        roots, tickers = self.universe, self.master_tickers
        closure, tickers = run_in_parallel(
            self.spark, lambda: self.closure, lambda: materialize(tickers)
        )
        return aliases.security_aliases(
            roots, closure, self.tables["bond_info"], tickers
        )

    @cached_property
    def alias_index(self) -> AliasIndex:
        """The alias lookup index used to match quotes to securities."""
        return AliasIndex(self.aliases)

    @cached_property
    def eligible(self) -> DataFrame:
        """The eligible quotes across all dates."""
        return eligible_quotes(self.tables["dealer_quotes"], self.settings.color)

    def matched(self, biases: Sequence[str] | None = None) -> DataFrame:
        """Match eligible quotes to securities, optionally filtering by ``biases``."""
        quotes = (
            self.eligible
            if biases is None
            else self.eligible.filter(col("bias").isin(*biases))
        )
        return self.alias_index.match(quotes)

    def picks(self, *passthrough_cols: str) -> DataFrame:
        """Return the selected quote per security and day, including ``passthrough_cols``."""
        return daily_picks(
            self.eligible, self.alias_index, self.settings.color, passthrough_cols
        )

    def detailed_picks(self, *detail_cols: str) -> DataFrame:
        """Return the same quotes as ``picks``, for callers that need many quote columns."""
        return detailed_picks(
            self.eligible, self.alias_index, self.settings.color, detail_cols
        )

    def accepted(self, eligible_df: DataFrame) -> DataFrame:
        """Build accepted color records using only the given eligible quotes."""
        rules = self.settings.color
        picks = daily_picks(eligible_df, self.alias_index, rules, color.RECORD_INPUTS)
        return color.accepted_color(picks, self.traits, rules)

    def color_records(self) -> DataFrame:
        """Return the ``accepted`` records for all eligible quotes, for callers that need every column."""
        return color.accepted_color(
            self.detailed_picks(*color.RECORD_INPUTS), self.traits, self.settings.color
        )

    def market_color(self, cutoff: datetime | None = None) -> DataFrame:
        """Return each security's best color in the lookback window, ignoring quotes after ``cutoff``."""
        lookback = (self.settings.as_of, self.settings.lag_days)
        quotes = filter_lookback_window(self.tables.quotes_for(*lookback), *lookback)
        if cutoff:
            quotes = quotes.filter(col("quote_time") <= timestamp_ntz_literal(cutoff))
        records = self.accepted(eligible_quotes(quotes, self.settings.color))
        return color.select_best_color(
            records.withColumn("run_date", lit(self.settings.as_of))
        )

    @cached_property
    def sheet_securities(self) -> DataFrame:
        """The approved securities in the run's sectors."""
        sector_securities = self._securities.filter(
            col("sector").isin(*self.settings.sectors)
        )
        return universe.approved(sector_securities, self.settings.universe)

    @cached_property
    def run_prices(self) -> DataFrame:
        """The prices for the run's date and batch."""
        run_key = (self.settings.as_of, self.settings.batch)
        return pricing.price_snapshot(self.tables.prices_for(*run_key), *run_key)

    def snapshot(self, securities: DataFrame) -> DataFrame:
        """Join securities to their prices for the run's date and batch, keeping all security columns."""
        return pricing.join_prices(self.run_prices, securities)

    def with_index_rate(self, df: DataFrame) -> DataFrame:
        """Add the ``index_rate`` for each stored row's security and market_date."""
        attributes = self.tables["security_attributes"]
        rates = self.tables["index_rates"]
        return with_index_rate(
            df, attributes, rates, self.settings.models.default_index
        )

    @cached_property
    def marks(self) -> DataFrame:
        """One closing price per security and day."""
        return pricing.closing_marks(self.tables["prices"], self.approved)

    @cached_property
    def fields(self) -> list[AttributeField]:
        """The column definitions of the wide attribute table."""
        return read_attribute_fields(self.tables["attribute_fields"])

    def fields_named(self, output_names: Sequence[str]) -> list[AttributeField]:
        """Look up column definitions of the wide attribute table by output name, in the order given."""
        fields_by_name = {field.output_name: field for field in self.fields}
        return [fields_by_name[name] for name in output_names]

    @cached_property
    def layout(self) -> list[SheetField]:
        """The column definitions of the pricing sheet."""
        return read_layout(self.tables["field_dictionary"])
