"""Streaming market views: dealer books, price alerts, auction sessions and trade confirmations."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit, struct

from quotelens.operators import events
from quotelens.operators.pricing import with_previous_mark
from quotelens.plans.desk import Desk
from quotelens.session import cached, materialize
from quotelens.streaming.intake import MatchingJob
from quotelens.sources.keyed import KeyedTable, append_idempotent


class DealerBook(MatchingJob):
    """Maintains the latest quote per dealer and security. Late quotes are counted but never overwrite newer ones."""

    name = "dealer_book"

    def __init__(self, desk: Desk) -> None:
        super().__init__(desk)
        self._book = KeyedTable(
            desk.store.table(self.name, bucket_key="sec_id"), ["sec_id", "contributor"]
        )

    def _combine(self, entries_df: DataFrame) -> DataFrame:
        aggregations = [
            F.max("latest").alias("latest"),
            F.sum("quote_count").alias("quote_count"),
        ]
        return entries_df.groupBy(self._book.keys).agg(*aggregations)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        latest = struct("quote_time", "quote_id", "bias", "price_bid", "price_ask")
        quotes_df = self.alias_index.match(batch).withColumns(
            {"latest": latest, "quote_count": lit(1)}
        )
        with cached(self._combine(quotes_df)) as entries_df:
            if self._book.table.exists():
                entries_df = self._combine(
                    entries_df.unionByName(
                        self._book.read(entries_df.select(self._book.keys))
                    )
                )
            self._book.upsert(entries_df, batch_id)

    def result(self) -> DataFrame:
        return self._book.read().select(*self._book.keys, "latest.*", "quote_count")


class PriceAlerts(MatchingJob):
    """Appends an alert for each trusted quote that deviates from the previous close by more than ``max_gap``."""

    name = "price_alerts"

    def __init__(self, desk: Desk, max_gap: float = 2.0) -> None:
        super().__init__(desk)
        self.max_gap = max_gap
        self._marks = materialize(desk.marks.select("sec_id", "market_date", "mark"))
        self._alerts = desk.store.table(self.name)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            super()
            .prepare(stream)
            .filter(~col("tainted") & (col("confidence") >= self.rules.min_confidence))
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        quote_columns = ["quote_id", "sec_id", "contributor", "bias", "price"]
        with cached(
            self.alias_index.match(batch).select(*quote_columns, "quote_date")
        ) as matched_df:
            marks_df = self._marks.join(
                matched_df.select("sec_id").distinct(), "sec_id", "left_semi"
            )
            gaps_df = with_previous_mark(matched_df, marks_df).selectExpr(
                *quote_columns, "mark_date", "mark", "price - mark AS gap"
            )
            append_idempotent(
                self._alerts, gaps_df.filter(F.abs("gap") > self.max_gap), batch_id
            )

    def result(self) -> DataFrame:
        return self._alerts.read()


class AuctionSessions(MatchingJob):
    """Sessionizes each security's auction quotes, ending a session after inactivity longer than ``gap``.

    A late quote may bridge two stored sessions, which are then merged into one.
    """

    name = "auction_sessions"
    biases = events.AUCTION_BIASES

    def __init__(self, desk: Desk, gap: timedelta = timedelta(hours=2)) -> None:
        super().__init__(desk)
        self.gap = gap
        self._sessions = KeyedTable(
            desk.store.table(self.name, bucket_key="sec_id"), ["sec_id", "first_time"]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(
            events.build_partial_sessions(self.alias_index.match(batch), self.gap)
        ) as incoming_df:
            partial_sessions_df = incoming_df.withColumn("stored", lit(False))
            if self._sessions.table.exists():
                stored_df = self._sessions.read(incoming_df.select("sec_id").distinct())
                partial_sessions_df = partial_sessions_df.unionByName(
                    stored_df.withColumn("stored", lit(True))
                )
            changed_df = (
                events.assign_session_ids(partial_sessions_df, self.gap)
                .withColumn(
                    "untouched",
                    bool_and("stored").over(Window.partitionBy("sec_id", "session")),
                )
                .filter("NOT untouched")
            )
            self._sessions.upsert(
                events.merge_sessions(changed_df),
                batch_id,
                deleting=changed_df.filter("stored"),
            )

    def result(self) -> DataFrame:
        return (
            self._sessions.read()
            .withColumn("cover_price", col("cover.price"))
            .drop("cover")
        )


class TradeConfirmations(MatchingJob):
    """Maintains every trade with the confirmation that follows it ``within`` a time window, in any arrival order."""

    name = "trade_confirmations"
    biases = (events.TRADE, events.CONFIRMATION)

    def __init__(self, desk: Desk, within: timedelta = timedelta(hours=2)) -> None:
        super().__init__(desk)
        self.within = within
        self._reports = desk.store.table(f"{self.name}_reports", "quote_date")
        self._trades = KeyedTable(
            desk.store.table(self.name, "quote_date"), ["quote_id", "sec_id"]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        columns = ["quote_id", *events.DEAL_KEY, "bias", "quote_time", "quote_date"]
        append_idempotent(
            self._reports, self.alias_index.match(batch).select(columns), batch_id
        )
        added_df, days = self._reports.last_write()
        day_offsets = [timedelta(days=offset) for offset in range(self.within.days + 2)]
        trade_days = {day - offset for day in days for offset in day_offsets}
        reports_df = self._reports.read(
            {day + offset for day in trade_days for offset in day_offsets}
        )
        affected_df = reports_df.join(
            added_df.select(*events.DEAL_KEY).distinct(),
            list(events.DEAL_KEY),
            "left_semi",
        )
        trades_df = events.match_trade_confirmations(affected_df, self.within).filter(
            col("quote_date").isin(*trade_days)
        )
        self._trades.upsert(trades_df.drop("bias"), batch_id)

    def result(self) -> DataFrame:
        return self._trades.read()
