"""Jobs that ingest external data into stored tables. Each overwrites its output, so reruns are idempotent."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from quotelens.operators.quotes import eligible_quotes, rejected_quotes
from quotelens.plans.desk import Desk
from quotelens.session import materialize
from quotelens.settings import ColorRules
from quotelens.sources.csv_files import as_history, parse_history
from quotelens.sources.database import DatabaseConfig, fetch_quotes
from quotelens.sources.store import Store


def extract_quotes(
    database: DatabaseConfig, store: Store, run_date: date, lag_days: int
) -> DataFrame:
    """Overwrite the extract with the database quotes in the lookback window, partitioned by date, and return it."""
    quotes = fetch_quotes(store.spark, database, run_date, lag_days)
    table = store.table("quote_extract", "quote_date")
    table.replace(quotes.withColumn("quote_date", col("quote_time").cast("date")))
    return table.read()


def ingest_quotes(quotes: DataFrame, rules: ColorRules, store: Store) -> DataFrame:
    """Write eligible quotes partitioned by date and return them. The rest go to ``rejected_quotes`` with a reason."""
    store.table("rejected_quotes").replace(rejected_quotes(quotes, rules))
    table = store.table("eligible_quotes", "quote_date")
    table.replace(eligible_quotes(quotes, rules))
    return table.read()


def store_aliases(desk: Desk) -> DataFrame:
    """Overwrite the stored alias table and return it."""
    table = desk.store.table("security_aliases")
    table.replace(desk.aliases)
    return table.read()


def parse_and_quarantine_lines(lines: DataFrame, store: Store) -> DataFrame:
    """Parse history file lines, overwrite ``rejected_lines`` with the invalid ones, and return all parsed lines."""
    parsed_df = materialize(parse_history(lines))
    invalid_df = parsed_df.filter("problem IS NOT NULL")
    store.table("rejected_lines").replace(
        invalid_df.select("file_name", "line_text", "problem")
    )
    return parsed_df


def load_history(
    lines: DataFrame, store: Store, order_by: Sequence[Column | str] = ("position",)
) -> DataFrame:
    """Convert the valid lines from ``parse_and_quarantine_lines`` to history rows in the given order."""
    return as_history(parse_and_quarantine_lines(lines, store), order_by)


def import_history(lines: DataFrame, store: Store) -> DataFrame:
    """Import history file lines produced by ``read_lines`` and return the outcome of each line.

    Valid rows are written to the typed table ``imported_history``, numbered by ``row_no`` in file order. Invalid
    lines are written to ``rejected_lines`` with their raw text.
    """
    imported_table = store.table("imported_history")
    imported_table.replace(load_history(lines, store).drop("date_style", "position"))
    return (
        store.table("rejected_lines")
        .read()
        .drop("line_text")
        .unionByName(imported_table.read(), allowMissingColumns=True)
    )
