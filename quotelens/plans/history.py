"""The shared color history table, read by every job and updated by Color runs, live jobs and analysts."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, row_number

from quotelens.functions.dates import check_date_style
from quotelens.operators import edits, history
from quotelens.operators.ordering import number_rows
from quotelens.plans.desk import Desk
from quotelens.plans.history_copies import HistoryCopy, CopyLog
from quotelens.settings import Settings
from quotelens.sources.csv_files import export_history_csv, is_valid_export_target
from quotelens.sources.folder import Folder
from quotelens.sources.keyed import KeyedTable, append_idempotent
from quotelens.sources.schemas import SCHEMAS
from quotelens.sources.store import create_empty_df

HISTORY = "color_history"
ORPHANED_EDITS = "orphaned_edits"

# Metadata keys carried forward to each new table version.
_PERSISTENT_METADATA_KEYS = ("runs", "edits_through")


def build_run_metadata(settings: Settings, before: int | None) -> dict[str, Any]:
    """Build a run's metadata: a hash of the settings that affect color, and the version the run started from."""
    color_settings = [
        settings.as_of,
        settings.lag_days,
        settings.keep,
        asdict(settings.universe),
        asdict(settings.color),
    ]
    digest = hashlib.sha256(
        json.dumps(color_settings, default=str, sort_keys=True).encode()
    )
    return {"settings": digest.hexdigest()[:16], "before": before}


class History:
    """A desk's versioned color history. Version 0 is the input table, and every change commits a new version.

    Reads first import any analyst edits from the configured ``history_csv``. If the history still matches the version
    those files were based on, their records overwrite it. Otherwise only the edits are merged, so no run is reverted.

    While a live run is open, its job is the only writer. The table holds the run's initial rows and each security's
    latest new color. Readers merge the two and apply pending edits on read; the edits are persisted when the run closes.
    """

    def __init__(self, desk: Desk) -> None:
        self._desk, self._settings = desk, desk.settings
        self._table = desk.store.table(HISTORY)
        self._log = CopyLog(desk.store)
        self._live = KeyedTable(
            desk.store.table(HISTORY, "live_day"), ["sec_id", "seq", "live_day"]
        )

    @property
    def version(self) -> int:
        """The latest version number."""
        return self._table.version().number

    @property
    def notes(self) -> dict[str, Any]:
        """The commit metadata of the latest version."""
        return self._table.version().progress

    @property
    def runs(self) -> dict[str, dict[str, Any]]:
        """The metadata of every run (see ``build_run_metadata``), keyed by run id."""
        return self.notes.get("runs", {})

    @property
    def live_run(self) -> str | None:
        """The id of the open live run, if any."""
        return self.notes.get("live", {}).get("run")

    def check_settings(self, run_id: str) -> None:
        """Raise ``ValueError`` if the run used different settings, since a retry would ignore the change."""
        if (
            self.runs[run_id]["settings"]
            != build_run_metadata(self._settings, None)["settings"]
        ):
            raise ValueError(
                f"the run {run_id!r} was made with other Color settings; give a new run id to run again"
            )

    def read(self, missing_ok: bool = False) -> DataFrame:
        """Import any CSV edits and return the current history in the operators' input format."""
        self.take_in(missing_ok)
        return self._current()

    def result(self) -> DataFrame:
        """Return the stored rows, numbered within each security by ``seq``, without importing CSV files."""
        return self._current().selectExpr(
            "sec_id", "int(row_no) AS seq", *history.RECORD_COLUMNS
        )

    def revision(self) -> str:
        """Return a revision token that changes whenever the result of ``read`` may have changed."""
        self.take_in()
        return "+".join(
            map(str, [self.version, *(copy.number for copy in self._waiting())])
        )

    def at(self, version: int | None) -> DataFrame:
        """Read the history as of a run's starting version. None returns an empty history."""
        if version:
            history_df = history.to_input_format(self._table.read_version(version))
        else:
            history_df = (
                create_empty_df(self._desk.spark, SCHEMAS[HISTORY])
                if version is None
                else self._desk.tables[HISTORY]
            )
        return history.with_row_ids(history_df)

    def before_run(self) -> DataFrame:
        """Return the history the configured run started from, or the current history if it has not run yet."""
        run_metadata = self.runs.get(self._settings.run_name)
        return self.at(run_metadata["before"]) if run_metadata else self.read()

    def take_in(self, missing_ok: bool = False) -> None:
        """Import and merge edits from the configured ``history_csv``, which must exist unless ``missing_ok``.

        Touching the files, or resubmitting unedited files or the same edits, is a no-op. Edits to rows that a run
        has since deleted are appended to ``orphaned_edits``.
        """
        self._store_edits()
        if not self._settings.history_csv:
            return
        folder = Folder(self._desk.spark, self._settings.history_csv)
        if folder.exists():
            for file_set, records in self._log.changed_files(
                folder, self._settings.history_date_style
            ):
                read_history = self._current if self.version else lambda: self.at(None)
                self._log.note_files(
                    file_set, records, read_history, self._settled_version()
                )
                self._store_edits()
        elif not missing_ok:
            raise FileNotFoundError(
                f"there is no history at {folder.path}; a Color run or an export puts one there"
            )

    def claim(self) -> int:
        """Import CSV edits, close any open live run in its current state, and return the base version for a write."""
        self.take_in(missing_ok=True)
        if self.live_run:
            self.replace(self._with_live_color(), self.version)
        return self.version

    def replace(
        self, history_df: DataFrame, before: int | None, **metadata: Any
    ) -> None:
        """Overwrite the history with rows derived from version ``before``, then merge edits logged since that version.

        This ends a live job's exclusive write access to the table.
        """
        last_merged_copy = (
            self._table.pinned(before).version().progress.get("edits_through", 0)
        )
        self._table.replace(
            history_df,
            **({"runs": self.runs, "edits_through": last_merged_copy} | metadata),
        )
        self._store_edits()

    def export(
        self, path: str, date_style: str, order_by: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Export rows with a non-null sec_id as editable CSV files, and return the numbered records as strings.

        Rows are sorted by ``order_by``, newest run first by default. The export is logged as a base for edits.
        """
        check_date_style(date_style)
        history_df = self.read(missing_ok=True).dropna(subset="sec_id")
        history_df = number_rows(
            history_df,
            [*(order_by or history.retention_order()), "sec_id"],
            "record_no",
        )
        records = export_history_csv(history_df.orderBy("record_no"), path, date_style)
        self._log.note_export(
            Folder(self._desk.spark, path),
            date_style,
            records,
            history_df,
            self._settled_version(),
        )
        return records.drop("file")

    def refresh_export(self) -> None:
        """Re-export to the configured ``history_csv`` if it is stale, unless it has files not written by an export."""
        if self._settings.history_csv:
            folder = Folder(self._desk.spark, self._settings.history_csv)
            latest_copy = self._log.latest(folder) if folder.exists() else None
            if is_valid_export_target(folder) and not (
                latest_copy and latest_copy.matches == self.version
            ):
                self.export(folder.path, self._settings.history_date_style)

    def open_live_run(self, run_id: str, job_name: str) -> None:
        """Start a live run whose color the given job will write incrementally."""
        settings = self._settings
        base_version = self.claim()
        base_df = history.select_merge_candidates(self.at(base_version), settings.keep)
        base_df = base_df.withColumn(
            "seq", row_number().over(Window.partitionBy("sec_id").orderBy("row_no"))
        )
        metadata = {
            "runs": self.runs
            | {run_id: build_run_metadata(settings, base_version) | {"job": job_name}},
            "live": {
                "run": run_id,
                "keep": settings.keep,
                "lag_days": settings.lag_days,
            },
        }
        self._live.seed(
            _partition_live_rows(base_df, lit(None).cast("date")),
            **(self._lasting_notes() | metadata),
        )

    def store_live_color(
        self, upserts_df: DataFrame, deletes_df: DataFrame, batch_id: int
    ) -> None:
        """Upsert new color and delete withdrawn color in the open run, writing only one row per affected security."""
        live_key_cols = {"seq": lit(0), "live_day": lit(self._settings.as_of)}
        live_df = _partition_live_rows(
            history.with_run_row_ids(upserts_df, self.live_run).withColumns(
                live_key_cols
            ),
            live_key_cols["live_day"],
        )
        self._live.upsert(
            live_df, batch_id, deleting=deletes_df.withColumns(live_key_cols)
        )

    def _lasting_notes(self) -> dict[str, Any]:
        return {
            key: value
            for key, value in self.notes.items()
            if key in _PERSISTENT_METADATA_KEYS
        }

    def _settled_version(self) -> int | None:
        return None if self.live_run else self.version

    def _waiting(self) -> list[HistoryCopy]:
        last_merged_copy = self.notes.get("edits_through", 0)
        return [
            copy
            for copy in self._log.copies()
            if copy.edited and copy.number > last_merged_copy
        ]

    def _with_live_color(self) -> DataFrame:
        live_df = history.to_input_format(self._live.read())
        live_metadata = self.notes["live"]
        new_color = live_df.filter("row_no = 0").drop("row_no")
        return history.merge_color(
            live_df.filter("row_no > 0"),
            new_color,
            live_metadata["keep"],
            live_metadata["lag_days"],
        )

    def _current(self) -> DataFrame:
        history_df = (
            history.to_input_format(self._with_live_color())
            if self.live_run
            else self.at(self.version)
        )
        for copy in self._waiting():
            history_df = history.to_input_format(
                edits.merge_edits(history_df, self._log.edits(copy))
            )
        return history_df

    def _store_edits(self) -> None:
        for copy in [] if self.live_run else self._waiting():
            edits_df = self._log.edits(copy)
            if copy.matches == self.version + 1:
                updated_df = edits.edits_to_history(edits_df)
            else:
                current_df = self.at(self.version)
                append_idempotent(
                    self._desk.store.table(ORPHANED_EDITS),
                    edits.find_orphaned_edits(current_df, edits_df),
                    copy.number,
                )
                updated_df = edits.merge_edits(current_df, edits_df)
            self._table.replace(
                updated_df, **(self._lasting_notes() | {"edits_through": copy.number})
            )


def _partition_live_rows(df: DataFrame, live_day: Column) -> DataFrame:
    """Add the ``live_day`` partition column, so new color can be compacted without rewriting the run's initial rows."""
    return df.select(
        "sec_id", "seq", *history.RECORD_COLUMNS, "row_id", live_day.alias("live_day")
    )
