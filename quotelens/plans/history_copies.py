"""Log of the history's CSV copies: exports sent to analysts and the files they return.

Version n of the ``history_copies`` table holds the edits of copy n; an export is a copy with no changes. The table
acts as a write-ahead log: edits are logged before they are merged, so a failure in between leaves no partial update.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_extract, struct, substring_index, when

from quotelens.operators import edits
from quotelens.plans.loading import parse_and_quarantine_lines
from quotelens.session import materialize
from quotelens.sources.csv_files import as_history, read_records, parse_exported_history
from quotelens.sources.folder import Folder
from quotelens.sources.store import Store

# All part files of one export share the same UUID in their names.
_EXPORT_ID_PATTERN = r"/part-\d+-([0-9a-f-]{36})[^/]*$"


@dataclass(frozen=True)
class ExportFileSet:
    """The files at one path that belong to the same export, as inferred from their names.

    Attributes:
        stamp: The export id, or empty if it cannot be determined from the file names.
        state: A hash of the names, sizes and modification times. Used only to skip reads; edits are detected by content.
    """

    path: str
    stamp: str
    state: str
    names: tuple[str, ...]


@dataclass(frozen=True)
class HistoryCopy:
    """A log entry for an ``ExportFileSet`` at the time it was exported or imported.

    Attributes:
        origin: The copy number of the export, or first external import, at the root of this copy's lineage.
        matches: The history version that contains exactly this copy's records, if any.
        edited: Whether this copy contains any changes.
    """

    path: str
    stamp: str
    state: str
    number: int
    origin: int
    matches: int | None
    edited: bool


def _as_records(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    return df.select(
        *passthrough_cols,
        struct("record_no", "file").alias("place"),
        struct(*edits.VALUE_COLUMNS).alias("now"),
    )


def _as_unchanged_edits(records: DataFrame) -> DataFrame:
    return records.selectExpr("row_id", "place", "now AS was", "now", "false AS moved")


class CopyLog:
    """Log of the exported and imported CSV copies of one store's history."""

    def __init__(self, store: Store) -> None:
        self._store = store
        self._table = store.table("history_copies")

    def copies(self) -> list[HistoryCopy]:
        """Return all logged copies, oldest first."""
        return [
            HistoryCopy(**entry)
            for entry in self._table.version().progress.get("copies", [])
        ]

    def edits(self, copy: HistoryCopy) -> DataFrame:
        """Return the diff between a copy and its base."""
        return self._table.read_version(copy.number)

    def latest(self, folder: Folder) -> HistoryCopy | None:
        """Return the latest logged copy of the newest export in ``folder``, if any."""
        folder_copies = (copy for copy in self.copies() if copy.path == folder.url())
        return max(
            folder_copies, key=lambda copy: (copy.origin, copy.number), default=None
        )

    def note_export(
        self,
        folder: Folder,
        date_style: str,
        records: DataFrame,
        history_df: DataFrame,
        version: int | None,
    ) -> None:
        """Log the exported ``records``, parsed as they would be on import, with their row ids from ``history_df``."""
        valid_df = (
            parse_exported_history(records, date_style)
            .filter("problem IS NULL")
            .join(history_df["record_no", "row_id"], "record_no")
        )
        export_ids = [
            match[1]
            for name in folder.names()
            if (match := re.search(_EXPORT_ID_PATTERN, f"/{name}"))
        ]
        (file_set,) = self._files(folder, date_style, export_ids)
        self._append(
            _as_unchanged_edits(_as_records(valid_df, "row_id")),
            file_set,
            None,
            version,
            edited=False,
        )

    def changed_files(
        self, folder: Folder, date_style: str
    ) -> Iterator[tuple[ExportFileSet, DataFrame]]:
        """Yield each new or modified file set with its valid records. Invalid records go to ``rejected_lines``."""
        copies = self.copies()
        export_ids = [
            copy.stamp for copy in copies if copy.stamp and copy.origin == copy.number
        ]
        logged_fingerprints = {(copy.path, copy.stamp): copy.state for copy in copies}
        file_sets = self._files(folder, date_style, export_ids)
        modified_sets = [
            file_set
            for file_set in file_sets
            if logged_fingerprints.get((file_set.path, file_set.stamp))
            != file_set.state
        ]
        if not modified_sets:
            return
        parsed_df = parse_and_quarantine_lines(
            read_records(folder.spark, folder.path, date_style), self._store
        )
        export_id = regexp_extract("position.file_path", _EXPORT_ID_PATTERN, 1)
        export_id = when(
            export_id.isin([file_set.stamp for file_set in file_sets]), export_id
        ).otherwise(file_sets[0].stamp)
        for file_set in modified_sets:
            numbered_df = as_history(
                parsed_df.filter(export_id == file_set.stamp)
            ).withColumnRenamed("row_no", "record_no")
            yield file_set, _as_records(
                numbered_df.withColumn(
                    "file", substring_index("position.file_path", "/", -1)
                )
            )

    def note_files(
        self,
        file_set: ExportFileSet,
        records: DataFrame,
        read_history: Callable[[], DataFrame],
        version: int | None,
    ) -> None:
        """Detect and log the edits in a file set. ``version`` is the history version, or None during a live run.

        Files with no base copy are diffed against the stored history returned by ``read_history``.
        """
        base = self._base(file_set, records)
        if base:
            base_df = self.edits(base).filter("place IS NOT NULL")
        else:
            base_df = _as_records(
                read_history().withColumns(
                    {"record_no": col("row_no"), "file": col("sec_id")}
                ),
                "row_id",
            )
        # Records in part files that were not returned are treated as unchanged, not deleted.
        omitted_df = base_df.limit(0)
        if file_set.stamp:
            in_file_set = col("place.file").isin(*file_set.names)
            base_df, omitted_df = base_df.filter(in_file_set), base_df.filter(
                ~in_file_set
            )
        edits_df = materialize(
            edits.find_edits(base_df, records, f"edit {len(self.copies()) + 1}")
        )
        # Files of unknown lineage may predate a run, so do not delete its rows if the files contain none of them.
        has_known_lineage = file_set.stamp or (base and base.path == file_set.path)
        missing_origins = (
            [] if has_known_lineage else edits.find_missing_origins(edits_df)
        )
        edits_df = edits_df.filter(~col("row_id.origin").isin(missing_origins))

        in_sync = (
            version is not None
            and (not base or base.matches == version)
            and not missing_origins
            and omitted_df.isEmpty()
        )
        changed_count, moved_count = edits.count_edits(edits_df)
        edited = bool(changed_count or (in_sync and moved_count))
        self._append(
            edits_df.union(_as_unchanged_edits(omitted_df)),
            file_set,
            base,
            version + edited if in_sync else None,
            edited,
        )

    def _base(self, file_set: ExportFileSet, records: DataFrame) -> HistoryCopy | None:
        """Find the file set's base copy by export id and path, falling back to the most similar candidate."""
        copies_by_origin = defaultdict(list)
        for copy in self.copies():
            copies_by_origin[copy.origin].append(copy)
        candidates = set()
        for root, *descendants in copies_by_origin.values():
            if file_set.stamp in ("", root.stamp):
                latest_by_path = {copy.path: copy for copy in (root, *descendants)}
                candidates |= (
                    {latest_by_path[file_set.path]}
                    if file_set.path in latest_by_path
                    else {root, *latest_by_path.values()}
                )
        if len(candidates) < 2:
            return next(iter(candidates), None)
        distances = edits.compute_base_distances(
            records,
            {c.number: self.edits(c).filter("place IS NOT NULL") for c in candidates},
        )
        return min(
            candidates,
            key=lambda copy: (
                distances[copy.number],
                copy.path != file_set.path,
                -copy.number,
            ),
        )

    def _append(
        self,
        edits_df: DataFrame,
        file_set: ExportFileSet,
        base: HistoryCopy | None,
        matching_version: int | None,
        edited: bool,
    ) -> None:
        copies = self.copies()
        copy_number = len(copies) + 1
        copy = HistoryCopy(
            file_set.path,
            file_set.stamp,
            file_set.state,
            copy_number,
            base.origin if base else copy_number,
            matching_version,
            edited,
        )
        self._table.replace(edits_df, copies=list(map(asdict, [*copies, copy])))

    @staticmethod
    def _files(
        folder: Folder, date_style: str, export_ids: list[str]
    ) -> list[ExportFileSet]:
        """Group the files in ``folder`` by export, newest first. Files with no known export id go to the newest."""
        export_id_by_entry = {
            entry: (
                match[1] if (match := re.search(_EXPORT_ID_PATTERN, entry[0])) else ""
            )
            for entry in folder.listing()
        }
        present_ids = [
            export_id
            for export_id in dict.fromkeys(reversed(export_ids))
            if export_id in export_id_by_entry.values()
        ] or [""]
        groups = {export_id: [] for export_id in present_ids if export_id_by_entry}
        for entry, export_id in export_id_by_entry.items():
            groups[export_id if export_id in groups else present_ids[0]].append(entry)

        def build_file_set(
            export_id: str, entries: list[tuple[str, int, int]]
        ) -> ExportFileSet:
            fingerprint = hashlib.sha256(
                repr((date_style, entries)).encode()
            ).hexdigest()
            return ExportFileSet(
                folder.url(),
                export_id,
                fingerprint,
                tuple(path.rpartition("/")[2] for path, _, _ in entries),
            )

        return [build_file_set(*group) for group in groups.items()]
