"""A corpus stored as *bundles*: compressed groups of whole rows with about a megabyte of text each.

Substring deduplication makes several passes over the texts, each time joining them with intermediate results. Bundles
give every span a compact address (bundle, start, end) in its bundle's concatenated texts, independent of document
ids. The results for a bundle are bounded by its size. Bundles are stored bucketed, so texts are shuffled once, already
compressed, and later passes shuffle only the intermediate results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.types import BinaryType, StructField, StructType

from quotelens.llm import arrays
from quotelens.llm.columns import LARGE_VALUE_PARQUET_OPTIONS, id_sort_key, unpack_rows
from quotelens.session import materialize_in_buckets

_SPAN_REMOVAL_FIELDS = "kept_bytes binary, removed array<struct<start: bigint, end: bigint>>, has_text boolean"


class Bundle:
    """A single bundle, deserialized inside a task.

    Attributes:
        rows, texts, places: Each row's other columns, its text, and its id sort key (nulls last).
        data, offsets: The texts as ragged bytes.
    """

    def __init__(self, bundle_id: pa.Scalar, content: pa.Scalar) -> None:
        batch = pa.ipc.open_stream(content.as_buffer()).read_next_batch()
        self.number = bundle_id.as_py()
        self.rows = batch["row"]
        self.texts = batch["text"]
        self.places = batch["place"].to_numpy()
        self.data, self.offsets = arrays.flat_bytes(self.texts)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the row containing each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def addresses(self, starts: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
        """Build the (bundle, start, end, place) columns for spans in this bundle."""
        bundle_ids = np.full(len(starts), self.number)
        return {
            "bundle": bundle_ids,
            "start": starts,
            "end": ends,
            "place": self.places[self.rows_at(starts)],
        }

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the bytes of the given spans in this bundle."""
        data = self.data.tobytes()
        return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]

    def text_hashes(self) -> np.ndarray:
        """Hash each row's text, for use as a tiebreaker between rows with the same id."""
        texts = self.excerpts(self.offsets[:-1], self.offsets[1:])
        return np.fromiter(map(xxhash.xxh3_64_intdigest, texts), np.uint64).view(
            np.int64
        )


def _build_bundles(
    batches: Iterable[pa.RecordBatch], bundle_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in arrays.iter_text_slices(batch["text"], bundle_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(
                sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
            ) as writer:
                writer.write(batch[row_slice])
            text_bytes = len(arrays.flat_bytes(batch["text"][row_slice])[0])
            yield pa.record_batch(
                {"text_bytes": [text_bytes], "content": [sink.getvalue().to_pybytes()]}
            )


def _with_excerpts(bundle: Bundle, spans: pa.Table) -> pa.Table:
    excerpts = bundle.excerpts(spans["start"].to_numpy(), spans["end"].to_numpy())
    return spans.append_column("excerpt", pa.array(excerpts, pa.binary()))


def _remove_spans(bundle: Bundle, spans: pa.Table) -> pa.Table:
    starts = np.sort(spans["start"].to_numpy())
    ends = np.sort(spans["end"].to_numpy())
    rows = bundle.rows_at(starts)
    is_boundary = np.ones(len(starts) + 1, dtype=bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    rows = rows[is_boundary[:-1]]

    keep_mask = np.ones(len(bundle.data), dtype=bool)
    keep_mask[arrays.concat_ranges(starts, ends - starts)] = False
    span_offsets = np.searchsorted(rows, np.arange(len(bundle.offsets)))
    removed = arrays.struct_array(
        start=starts - bundle.offsets[rows], end=ends - bundle.offsets[rows]
    )
    kept_offsets = bundle.offsets - arrays.sizes_to_offsets(ends - starts)[span_offsets]
    return pa.table(
        {
            "row": bundle.rows,
            "kept_bytes": arrays.binary_array(bundle.data[keep_mask], kept_offsets),
            "removed": arrays.list_array(removed, span_offsets),
            "has_text": bundle.texts.is_valid(),
        }
    )


class Bundles:
    """Documents bundled and materialized in the shared directory, so that addresses stay valid after executor loss.

    Attributes:
        table: One row (bundle, content) per bundle.
        text_bytes: The total size of all texts in bytes.
    """

    def __init__(
        self, documents: DataFrame, bundle_bytes: int = arrays.BLOCK_BYTES
    ) -> None:
        row_struct = struct("*").withField("text", lit("")).alias("row")
        rows_df = documents.select(
            row_struct,
            col("text").cast("binary").alias("text"),
            id_sort_key().alias("place"),
        )
        bundled_df = rows_df.mapInArrow(
            partial(_build_bundles, bundle_bytes=bundle_bytes),
            "text_bytes bigint, content binary",
        )
        numbered_df = bundled_df.withColumn("bundle", monotonically_increasing_id())
        self.table = materialize_in_buckets(
            numbered_df,
            "bundle",
            {**LARGE_VALUE_PARQUET_OPTIONS, "compression": "none"},
        )
        self.text_bytes = self.table.agg(F.sum("text_bytes")).first()[0] or 0
        self._row_field = rows_df.schema["row"]

    def each(self, func: Callable[[Bundle], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to every bundle."""

        def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for bundle in map(Bundle, batch["bundle"], batch["content"]):
                    yield from func(bundle).to_batches()

        return self.table.mapInArrow(map_batches, schema)

    def meet(
        self,
        other_df: DataFrame,
        func: Callable[[Bundle, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup with ``other_df`` on ``bundle``, and apply ``func`` to each bundle and its matching rows, if any."""

        def apply_to_cogroup(
            bundle_table: pa.Table, matching_rows: pa.Table
        ) -> pa.Table:
            return func(
                Bundle(bundle_table["bundle"][0], bundle_table["content"][0]),
                matching_rows,
            )

        return (
            self.table.groupBy("bundle")
            .cogroup(other_df.groupBy("bundle"))
            .applyInArrow(apply_to_cogroup, schema)
        )

    def with_excerpts(self, spans: DataFrame) -> DataFrame:
        """Add an ``excerpt`` column with the bytes at each span's address."""
        return self.meet(
            spans,
            _with_excerpts,
            StructType([*spans.schema, StructField("excerpt", BinaryType())]),
        )

    def without(
        self,
        spans: DataFrame,
        adjust: Callable[
            [Bundle, pa.Table], pa.Table
        ] = lambda _, bundle_spans: bundle_spans,
    ) -> DataFrame:
        """Return all documents with the given spans, which may overlap, removed from ``text``.

        ``removed`` lists the merged byte ranges removed, as (start, end) in the original text, and ``kept_bytes`` holds
        the exact remaining bytes. In ``text``, a partially removed character becomes U+FFFD, and nulls are preserved.
        ``adjust`` receives all spans of a bundle at once, and returns the (start, end) spans to remove instead.
        """
        schema = StructType(
            [self._row_field, *StructType.fromDDL(_SPAN_REMOVAL_FIELDS)]
        )
        spans = spans.select("bundle", "start", "end")
        trimmed_df = self.meet(
            spans,
            lambda bundle, bundle_spans: _remove_spans(
                bundle, adjust(bundle, bundle_spans)
            ),
            schema,
        )
        text = when(col("has_text"), make_valid_utf8(col("kept_bytes").cast("string")))
        return unpack_rows(
            trimmed_df.withColumn("row", col("row").withField("text", text)),
            "removed",
            "kept_bytes",
        )
