"""An exact k-nearest-neighbour join that avoids a cross join and does not require either side to fit in memory.

A k-d tree partitions the peers into *cells*. Each target first probes the cell that contains it, and the peers found
there bound its search radius. It then probes only the other cells within that radius. The tree is built from a sample,
which affects how balanced the cells are but never the result.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    lit,
    struct,
    xxhash64,
)

from quotelens.models.kd_tree import KdTree, euclidean_norms
from quotelens.models.points import as_lists, as_matrix
from quotelens.operators.joins import KeySalter
from quotelens.operators.ordering import top_n_per_group
from quotelens.session import (
    run_in_parallel,
    materialize,
    rows_per_task,
    shuffle_partitions,
    repartition_evenly,
)

# Distances are compared at six decimal places, so floating-point error does not affect the ranking.
_DISTANCE_SCALE = 1e6

_CELL_ROWS = (256, 65_536)
_SAMPLE_PER_CELL = 64
_MAX_SAMPLE = 1 << 20
_LEAF_ROWS = 24
_TARGETS_PER_BLOCK = 512
_LEAVES_PER_BLOCK = 16_384

# Parallel arrays of target indices, peer indices and distances.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def _quantize_distances(distances: np.ndarray) -> np.ndarray:
    return np.floor(distances * _DISTANCE_SCALE + 0.5)


def _offsets(rows: np.ndarray, size: int) -> np.ndarray:
    return np.searchsorted(rows, np.arange(size + 1))


class _Cell:
    """An in-memory index of one cell's peers, sorted by sheet_row for tie-breaking."""

    def __init__(self, members: pa.StructArray, count: int) -> None:
        members = members.take(
            pc.sort_indices(members.field("peer").field("sheet_row"))
        )
        self.peers = members.field("peer")
        self._points = as_matrix(members.field("x"))
        self._count = count
        self._tree = KdTree(self._points, _LEAF_ROWS, count + 1)

    def _best(
        self, rows: np.ndarray, peers: np.ndarray, distances: np.ndarray
    ) -> Pairs:
        order = np.lexsort((peers, _quantize_distances(distances), rows))
        top_k = order[
            np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
            < self._count
        ]
        return rows[top_k], peers[top_k], distances[top_k]

    def narrowed(self, radii: np.ndarray, pairs: Pairs) -> np.ndarray:
        """Return the radii, tightened to the farthest match (allowing for ties) for targets with ``count`` matches."""
        rows, _, distances = pairs
        offsets = _offsets(rows, len(radii))
        radii = radii.copy()
        full = np.diff(offsets) == self._count
        radii[full] = np.minimum(
            radii[full],
            (_quantize_distances(distances[offsets[1:][full] - 1]) + 1)
            / _DISTANCE_SCALE,
        )
        return radii

    def search(self, points: np.ndarray, sec_ids: pa.Array, radii: np.ndarray) -> Pairs:
        """Return each target's nearest peers within its radius in rank order, excluding its own security."""
        self_match_idx = (
            pc.index_in(sec_ids, self.peers.field("sec_id"), skip_nulls=True)
            .fill_null(-1)
            .to_numpy()
        )

        def scan_leaves(rows: np.ndarray, leaves: np.ndarray) -> Pairs:
            sizes = self._tree.sizes[leaves]
            positions = np.repeat(
                self._tree.starts[leaves] + sizes - np.cumsum(sizes), sizes
            ) + np.arange(sizes.sum())
            rows = np.repeat(rows, sizes)
            peers = self._tree.order[positions]
            distances = euclidean_norms(points[rows] - self._points[peers])
            is_candidate = (distances <= radii[rows]) & (peers != self_match_idx[rows])
            return self._best(
                rows[is_candidate], peers[is_candidate], distances[is_candidate]
            )

        radii = self.narrowed(
            radii, scan_leaves(np.arange(len(points)), self._tree.leaf_of(points))
        )
        rows, leaves = self._tree.leaves_within(points, radii)
        num_blocks = len(rows) // _LEAVES_PER_BLOCK + 1
        block_pairs = map(
            scan_leaves,
            np.array_split(rows, num_blocks),
            np.array_split(leaves, num_blocks),
        )
        return self._best(*map(np.concatenate, zip(*block_pairs)))


def _build_result_batch(
    cell: _Cell, targets: pa.RecordBatch, cells: KdTree | None
) -> pa.RecordBatch:
    points = as_matrix(targets["x"])
    radii = targets["radius"].to_numpy()
    rows, peers, distances = pairs = cell.search(points, targets["sec_id"], radii)
    fields = {
        "level": pa.array(_quantize_distances(distances)),
        "distance": pa.array(distances),
        "peer": cell.peers.take(peers),
    }
    matches = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    columns = {name: targets[name] for name in ("sheet_row", "sec_id")}
    columns["found"] = pa.ListArray.from_arrays(
        pa.array(_offsets(rows, len(points)), pa.int32()), matches
    )
    if cells is not None:
        radii = cell.narrowed(radii, pairs)
        rows, cell_ids = cells.leaves_within(points, radii)
        is_other_cell = cell_ids != targets["cell"].to_numpy()[rows]
        remaining_cells = as_lists(
            cell_ids[is_other_cell], _offsets(rows[is_other_cell], len(points))
        )
        columns |= {
            "x": targets["x"],
            "radius": pa.array(radii),
            "onward": remaining_cells,
        }
    return pa.record_batch(columns)


def _search_cells(
    batches: Iterable[pa.RecordBatch], count: int, cells: KdTree | None
) -> Iterator[pa.RecordBatch]:
    """Search the cells in a partition. Each cell's ``members`` row must precede the targets that probe it."""
    for batch in batches:
        header_rows = np.flatnonzero(
            batch["members"].is_valid().to_numpy(zero_copy_only=False)
        ).tolist()
        for header_row, stop in itertools.pairwise([-1, *header_rows, len(batch)]):
            if header_row >= 0:
                cell = _Cell(batch["members"][header_row].values, count)
            for start in range(header_row + 1, stop, _TARGETS_PER_BLOCK):
                yield _build_result_batch(
                    cell, batch[start : min(start + _TARGETS_PER_BLOCK, stop)], cells
                )


def _probe_cells(
    targets: DataFrame, peers: DataFrame, count: int, cells: KdTree | None = None
) -> DataFrame:
    """Return each target's nearest peers in its assigned cell as the ``found`` column.

    If ``cells`` is given, also return the target's search radius and the cells left to probe (``onward``).
    """
    members = peers.groupBy("cell").agg(
        collect_list(struct("x", "peer")).alias("members")
    )
    salter = KeySalter(targets, ["cell"], "sheet_row")
    partitioned = repartition_evenly(
        salter.repeat(members).unionByName(salter.rows, allowMissingColumns=True),
        *salter.keys,
    )
    match_type = f"struct<level: double, distance: double, peer: {peers.schema['peer'].dataType.simpleString()}>"
    schema = f"sheet_row bigint, sec_id string, found array<{match_type}>"
    if cells is not None:
        schema += ", x array<double>, radius double, onward array<bigint>"
    search = partial(_search_cells, count=count, cells=cells)
    return partitioned.sortWithinPartitions(
        *salter.keys, col("members").isNull()
    ).mapInArrow(search, schema)


def _build_cell_tree(
    peers: DataFrame, num_peers: int, count: int, num_dims: int
) -> KdTree:
    """Build cells of at least ``count + 1`` peers from a sample of at most 2^21 rows. Cells grow beyond 2^30 peers."""
    spark, (min_rows, max_rows) = peers.sparkSession, _CELL_ROWS
    cell_rows = min(
        max(num_peers // shuffle_partitions(spark), min_rows),
        max_rows,
        rows_per_task(spark),
    )
    stride = max(cell_rows // _SAMPLE_PER_CELL, math.ceil(num_peers / _MAX_SAMPLE), 1)
    sample = (
        peers.filter(xxhash64("peer.sheet_row") % stride == 0)
        .select("x")
        .limit(2 * _MAX_SAMPLE)
        .toArrow()
    )
    points = pc.list_flatten(sample["x"]).to_numpy().reshape(-1, num_dims)
    return KdTree(points, min(cell_rows, _SAMPLE_PER_CELL), count + 1)


def _expand_cell_bounds(cells: KdTree, peers: DataFrame, num_dims: int) -> None:
    """Expand each cell's bounding box to cover all its peers, not just the sample. This makes the search exact."""
    bounds = (
        array(*(agg_fn(col("x")[axis]) for axis in range(num_dims)))
        for agg_fn in (F.min, F.max)
    )
    if boxes := peers.groupBy("cell").agg(*bounds).collect():
        cells.enclose(*map(np.array, zip(*boxes)))


def find_nearest_peers(
    targets: DataFrame,
    peers: DataFrame,
    coordinates: Sequence[Column],
    count: int,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return (sheet_row, sec_id, peer_rank, distance, peer) for each target's ``count`` nearest other securities.

    Both sides must have a unique sheet_row, a sec_id and finite ``coordinates``, and sec_id must be unique among peers.
    ``peer`` holds the peer's sheet_row, sec_id and ``extra_cols``. Peers are ranked by Euclidean distance rounded to six
    decimals, then by sheet_row. A target with a null sec_id excludes no peers. If fewer than ``count`` peers are
    eligible, all of them are returned.
    """
    if count < 1 or not coordinates:
        raise ValueError("a search needs at least one coordinate and a positive count")
    spark = targets.sparkSession
    num_dims = len(coordinates)
    x = array(*coordinates).cast("array<double>").alias("x")
    peers = peers.select(x, struct("sheet_row", "sec_id", *extra_cols).alias("peer"))
    # Peers at the same point always tie and a target excludes at most one, so only the first count + 1 can be returned.
    peers = materialize(top_n_per_group(peers, ["x"], ["peer.sheet_row"], count + 1))
    num_peers = peers.count()
    targets = targets.select("sheet_row", "sec_id", x).filter(lit(num_peers > 0))
    cells = _build_cell_tree(peers, num_peers, count, num_dims)

    def get_cell_ids(points: pa.Array) -> pa.Array:
        return pa.array(cells.leaf_of(as_matrix(points)))

    def assign_cells(df: DataFrame) -> DataFrame:
        return materialize(
            df.withColumn("cell", arrow_udf(get_cell_ids, "bigint")("x"))
        )

    targets, peers = run_in_parallel(
        spark, partial(assign_cells, targets), partial(assign_cells, peers)
    )
    _expand_cell_bounds(cells, peers, num_dims)

    first_pass = materialize(
        _probe_cells(targets.withColumn("radius", lit(math.inf)), peers, count, cells)
    )
    resolved = first_pass.filter("size(onward) = 0")
    pending = first_pass.filter("size(onward) > 0")
    second_pass = _probe_cells(
        pending.selectExpr(
            "sheet_row", "sec_id", "x", "radius", "explode(onward) AS cell"
        ),
        peers,
        count,
    )
    candidates = (
        pending.select(second_pass.columns)
        .union(second_pass)
        .selectExpr("sheet_row", "sec_id", "explode(found) AS match")
    )
    merged = top_n_per_group(
        candidates,
        ["sheet_row"],
        ["match.level", "match.peer.sheet_row"],
        count,
        "peer_rank",
    )
    resolved_matches = resolved.selectExpr(
        "sheet_row", "sec_id", "posexplode(found) AS (place, match)"
    )
    ranked = merged.union(
        resolved_matches.selectExpr("sheet_row", "sec_id", "match", "place + 1")
    )
    return ranked.select(
        "sheet_row", "sec_id", "peer_rank", "match.distance", "match.peer"
    )
