"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

Each source is treated as a stream of words: its documents in seeded random order, repeated if its target exceeds its
size. The stream is truncated at the target and split into *blocks*; the block count is the source's quota. A binary
tree over the output shards recursively splits the quotas by hypergeometric sampling, matching a global shuffle of the
blocks (Sanders, Lamm, Hübschle-Schneider, Schrade and Dachsbacher, 2018). Every node has its own seed, so each shard
computes its allocation by descending from the root, without coordinating with other shards. It then takes that range
of each source's permuted blocks and shuffles their documents locally.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    format_string,
    lit,
    regexp_substr,
    struct,
    when,
    xxhash64,
)

from quotelens.llm.arrays import concat_ranges
from quotelens.llm.columns import (
    WORD_PATTERN,
    distinct_rows,
    row_key,
    unpack_rows,
    sanitize_text,
    word_count,
)
from quotelens.operators.joins import salted_join
from quotelens.operators.ordering import running_totals
from quotelens.session import materialize

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# NumPy's sampler needs a population below one billion, so the block size grows if a mix would exceed this many blocks.
_MAX_BLOCKS = 500_000_000


def cycled_weights(*weights: float) -> Weights:
    """Assign ``weights`` cyclically to the sources in code point order, with the null source last."""
    return lambda sources: dict(zip(sources, itertools.cycle(weights)))


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: int, max_repeats: int
) -> list[Fraction]:
    """Allocate ``total`` by weight, capping each source at ``max_repeats`` times its size and redistributing excess."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights cannot be negative")
    active_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight
    }
    targets = [Fraction(0)] * len(sizes)
    words_left = Fraction(total)
    weight_left = sum(active_weights.values())
    # Process sources in the order they reach their cap, so a single pass is enough.
    for index in sorted(
        active_weights, key=lambda index: sizes[index] / active_weights[index]
    ):
        targets[index] = min(
            words_left * active_weights[index] / weight_left,
            Fraction(max_repeats * sizes[index]),
        )
        words_left -= targets[index]
        weight_left -= active_weights[index]
    return targets


def allocate_shard_blocks(
    quotas: np.ndarray, shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per source, the number of blocks allocated to all earlier shards and the number allocated to ``shard``.

    Allocations sum exactly to the quotas, and shard totals differ by at most one block.
    """
    total = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    counts = quotas
    low, high = 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left_counts = rng.multivariate_hypergeometric(
            counts, total * middle // shards - total * low // shards
        )
        if shard < middle:
            counts, high = left_counts, middle
        else:
            offsets = offsets + left_counts
            counts = counts - left_counts
            low = middle
    return offsets, counts


def _permutation_params(quotas: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a stride and a shift per source such that ``(index * stride + shift) % quota`` permutes its blocks."""
    strides, shifts = np.random.default_rng(seed).integers(
        1, _MAX_BLOCKS, (2, len(quotas))
    )
    while (not_coprime := np.gcd(strides, np.maximum(quotas, 1)) > 1).any():
        strides += not_coprime
    return strides, shifts


def _draw_blocks(
    batches: Iterable[pa.RecordBatch],
    lengths: np.ndarray,
    block_words: int,
    shards: int,
    seed: int,
) -> Iterator[pa.RecordBatch]:
    quotas = -(-lengths // block_words)
    strides, shifts = _permutation_params(quotas, seed)
    for batch in batches:
        for shard in batch["id"].to_pylist():
            offsets, counts = allocate_shard_blocks(quotas, shards, shard, seed)
            stream_ids = np.repeat(np.arange(len(quotas)), counts)
            blocks = (
                concat_ranges(offsets, counts) * strides[stream_ids]
                + shifts[stream_ids]
            ) % quotas[stream_ids]
            bounds = {
                "low": blocks * block_words,
                "high": np.minimum((blocks + 1) * block_words, lengths[stream_ids]),
            }
            assignments = {
                "stream": stream_ids,
                "block": blocks,
                "shard": np.full(len(blocks), shard, np.int32),
            }
            yield pa.record_batch(assignments | bounds)


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a source mix. The plan holds no text, so text is shuffled only when ``rows`` is evaluated.

    Attributes:
        ledger: One row per input row, with its word offset in its source's stream.
        pieces: One row per sampled block and document copy that overlaps it, with the block's shard and the copy's
            word range from ``first`` (inclusive) to ``beyond`` (exclusive).
    """

    documents: DataFrame
    ledger: DataFrame
    pieces: DataFrame
    shards: int

    def _in_shards(self, sampled: DataFrame) -> DataFrame:
        copies = salted_join(
            sampled, distinct_rows(self.documents), ["key"], "inner", spread_by="draw"
        )
        return copies.repartitionById(self.shards, "shard").sortWithinPartitions(
            "shard", "draw"
        )

    def rows(self, *, with_shard: bool = True) -> DataFrame:
        """Return one whole document per sampled copy, partitioned by ``shard`` and randomly ordered within each shard.

        A copy belongs to the block containing its middle word, so a source can miss its target by half a document.
        """
        shuffled = self._in_shards(
            self.pieces.filter("size DIV 2 >= first AND size DIV 2 < beyond")
        )
        return unpack_rows(shuffled, "shard") if with_shard else unpack_rows(shuffled)

    def exact_rows(self) -> DataFrame:
        """Like ``rows``, but with exactly the word counts reported by ``usage``.

        A copy belongs to the block containing its first word, and each source's last copy is truncated to fit.
        """
        prefix = regexp_substr(
            sanitize_text("row.text"),
            format_string(rf"\A(?:\s*+{WORD_PATTERN}+){{%d}}", "room"),
        )
        text = when(col("room") < col("size"), prefix).otherwise(col("row.text"))
        shuffled = self._in_shards(self.pieces.filter("first = 0"))
        return unpack_rows(
            shuffled.withColumn("row", col("row").withField("text", text)), "shard"
        )

    def usage(self) -> DataFrame:
        """Return (doc_id, size, source_size, target, taken, source, shards) for every input row, with sizes in words.

        ``taken`` counts the row's words in the sampled blocks, so it sums to the rounded target for each source.
        ``shards`` lists the shards those blocks are assigned to.
        """
        join_keys = ["stream", "start", "size"]
        agg_exprs = [
            expr("sum(beyond - first) AS taken"),
            expr("sort_array(collect_set(shard)) AS shards"),
        ]
        return self.ledger.join(
            self.pieces.groupBy(*join_keys).agg(*agg_exprs), join_keys, "left"
        ).selectExpr(
            *(
                "key.doc_id",
                "size",
                "source_size",
                "target",
                "coalesce(taken, 0) AS taken",
                "source",
            ),
            "coalesce(shards, array()) AS shards",
        )


def _source_sizes(doc_sizes: DataFrame, max_sources: int) -> dict[Source, int]:
    sizes = dict(
        doc_sizes.groupBy("source").agg(F.sum("size")).limit(max_sources + 1).collect()
    )
    if len(sizes) > max_sources:
        raise ValueError(
            f"the documents come from more than {max_sources} sources; group them or raise max_sources"
        )
    return {
        source: sizes[source]
        for source in sorted(sizes, key=lambda source: (source is None, source))
    }


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    *,
    total_words: int | None = None,
    max_repeats: int = 3,
    shard_words: int = 1 << 22,
    min_shards: int = 1,
    block_words: int = 1 << 11,
    seed: int = 0,
    max_sources: int = 100_000,
) -> MixPlan:
    """Plan a mix of ``total_words`` (default: the corpus size), sampling each ``source`` in proportion to its weight.

    Within a source, the documents' copy counts differ by at most one. The plan uses at least ``min_shards`` shards, and
    enough to keep each at about ``shard_words`` words or fewer. It is deterministic given the rows and the seed.

    Null is treated as a separate source. Sources without a weight and texts without words are never sampled. Duplicate
    rows count as separate documents. One row per source is collected to the driver, so more than ``max_sources``
    sources raises a ValueError.
    """
    spark = documents.sparkSession
    source = col("source").cast("string").alias("source")
    doc_sizes = materialize(
        documents.select(
            row_key(documents), source, word_count(sanitize_text()).alias("size")
        )
    )
    sizes = _source_sizes(doc_sizes, max_sources)
    weights = weights(list(sizes)) if callable(weights) else weights
    total_words = sum(sizes.values()) if total_words is None else total_words
    targets = capped_targets(
        list(sizes.values()),
        [weights.get(name, 0) for name in sizes],
        total_words,
        max_repeats,
    )

    lengths = np.array([round(target) for target in targets], dtype=np.int64)
    block_words = max(block_words, math.ceil(lengths.sum() / _MAX_BLOCKS))
    shards = max(math.ceil(lengths.sum() / shard_words), min_shards)
    sampler = partial(
        _draw_blocks, lengths=lengths, block_words=block_words, shards=shards, seed=seed
    )
    blocks = spark.range(shards).mapInArrow(
        sampler, "stream bigint, block bigint, shard int, low bigint, high bigint"
    )

    streams = {
        "name": pa.array(list(sizes), pa.string()),
        "stream": np.arange(len(sizes)),
        "source_size": pa.array(list(sizes.values()), pa.int64()),
        "target": np.array(targets, dtype=float),
        "length": lengths,
    }
    shuffled = doc_sizes.withColumn(
        "order", struct(xxhash64(lit(seed), "key").alias("draw"), "key")
    )
    doc_offsets = materialize(
        running_totals(shuffled, ["source"], "order", "size")
        .join(
            broadcast(spark.createDataFrame(pa.table(streams))), expr("source <=> name")
        )
        .withColumnRenamed("weight_before", "start")
        .drop("order", "weight_total", "name")
    )
    block_range_sql = (
        f"sequence(at DIV {block_words}, (at + size - 1) DIV {block_words})"
    )
    block_overlaps = (
        doc_offsets.filter("size > 0")
        .withColumn(
            "at", expr("explode(sequence(start, greatest(length, start), source_size))")
        )
        .withColumn("block", explode(expr(block_range_sql)))
        .join(blocks, ["stream", "block"])
        .selectExpr(
            *("key", "stream", "start", "size", "shard", "length - at AS room"),
            *("greatest(low - at, 0) AS first", "least(high - at, size) AS beyond"),
            f"xxhash64({seed}, stream, at + size DIV 2) AS draw",
        )
        .filter("first < beyond")
    )
    return MixPlan(documents, doc_offsets, materialize(block_overlaps), shards)
