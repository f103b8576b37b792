"""Seed-and-extend alignment: expand a hash collision between two texts to the boundaries of their shared passage."""

from __future__ import annotations

import itertools
import operator
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from quotelens.llm.minhash import SimilarityConfig

# A run of matching words in two texts: (source start, target start, length).
Run = tuple[int, int, int]

# Maximum number of words that a single edit may substitute, insert or delete.
MAX_EDIT_WORDS = 32

# Number of matching words needed to resume the alignment after a single-word substitution.
_AFTER_ONE_WORD = 2


def _common_prefix_length(source: Sequence[bytes], target: Sequence[bytes]) -> int:
    return next(
        itertools.compress(itertools.count(), map(operator.ne, source, target)),
        min(len(source), len(target)),
    )


def _find_min_edit(
    source: Sequence[bytes], target: Sequence[bytes], likeness: SimilarityConfig
) -> tuple[int, int] | None:
    """Return the fewest leading words to skip in each text to realign them, or None if there is no nearby match."""
    if _common_prefix_length(source[1:], target[1:]) >= _AFTER_ONE_WORD:
        return 1, 1
    src_shingles = list(likeness.shingles(source))
    tgt_shingles = list(likeness.shingles(target))
    skips = sorted(
        (src_shingles.index(shingle), tgt_shingles.index(shingle))
        for shingle in set(src_shingles).intersection(tgt_shingles)
    )
    return min(skips, key=sum, default=None)


def _extend_runs_forward(
    source: Sequence[bytes], target: Sequence[bytes], likeness: SimilarityConfig
) -> list[Run]:
    runs = []
    src_pos = 0
    tgt_pos = 0
    skip = (0, 0)
    lookahead = MAX_EDIT_WORDS + likeness.shingle_words
    while skip:
        src_pos = src_pos + skip[0]
        tgt_pos = tgt_pos + skip[1]
        size = _common_prefix_length(source[src_pos:], target[tgt_pos:])
        runs.append((src_pos, tgt_pos, size))
        src_pos, tgt_pos = src_pos + size, tgt_pos + size
        skip = _find_min_edit(
            source[src_pos : src_pos + lookahead],
            target[tgt_pos : tgt_pos + lookahead],
            likeness,
        )
    return runs


def _extend_runs_from_seed(
    source: Sequence[bytes],
    target: Sequence[bytes],
    src_pos: int,
    tgt_pos: int,
    likeness: SimilarityConfig,
) -> list[Run]:
    """Collect matching runs in both directions from a seed, for as long as only allowed edits separate them."""
    (_, _, left_size), *left_runs = _extend_runs_forward(
        source[:src_pos][::-1], target[:tgt_pos][::-1], likeness
    )
    (_, _, right_size), *right_runs = _extend_runs_forward(
        source[src_pos:], target[tgt_pos:], likeness
    )
    return [
        *(
            (src_pos - src_offset - size, tgt_pos - tgt_offset - size, size)
            for src_offset, tgt_offset, size in reversed(left_runs)
        ),
        (src_pos - left_size, tgt_pos - left_size, left_size + right_size),
        *(
            (src_pos + src_offset, tgt_pos + tgt_offset, size)
            for src_offset, tgt_offset, size in right_runs
        ),
    ]


def _find_candidate_spans(
    runs: list[Run], likeness: SimilarityConfig
) -> Iterator[tuple[slice, slice]]:
    """Yield maximal multi-run (source, target) spans that meet the Jaccard threshold, assuming no shingle repeats.

    A span qualifies if (1 + threshold) * shared >= threshold * (total shingles), which is a difference of prefix sums.
    """
    src_starts, tgt_starts, sizes = np.array(runs).T
    overlap = likeness.shingle_words - 1
    threshold = likeness.threshold
    shared = np.maximum(sizes - overlap, 0)
    start_scores = (1 + threshold) * (shared.cumsum() - shared) - threshold * (
        src_starts + tgt_starts
    )
    end_scores = (
        (1 + threshold) * shared.cumsum()
        - threshold * (src_starts + tgt_starts + 2 * (sizes - overlap))
        + 1e-9
    )
    last_indices = (
        len(runs)
        - 1
        - np.searchsorted(np.maximum.accumulate(end_scores[::-1]), start_scores)
    )
    for first in np.flatnonzero(
        np.diff(np.maximum.accumulate(last_indices), prepend=-1)
    ):
        if (last := last_indices[first]) > first:
            yield slice(src_starts[first], src_starts[last] + sizes[last]), slice(
                tgt_starts[first], tgt_starts[last] + sizes[last]
            )


def find_similar_passages(
    source: Sequence[bytes],
    target: Sequence[bytes],
    seeds: Iterable[int],
    shift: int,
    min_words: int,
    likeness: SimilarityConfig,
) -> Iterator[slice]:
    """Yield ``source`` passages of at least ``min_words`` words with an exact or verified near match in ``target``.

    The search extends from the ascending ``seeds``, where ``source[seed]`` should align with ``target[seed + shift]``.
    """
    aligned_end = 0
    for seed in seeds:
        if seed >= aligned_end:
            runs = _extend_runs_from_seed(source, target, seed, seed + shift, likeness)
            aligned_end = runs[-1][0] + runs[-1][2]
            yield from (
                slice(start, start + size)
                for start, _, size in runs
                if size >= min_words
            )
            for src_span, tgt_span in (
                _find_candidate_spans(runs, likeness) if len(runs) > 1 else ()
            ):
                if src_span.stop - src_span.start >= min_words and likeness.alike(
                    source[src_span], target[tgt_span]
                ):
                    yield src_span
