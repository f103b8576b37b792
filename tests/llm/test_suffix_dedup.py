"""Test induced sorting against a naive sort, and substring deduplication against a sliding-window reference."""

import itertools
import os
import random
import string
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from quotelens.llm import census
from quotelens.llm.bundles import Bundles
from quotelens.llm.induced_sort import suffix_array
from quotelens.llm.spill import SpillConfig
from quotelens.llm.suffix_dedup import remove_repeated_substrings
from quotelens.sources.folder import Folder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    edited,
    id_order,
    generate_text,
    with_conflicting_columns,
)


def encode_symbols(data):
    return np.array([*(byte + 1 for byte in data), 0], dtype=np.uint16)


def generate_adversarial_texts():
    rng, fibonacci = random.Random(1), [b"b", b"a"]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    yield from (
        b"",
        b"a",
        b"a" * 99,
        b"ab" * 70,
        bytes(range(256)),
        bytes(range(256))[::-1] * 2,
        fibonacci[-1],
    )
    yield (
        generate_text(1, 40) * 3 + generate_text(2, 30) + generate_text(1, 25)
    ).encode()
    for _ in range(60):
        yield b"".join(
            rng.choice([b"a", b"b", b"c", b"aaaaaaa", b"abab"])
            for _ in range(rng.randrange(60))
        )


def reference_dedup(rows, length):
    encoded_rows = [(id_, (text or "").encode()) for id_, text in rows]
    min_id_by_window = {}
    for id_, data in sorted(
        encoded_rows, key=lambda row: id_order(row[0]), reverse=True
    ):
        min_id_by_window.update(
            (data[i : i + length], id_) for i in range(len(data) - length + 1)
        )
    results = Counter()
    for id_, data in encoded_rows:
        removed_mask = np.zeros(len(data), dtype=bool)
        for i in range(len(data) - length + 1):
            if min_id_by_window[data[i : i + length]] != id_:
                removed_mask[i : i + length] = True
        bounds = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        results[
            id_,
            bytes(itertools.compress(data, ~removed_mask)),
            tuple(zip(bounds[::2], bounds[1::2])),
        ] += 1
    return results


def collect_dedup_results(df):
    return Counter(
        (row.doc_id, bytes(row.kept_bytes), tuple(map(tuple, row.removed)))
        for row in df.collect()
    )


@pytest.mark.parametrize(("cap", "block"), [(1, 1000), (5, 3), (50, 16), (1000, 1000)])
def test_suffix_and_lcp_arrays_match_naive_sort(tmp_path, cap, block):
    for data in generate_adversarial_texts():
        order, lcps = suffix_array(
            encode_symbols(data),
            257,
            cap,
            SpillConfig(str(tmp_path), array_bytes=600, block=block),
        )
        suffixes = sorted(data[i:] for i in range(len(data) + 1))
        assert order.tolist() == [len(data) - len(suffix) for suffix in suffixes]
        prefix_lengths = (
            len(os.path.commonprefix(pair)) for pair in itertools.pairwise(suffixes)
        )
        assert lcps.tolist() == [0, *(min(length, cap) for length in prefix_lengths)]


def test_shard_sort_uses_less_memory_than_input_and_removes_spill_files(tmp_path):
    data = (generate_text(1, 100_000) + generate_text(1, 40_000)).encode()
    symbols = encode_symbols(data)
    tracemalloc.start()
    order, _ = suffix_array(
        symbols, 257, 50, SpillConfig(str(tmp_path), array_bytes=8192, block=2048)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < len(data) / 2 and not list(tmp_path.iterdir())
    assert all(
        data[order[i] :] < data[order[i + 1] :] for i in range(0, len(data), 4999)
    )


def test_substring_dedup_matches_reference(spark):
    shared_text = generate_text(20, 200)
    shared_line = generate_text(21, 12)
    rows = [
        *EDGE_CASE_ROWS,
        (10, "z" * 9000 + "!"),
        (11, generate_text(11, 3000)),
        *(
            (120 - size, f"{size}{string.ascii_letters[:size]}{size}")
            for size in (52, 51, 50, 49)
        ),
        (80, shared_text[:40]),
        (81, shared_text[40:80]),
        (82, shared_text[:80]),
        (83, "é" + "x" * 49),
        (84, "©" + "x" * 49),
        *((100 + n, edited(shared_text, n, 3 * n)) for n in range(30)),
        *(
            (200 + n, f"{generate_text(200 + n, 5)} {shared_line} {n}")
            for n in range(300)
        ),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows[::-1]))
    deduped_df = remove_repeated_substrings(docs_df)
    assert collect_dedup_results(deduped_df) == reference_dedup(rows, 50)
    assert deduped_df.drop("removed", "kept_bytes").dtypes == docs_df.dtypes
    assert dict(
        deduped_df.filter("doc_id IN (1, 2, 84)").select("doc_id", "text").collect()
    ) == {1: None, 2: "", 84: "�"}


def test_small_bundle_shard_and_route_sizes_do_not_affect_results(
    spark, tmp_path, as_if_large
):
    rng = random.Random(2)
    rows = [
        (rng.randrange(50), "".join(rng.choices("ab", k=rng.randrange(200))))
        for _ in range(60)
    ]
    sizes = {"shard_bytes": 5000, "route_bytes": 3000, "bundle_bytes": 400}
    deduped_df = remove_repeated_substrings(
        documents(spark, rows), 13, spill=SpillConfig(str(tmp_path), 512, 64), **sizes
    )
    assert collect_dedup_results(deduped_df) == reference_dedup(rows, 13)


def test_phrase_shared_by_all_bundles_is_aggregated_in_bounded_groups(
    spark, monkeypatch
):
    max_group_sizes = []
    original_answered = census._answered

    def record_max_group_size(reports, relayed):
        max_group_sizes.append(
            reports.groupBy("range").count().agg({"count": "max"}).first()[0]
        )
        return original_answered(reports, relayed)

    monkeypatch.setattr(census, "_answered", record_max_group_size)
    monkeypatch.setattr(census, "_BUNDLES_PER_GROUP", 4)
    rows = [
        (
            n,
            f"{generate_text(n % 70, 12)} {generate_text(1000, 12)} {generate_text(n + 200, 12)}",
        )
        for n in range(100)
    ]
    assert collect_dedup_results(
        remove_repeated_substrings(documents(spark, rows), bundle_bytes=100)
    ) == reference_dedup(rows, 50)
    assert max_group_sizes == [11]


def test_rejects_shared_folder_without_mmap_support(spark, monkeypatch):
    monkeypatch.setattr(Folder, "url", lambda folder: "hdfs://made-up/scratch")
    with pytest.raises(ValueError, match="cannot map files on hdfs"):
        remove_repeated_substrings(documents(spark, EDGE_CASE_ROWS))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).count() == 0


def test_span_count_stays_bounded_when_passage_has_many_source_documents(
    spark, monkeypatch
):
    # Synthetic text: 100 documents each introduce one new window of it, and 200 more duplicate it in full.
    text = "".join(random.Random(3).choices(string.ascii_letters, k=150))
    span_counts = []
    original_without = Bundles.without
    rows = list(
        enumerate([*(text[: 50 + extra] for extra in range(100)), *[text] * 200])
    )
    monkeypatch.setattr(
        Bundles,
        "without",
        lambda bundles, spans_df: span_counts.append(spans_df.count())
        or original_without(bundles, spans_df),
    )
    deduped_df = remove_repeated_substrings(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    assert collect_dedup_results(deduped_df) == reference_dedup(rows, 50)
    assert span_counts[0] < 20 * len(rows)
