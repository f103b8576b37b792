"""Test LSH band recall, removal of injected duplicates, and clustering against an all-pairs reference."""

import itertools
import random
import subprocess
import sys
from collections import Counter

import numpy as np
import pytest
from pyspark import cloudpickle

from quotelens.llm.bundles import Bundles
from quotelens.llm.minhash import SimilarityConfig, tune_bands
from quotelens.llm.paragraph_dedup import remove_repeated_paragraphs
from quotelens.llm.passages import PassageSearch
from quotelens.llm.queries import repeated_paragraphs
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    edited,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan


def jaccard(left, right):
    left, right = (
        {tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)}
        for words in (left.split(), right.split())
    )
    return len(left & right) / len(left | right)


def reference_duplicate_positions(texts):
    """Return, for each text, the word positions in passages that are near-duplicates of an earlier text's.

    Passages are aligned at a constant offset, have at least 50 words, and must share their first two and last two words.
    """
    tokenized = [text.split() for text in texts]
    duplicate_positions = [set() for _ in texts]
    for (_, earlier_words), (doc_index, words) in itertools.combinations(
        enumerate(tokenized), 2
    ):
        bigram_positions = {
            bigram: pos for pos, bigram in enumerate(itertools.pairwise(earlier_words))
        }
        matches = [
            (pos, bigram_positions[bigram] - pos)
            for pos, bigram in enumerate(itertools.pairwise(words))
            if bigram in bigram_positions
        ]
        for (first, offset), (last, end_offset) in itertools.product(
            matches, reversed(matches)
        ):
            span = range(first, last + 2)
            if (
                offset == end_offset
                and len(span) >= 50
                and not duplicate_positions[doc_index].issuperset(span)
            ):
                if (
                    jaccard(
                        " ".join(words[first : last + 2]),
                        " ".join(earlier_words[first + offset : last + 2 + offset]),
                    )
                    >= 0.8
                ):
                    duplicate_positions[doc_index].update(span)
    return duplicate_positions


def collect_texts(df):
    return Counter(map(tuple, df.select("doc_id", "text").collect()))


def test_bands_meet_target_recall_and_separate_dissimilar_pairs():
    assert tune_bands(0.8, 0.995, 70) == (14, 5)
    with pytest.raises(ValueError, match="cannot reach"):
        tune_bands(0.1, 0.999, 8)
    word_hashes = np.random.default_rng(1).integers(
        2**63, size=800_000, dtype=np.uint64
    )
    starts = np.arange(0, len(word_hashes), 200)

    def collision_rate(shift):
        left, right = (
            SimilarityConfig().bands(word_hashes, starts + offset, starts + offset + 94)
            for offset in (0, shift)
        )
        return (left == right).any(axis=1).mean()

    # The pairs share 80 and 30 of their 90 shingles, giving Jaccard similarities of 0.8 and 0.2.
    assert collision_rate(10) > 0.992 and collision_rate(60) < 0.01


def test_removes_injected_duplicates_and_preserves_other_text(spark):
    passage = generate_text(20, 51)
    line = generate_text(21, 94)
    short_passage = generate_text(22, 49)
    nested = generate_text(23, 60)
    enclosing_text = f"{generate_text(24, 200)} {nested} {generate_text(25, 200)}"
    similar = edited(line, 30, 60)
    dissimilar = edited(line, 24, 46, 70)
    assert (
        jaccard(line, similar) == 0.8
        and not reference_duplicate_positions([line, dissimilar])[1]
    )
    unchanged_rows = [
        (
            20,
            f"{generate_text(30, 90)} {passage} {generate_text(31, 90)}\n{short_passage}",
        ),
        (21, f"title\n{line}"),
        (22, dissimilar),
        (23, f"another\n{short_passage}\nline"),
        (24, enclosing_text),
    ]
    duplicate_cases = [
        *(
            (
                30 + n,
                f"w{n} {passage} {generate_text(40 + n, 99)}",
                f"w{n} {generate_text(40 + n, 99)}",
            )
            for n in range(2)
        ),
        (
            32,
            f"{generate_text(32, 40)} {passage}\nafter",
            f"{generate_text(32, 40)}\nafter",
        ),
        (33, f"top\n{similar.replace('t', 'T')}\nbottom", "top\nbottom"),
        (34, enclosing_text, ""),
        (35, f"x {nested} {generate_text(35, 40)}", f"x {generate_text(35, 40)}"),
        (
            36,
            f"{generate_text(36, 50)}\n{generate_text(36, 50)}",
            f"{generate_text(36, 50)}\n",
        ),
        *((100 + n, f"{n}\n{line}", f"{n}\n") for n in range(200)),
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [*(row[:2] for row in duplicate_cases), *unchanged_rows, *EDGE_CASE_ROWS],
        )
    )
    deduped_df = remove_repeated_paragraphs(docs_df)
    expected_edge_cases = (
        Counter(EDGE_CASE_ROWS)
        - Counter([(7, generate_text(7, 80)), (None, generate_text(7, 80))])
        + Counter([(7, ""), (None, "")])
    )
    assert collect_texts(deduped_df) == expected_edge_cases + Counter(
        unchanged_rows
    ) + Counter((doc_id, expected) for doc_id, _, expected in duplicate_cases)
    assert deduped_df.drop("removed", "kept_bytes").dtypes == docs_df.dtypes


def test_splitting_buckets_preserves_clusters(spark):
    rng = random.Random(3)
    base_words = [f"word{n}" for n in range(150)]
    variants = []
    for _ in range(70):
        edit_positions = set(rng.sample(range(5, 145, 7), rng.randint(3, 5)))
        variants.append(
            " ".join(
                f"other{pos}" if pos in edit_positions else word
                for pos, word in enumerate(base_words)
            )
        )
    clusters = []
    for doc_id, text in enumerate(variants):
        matching = [
            cluster
            for cluster in clusters
            if any(jaccard(text, variants[member_id]) >= 0.8 for member_id in cluster)
        ]
        clusters = [cluster for cluster in clusters if cluster not in matching] + [
            {doc_id}.union(*matching)
        ]
    assert 3 < len(clusters) < 40

    high_recall_config = SimilarityConfig(recall=1 - 1e-6, max_hashes=9)
    docs_df = documents(spark, enumerate(variants))
    deduped_df = remove_repeated_paragraphs(
        docs_df, 150, high_recall_config, slice_rows=3, bundle_bytes=9000
    )
    assert {doc_id for doc_id, text in collect_texts(deduped_df) if text} == set(
        map(min, clusters)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_words_is_unchanged(spark, rows):
    assert collect_texts(remove_repeated_paragraphs(documents(spark, rows))) == Counter(
        rows
    )


def excerpt(doc_id, seed, *ranges, line_words=1000):
    """Build a row containing the given word ranges of the seed's passage, surrounded by unique text."""
    words = [
        ("\n" if pos % line_words == line_words - 1 else " ") + f"p{seed}w{pos}"
        for pos in range(400)
    ]
    excerpt_text = "".join(word for start, end in ranges for word in words[start:end])
    return (
        doc_id,
        f"{generate_text(1000 + doc_id, 120)} open{doc_id}{excerpt_text} end{doc_id}",
    )


@pytest.mark.parametrize("line_words, bundle_bytes", [(1000, 1 << 20), (13, 2000)])
def test_fully_removes_nested_and_overlapping_excerpts(spark, line_words, bundle_bytes):
    # One case per passage, listing each document's input word range and the ranges it should retain.
    cases = [
        [((0, 300), [(0, 300)]), ((0, 300), []), ((0, 200), []), ((0, 60), [])],
        [((0, 350), [(0, 350)]), ((0, 200), []), ((150, 350), [])],
        [((0, 350), [(0, 350)]), ((0, 200), []), ((151, 350), [])],
        [
            ((100, 160), [(100, 160)]),
            ((0, 200), [(0, 100), (160, 200)]),
            ((0, 300), [(200, 300)]),
            ((0, 300), []),
        ],
        [
            ((0, 400), [(0, 400)]),
            *(((start, start + 60), []) for start in range(0, 150, 3)),
        ],
    ]
    input_rows, expected_rows = [], []
    for seed, case in enumerate(cases):
        for doc_id, (input_range, expected_ranges) in enumerate(case, 100 * seed):
            input_rows.append(excerpt(doc_id, seed, input_range, line_words=line_words))
            expected_rows.append(
                excerpt(doc_id, seed, *expected_ranges, line_words=line_words)
            )
    random.Random(1).shuffle(input_rows)
    actual_rows = collect_texts(
        remove_repeated_paragraphs(
            documents(spark, input_rows), bundle_bytes=bundle_bytes
        )
    ).elements()
    assert sorted((doc_id, text.split()) for doc_id, text in actual_rows) == [
        (doc_id, text.split()) for doc_id, text in expected_rows
    ]


def test_overlapping_removals_keep_separator_between_adjacent_words(spark):
    passage = f"{generate_text(50, 30)}\n{generate_text(51, 70)}"
    rows = [(1, f"one {passage}\ntwo"), (2, f"three {passage}\nfour")]
    assert collect_texts(remove_repeated_paragraphs(documents(spark, rows))) == Counter(
        [rows[0], (2, "three\nfour")]
    )


def wrap_text(text, line_words):
    words = text.split()
    return "\n".join(
        " ".join(words[start : start + line_words])
        for start in range(0, len(words), line_words)
    )


def test_removes_near_duplicates_across_short_lines_and_within_long_lines(spark):
    # Each case is (passage length, words per line, separator from the surrounding text, positions of synthetic edits).
    cases = [
        (90, 45, "\n", [22]),
        (90, 45, "\n", [45]),
        (90, 90, " ", [45]),
        (50, 3, "\n", [25]),
    ]
    cases += [(140, 10, " ", [46, 93]), (140, 140, " ", range(24, 33))]
    input_rows, expected_rows = [], []
    for seed, (size, line_words, separator, edit_positions) in enumerate(cases, 60):
        passage = generate_text(seed, size)
        assert jaccard(passage, edited(passage, *edit_positions)) >= 0.8
        for doc_id, text in (
            (seed, passage),
            (seed + 100, edited(passage, *edit_positions)),
        ):
            prefix = f"{generate_text(doc_id + 200, 70)} open{doc_id}"
            suffix = f"end{doc_id} {generate_text(doc_id + 400, 70)}"
            input_rows.append(
                (doc_id, separator.join([prefix, wrap_text(text, line_words), suffix]))
            )
            expected_rows.append(
                input_rows[-1]
                if doc_id == seed
                else (doc_id, prefix + separator + suffix)
            )
    assert collect_texts(
        remove_repeated_paragraphs(documents(spark, input_rows))
    ) == Counter(expected_rows)


def test_preserves_unique_text_between_unrelated_duplicates(spark):
    long_text = generate_text(70, 400)
    short_text = generate_text(71, 30)
    unchanged_rows = [(1, long_text), (2, short_text)]
    deduped_df = remove_repeated_paragraphs(
        documents(
            spark, [*unchanged_rows, (3, f"{long_text}\nmy own words\n{short_text}")]
        )
    )
    assert collect_texts(deduped_df) == Counter(
        [*unchanged_rows, (3, f"my own words\n{short_text}")]
    )


def test_fully_removes_90_percent_of_near_duplicates_regardless_of_layout_or_other_copies(
    spark,
):
    # Each layout is (words per line, separator from the surrounding text, whether the original appears twice).
    layouts, rows, expected_words = (
        [(999, "\n", False), (999, " ", False), (12, "\n\n", False), (999, " ", True)],
        [],
        {},
    )
    for (
        layout,
        (line_words, separator, duplicate_original),
    ), trial in itertools.product(enumerate(layouts), range(100)):
        rng = random.Random(trial)
        base_id = 10_000 * layout + 10 * trial
        passage = generate_text(base_id, size := rng.randint(60, 120))
        for doc_id, text in (
            (base_id + 1, passage),
            (base_id + 2, edited(passage, rng.randrange(size))),
        ):
            prefix = f"{generate_text(doc_id, 70)} a{doc_id} b{doc_id}"
            suffix = f"c{doc_id} d{doc_id} {generate_text(doc_id + 2, 70)}"
            rows.append(
                (doc_id, separator.join([prefix, wrap_text(text, line_words), suffix]))
            )
        expected_words[doc_id] = f"{prefix} {suffix}".split()
        rows += [(base_id + 3, rows[-2][1])] * duplicate_original
    actual_texts = dict(
        collect_texts(remove_repeated_paragraphs(documents(spark, rows))).elements()
    )
    exact_matches = [
        divmod(doc_id, 10_000)
        for doc_id in expected_words
        if actual_texts[doc_id].split() == expected_words[doc_id]
    ]
    matches_by_layout = [
        {
            id_offset
            for match_layout, id_offset in exact_matches
            if match_layout == layout
        }
        for layout in range(len(layouts))
    ]
    assert (
        min(map(len, matches_by_layout)) >= 90
        and matches_by_layout[3] == matches_by_layout[1]
    )
    assert all(
        actual_texts[doc_id] == text for doc_id, text in rows if doc_id % 10 == 1
    )
    assert all(
        len(actual_texts[doc_id].split()) <= len(words) + 2
        for doc_id, words in expected_words.items()
    )


def test_query_matches_all_pairs_reference(spark, tmp_path):
    rng, texts = random.Random(6), []
    sources = [[f"s{source}w{pos}" for pos in range(160)] for source in range(4)]
    # The last source first appears as fragments that cover every window but are below the minimum passage length.
    passages = [
        *sources[:3],
        *(sources[3][pos : pos + 45] for pos in range(0, 120, 15)),
        sources[3],
        sources[3][20:100],
    ]
    for _ in range(24):
        start = rng.randrange(60)
        size = rng.choice([45, 49, 50, 51, 60, 80, 100])
        passages.append(
            edited(
                " ".join(rng.choice(sources[:3])[start : start + size]),
                rng.randrange(size),
            ).split()
        )
    for doc_id, words in enumerate(passages):
        unique_words = [f"d{doc_id}w{pos}" for pos in range(120)]
        texts.append(
            " ".join(
                unique_words[:60]
                + [f"{word}d{doc_id}" if "edit" in word else word for word in words]
                + unique_words[60:]
            )
        )
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    duplicate_positions = reference_duplicate_positions(texts)
    expected_texts = (
        " ".join(word for pos, word in enumerate(text.split()) if pos not in removed)
        for text, removed in zip(texts, duplicate_positions)
    )
    assert collect_texts(repeated_paragraphs(spark, str(tmp_path))) == Counter(
        enumerate(expected_texts)
    )
    assert 12 < sum(map(bool, duplicate_positions)) < 24


def test_removes_repeated_word_run_only_if_earlier_run_is_long_enough(spark):
    rows = [
        (
            doc_id,
            f"open{doc_id} {'la ' * repeats}end{doc_id} {generate_text(doc_id, 90)}",
        )
        for doc_id, repeats in enumerate([30, 60, 49, 400])
    ]
    deduped_df = remove_repeated_paragraphs(documents(spark, rows))
    assert collect_texts(deduped_df) == Counter(
        [*rows[:3], (3, f"open3 end3 {generate_text(3, 90)}")]
    )


def test_skips_comparing_texts_that_share_only_boilerplate(monkeypatch):
    comparisons = []
    original_reached = SimilarityConfig._reached
    monkeypatch.setattr(
        SimilarityConfig,
        "_reached",
        lambda *args: comparisons.append(args) or original_reached(*args),
    )
    texts = [
        f"{generate_text(1, 60)} {generate_text(seed, 30)}".encode()
        for seed in (*range(2, 300), 7)
    ]
    assert (
        list(SimilarityConfig().spanning_links(texts)) == [(5, 298)]
        and len(comparisons) == 1
    )


def test_joins_spans_without_shuffling_texts(spark):
    spans_df = spark.createDataFrame(
        [(0, 0, 2)], "bundle bigint, start bigint, end bigint"
    )
    excerpts_df = Bundles(documents(spark, [(1, "one")], partitions=1)).with_excerpts(
        spans_df
    )
    assert (
        get_physical_plan(excerpts_df).count(") Exchange") == 1
        and excerpts_df.first().excerpt == b"on"
    )


def test_passage_search_unpickles_on_executor_without_package():
    unpickle_script = "import pickle, sys; sys.modules['quotelens'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(PassageSearch(50, SimilarityConfig())),
        check=True,
    )
