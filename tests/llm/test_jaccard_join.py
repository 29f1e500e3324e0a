import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from macrofund.llm import jaccard_join, queries, shingles
from macrofund.llm.batches import lengths_to_offsets
from macrofund.llm.jaccard_join import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_matches_sql,
    make_documents_df,
    replace_random_words,
    make_token_ids_df,
    reference_component_roots,
    random_text,
    with_conflicting_columns,
    split_words,
)


def brute_force(
    texts: list[str | None], width: int, percent: int
) -> list[tuple[int, int, int]]:
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in (split_words(ascii_lower(text or "")) for text in texts)
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= percent * (len(a) + len(b) - len(a & b))
    ]
    roots = reference_component_roots(range(len(texts)), edges)
    return [
        (doc_id, len(shingle_set), roots[doc_id])
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]


def make_edge_case_corpus() -> list[str | None]:
    """Build clusters with and without their source text, chains, prefixes and shared passages."""
    base = random_text("base", 150)
    omitted_base = random_text("absent", 200)
    passage = random_text("passage", 80)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE TWO",
        "one two three",
        base,
        base.upper(),
        base + "\n",
    ]
    texts += [replace_random_words(base, n, n % 7) for n in range(120)]
    for branch in range(12):
        variant = replace_random_words(omitted_base, branch, 3 + branch % 4)
        texts += [replace_random_words(variant, (branch, n), n % 4) for n in range(6)]
    chain = random_text("chain", 100)
    for step in range(40):
        texts.append(chain := replace_random_words(chain, step, 1))
    texts += [
        random_text("prefix", size) for size in (*range(1, 30), *range(30, 400, 17))
    ]
    texts += [f"{passage} {random_text(n, n)}" for n in range(40)]
    long_text = random_text("long", 60_000)
    texts += [
        long_text,
        replace_random_words(long_text, 0, 900),
        replace_random_words(long_text, 1, 3000),
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (1, 40)])
def test_groups_match_brute_force(spark, monkeypatch, width, percent):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 16)
    texts = make_edge_case_corpus()
    actual = find_near_duplicate_groups(
        make_documents_df(spark, texts), Similarity(width, percent / 100)
    )
    assert_same_rows(actual, brute_force(texts, width, percent))


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 400),
    st.sampled_from([30, 50, 80, 90, 100]),
    st.floats(0, 1),
    st.integers(0),
)
def test_sets_at_threshold_satisfy_signature_overlap_bounds(
    overlap, percent, split, seed
):
    threshold = Fraction(percent, 100)
    num_differing = overlap * (100 - percent) // percent
    hashes = np.random.default_rng(seed).integers(
        0, 2**64, overlap + num_differing, np.uint64
    )
    split_index = round(split * num_differing)
    shingle_sets = np.sort(hashes[: overlap + split_index]), np.sort(
        hashes[split_index:]
    )
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    signatures, offsets = shingles.compute_signatures(
        np.concatenate(shingle_sets), lengths_to_offsets(sizes), threshold
    )
    common = np.intersect1d(signatures[: offsets[1]], signatures[offsets[1] :])
    levels, counts = np.unique(common % 2**shingles.LEVEL_BITS, return_counts=True)
    assert (counts > 2**levels // shingles.FRAGMENTS_PER_SPARE + 1).any()
    assert (
        np.diff(offsets) - len(common) <= shingles.most_unshared(sizes, threshold)
    ).all()


def test_shared_passages_and_near_duplicates_scale_linearly(spark, monkeypatch):
    row_counts = []
    original_deal_tiles = jaccard_join.deal_tiles

    def deal_tiles_spy(members, *args):
        tiles = original_deal_tiles(members, *args)
        row_counts.extend([members.count(), tiles.count()])
        return tiles

    monkeypatch.setattr(jaccard_join, "deal_tiles", deal_tiles_spy)
    base = random_text("base", 300)
    passage = random_text("passage", 60)
    texts = [replace_random_words(base, n, 1) for n in range(1000)]
    texts += [f"{random_text(n, 60)} {passage}" for n in range(2000)]
    groups = find_near_duplicate_groups(
        make_documents_df(spark, texts), Similarity(3, 0.9)
    )
    assert groups.select("component_id").distinct().count() == 2001
    assert row_counts[0] < 5 * 1000 and row_counts[1] == 0


@pytest.mark.parametrize("most_ids", [0, 1000])
def test_keeps_one_row_per_group_with_and_without_broadcast(
    spark, monkeypatch, most_ids
):
    monkeypatch.setattr(jaccard_join, "MAX_BROADCAST_IDS", most_ids)
    # Eight of ten shingles are shared, so the Jaccard similarity is exactly at the threshold.
    text = random_text(0, 14)
    threshold_text = random_text(0, 12)
    unrelated_text = random_text(1, 50)
    expected = [
        (-5, text),
        (7, unrelated_text),
        (8, None),
        (9, None),
        (10, ""),
        (None, text),
        (None, text),
    ]
    rows = [
        *expected,
        (3, threshold_text),
        (3, threshold_text),
        (7, unrelated_text),
        (2**40, text),
    ]
    docs = with_conflicting_columns(
        make_token_ids_df(spark, rows), "id row rows key component_id"
    )
    assert_same_rows(
        drop_near_duplicates(docs), [(*row, *["decoy"] * 6) for row in expected]
    )


def test_duplicate_id_uses_one_representative_text(spark):
    texts = random_text(0, 100), random_text(1, 100)
    rows = [
        (1, texts[0]),
        (1, texts[1]),
        (2, replace_random_words(texts[0], 0, 1)),
        (3, replace_random_words(texts[1], 0, 1)),
    ]
    groups = find_near_duplicate_groups(make_token_ids_df(spark, rows)).collect()
    assert sorted(row.component_id for row in groups) in ([1, 1, 2], [1, 1, 3])


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
    for width, threshold in [(0, 0.8), (5, 0), (5, 1.1)]:
        with pytest.raises(ValueError):
            Similarity(width, threshold)


def test_sample_matches_reference_sql(spark, sample):
    assert_matches_sql(
        queries.similar_documents(spark, sample), sample, "similar_documents"
    )
