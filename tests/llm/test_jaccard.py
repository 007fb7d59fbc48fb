from fractions import Fraction
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import jaccard, postings, prefix_tree
from starmart.llm.jaccard import drop_near_duplicates, jaccard_join
from starmart.llm.prefix_tree import OrderedSet, PrefixTree
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, make_near_duplicate, words
from tests.support import to_multiset


def brute_force_clusters(texts: list, width: int, threshold: Fraction) -> dict:
    token_lists = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(tokens[pos : pos + width])
            for pos in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for tokens in token_lists
    ]
    adjacency = [
        [
            n
            for n, b in enumerate(shingle_sets)
            if a and b is not a and len(a & b) >= threshold * len(a | b)
        ]
        for a in shingle_sets
    ]
    labels = list(range(len(shingle_sets)))
    for _ in shingle_sets:
        labels = [
            min([label, *(labels[n] for n in neighbors)])
            for label, neighbors in zip(labels, adjacency)
        ]
    return {
        n: (len(shingle_sets[n]), labels[n], len(adjacency[n]))
        for n in range(len(shingle_sets))
    }


@pytest.fixture(scope="module")
def families() -> list:
    """Return exact, near and transitive duplicates, plus shared boilerplate and edge-case texts."""
    rng, texts = Random(1), []
    boilerplate = words(rng, 30)
    for length in (3, 8, 40, 90, 150):
        original = words(rng, length) + boilerplate * (length > 50)
        texts += [
            make_near_duplicate(rng, original, rng.randint(0, 2)) for _ in range(14)
        ]
    for _ in range(15):
        texts.append(make_near_duplicate(rng, texts[-1], 2))
    texts += [boilerplate + words(rng, count) for count in range(9)]
    texts = (
        [" ".join(text) for text in texts]
        + EDGE_CASE_TEXTS * 2
        + ["la " * 30_000, "LA\n" * 7]
    )
    rng.shuffle(texts)
    return texts


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 7), min_size=1), st.integers(0, 2)), min_size=1
    ),
    st.fractions(Fraction(1, 10), 1, max_denominator=10),
)
def test_prefix_tree_matches_brute_force(set_specs, threshold):
    weights = np.array([1, 3, 1, 2, 5, 1, 1, 4])
    sets = [
        OrderedSet(np.array(sorted(s)), weights[list(s)].sum() + num_unshared)
        for s, num_unshared in set_specs
    ]
    similar = PrefixTree(sets, weights).similar(sets, threshold)
    expected = [
        (i, j)
        for i, a in enumerate(sets)
        for j, b in enumerate(sets)
        if (overlap := int(weights[np.intersect1d(a.tokens, b.tokens)].sum()))
        >= threshold * int(a.size + b.size - overlap)
    ]
    assert sorted((i, j) for i, matches in similar for j in matches) == expected


def test_prefix_tree_results_are_independent_of_batch_size(monkeypatch):
    rng = np.random.default_rng(0)
    token_arrays = [np.flatnonzero(rng.random(80) < 0.93) for _ in range(40)]
    sets = [OrderedSet(tokens, len(tokens)) for tokens in token_arrays]

    def find_similar_pairs() -> set:
        similar = PrefixTree(sets, np.ones(80, int)).similar(sets, Fraction(9, 10))
        return {(i, j) for i, matches in similar for j in matches}

    expected = find_similar_pairs()
    monkeypatch.setattr(prefix_tree, "MEMBERSHIP_CELLS", 250)
    monkeypatch.setattr(prefix_tree, "TOKENS_PER_STEP", 3)
    assert find_similar_pairs() == expected
    assert 40 < len(expected) < 40 * 40


@pytest.mark.parametrize(
    ("width", "threshold", "spread"),
    [
        (5, "0.8", {}),
        (4, "0.85", {"block_tokens": 400, "hot_documents": 12}),
        (2, "0.5", {"block_tokens": 1_000, "hot_documents": 1}),
    ],
)
def test_jaccard_join_matches_brute_force(docs_of, families, width, threshold, spread):
    result_df = jaccard_join(docs_of(families), width, float(threshold), **spread)
    expected = brute_force_clusters(families, width, Fraction(threshold))
    assert collect_by_id(result_df, "n_shingles", "component_id", "n_links") == expected


def test_multi_shuffle_bucketing_matches_brute_force(docs_of, families, monkeypatch):
    monkeypatch.setattr(postings, "MAX_FAN_OUT", 3)
    actual = collect_by_id(
        jaccard_join(docs_of(families)), "n_shingles", "component_id", "n_links"
    )
    assert actual == brute_force_clusters(families, 5, Fraction(4, 5))


def test_similarity_threshold_is_inclusive(docs_of):
    tokens = [str(number) for number in range(20)]
    texts = [" ".join(tokens), " ".join(tokens[:17]), " ".join(tokens[4:])]
    assert collect_by_id(jaccard_join(docs_of(texts), 1, 0.85), "component_id") == {
        0: 0,
        1: 0,
        2: 2,
    }


@pytest.fixture
def task_sizes(monkeypatch) -> list[int]:
    """Record the number of sets assigned to each block search task."""
    original_search = jaccard._search_blocks
    sizes = []

    def search_spy(sets_df, assignments_df, threshold):
        sizes.extend(
            row["count"]
            for row in assignments_df.groupBy("block", "share").count().collect()
        )
        return original_search(sets_df, assignments_df, threshold)

    monkeypatch.setattr(jaccard, "_search_blocks", search_spy)
    return sizes


def get_cluster_representatives(
    texts: list, width: int, threshold: Fraction
) -> set[int]:
    return {
        component_id
        for _, component_id, _ in brute_force_clusters(texts, width, threshold).values()
    }


def test_splits_large_cluster_into_bounded_blocks(docs_of, task_sizes):
    rng = Random(2)
    original = words(rng, 120)
    texts = [" ".join(make_near_duplicate(rng, original, 2)) for _ in range(300)]
    result_df = jaccard_join(docs_of(texts), block_tokens=6_000)
    expected = brute_force_clusters(texts, 5, Fraction(4, 5))
    assert collect_by_id(result_df, "n_shingles", "component_id", "n_links") == expected
    assert max(task_sizes) < 100


def test_deduplicates_dense_cluster_with_few_block_searches_per_document(
    docs_of, task_sizes
):
    rng = Random(3)
    original = words(rng, 120)
    texts = [" ".join(make_near_duplicate(rng, original, 1)) for _ in range(2_000)]
    deduplicated_df = drop_near_duplicates(docs_of(texts), block_tokens=6_000)
    assert set(collect_by_id(deduplicated_df, "text")) == {0}
    assert sum(task_sizes) < 8 * len(texts) and max(task_sizes) < 150


@pytest.mark.parametrize(("width", "threshold"), [(5, "0.8"), (2, "0.9")])
def test_edges_missed_by_initial_pass_still_connect_components(
    docs_of, families, width, threshold
):
    rng, texts = Random(4), list(families)
    original = words(rng, 100)
    for variant in (
        original,
        make_near_duplicate(rng, original, 2),
        make_near_duplicate(rng, original, 8),
    ):
        texts += [
            " ".join(make_near_duplicate(rng, variant, rng.randint(1, 4)))
            for _ in range(120)
        ]
    rng.shuffle(texts)
    deduplicated_df = drop_near_duplicates(
        docs_of(texts), width, float(threshold), block_tokens=700
    )
    assert set(collect_by_id(deduplicated_df, "text")) == get_cluster_representatives(
        texts, width, Fraction(threshold)
    )


def test_keeps_one_row_per_cluster(docs_of):
    text = "the same six words once more"
    rows = [
        (7, text),
        (-(2**63), text),
        (2**63 - 1, text.upper()),
        (3, "a"),
        (3, "a"),
        (3, "b"),
    ]
    docs_df = docs_of([*rows, (None, text), (4, None), (5, None)])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(-(2**63), text), (3, "b"), (None, text), (4, None), (5, None)]
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        expected
    )


def test_empty_table(docs_of):
    assert jaccard_join(docs_of([])).isEmpty()
