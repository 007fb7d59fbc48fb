from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.fm_index import FmIndex, WaveletTree
from starmart.llm.substrings import remove_duplicate_substrings
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, make_near_duplicate, words

CORPUS_STRATEGY = st.lists(
    st.lists(st.integers(0, 3), max_size=25), min_size=1, max_size=6
)


def flatten_with_offsets(texts: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.array(sum(texts, []), np.int32), np.cumsum([0, *map(len, texts)])


def brute_force_duplicate_substrings(texts: list, window: int) -> dict:
    seen, results = set(), {}
    for doc_id, text in enumerate(texts):
        tokens = (text or "").encode().split()
        ngrams = [
            tuple(tokens[i : i + window]) for i in range(len(tokens) - window + 1)
        ]
        removed = {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for n in range(window)
        }
        results[doc_id] = (
            len(tokens),
            len(removed),
            [w for i, w in enumerate(tokens) if i not in removed],
        )
        seen.update(ngrams)
    return results


@pytest.fixture(scope="module")
def corpus() -> list:
    rng = Random(3)
    passages = [words(rng, length) for length in (4, 12, 13, 14, 60)]
    token_lists = [
        words(rng, rng.randint(0, 9)) + rng.choice(passages) + words(rng, 5)
        for _ in range(50)
    ]
    token_lists += [
        make_near_duplicate(rng, passages[-1], edits) for edits in (0, 0, 1, 2, 3, 5)
    ]
    token_lists += [
        words(rng, 20) * 2,
        rng.choices("ab", k=300),
        rng.choices("ab", k=300),
    ]
    texts = [rng.choice([" ", "\n", " \t"]).join(tokens) for tokens in token_lists]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        "la " * 20_000,
        "la " * 15,
        " ".join(passages[-1]).upper(),
    ]
    rng.shuffle(texts)
    return texts


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(0, 10), max_size=200), st.integers(0, 10))
def test_wavelet_tree_sorted_position_matches_brute_force(symbols, target):
    positions = np.arange(len(symbols) + 1)
    tree = WaveletTree(np.array(symbols, np.int32), 11)
    smaller_count = sum(symbol < target for symbol in symbols)
    actual = tree.sorted_position(np.full_like(positions, target), positions)
    assert actual.tolist() == [
        smaller_count + symbols[:end].count(target) for end in positions
    ]


@settings(max_examples=150, deadline=None)
@given(CORPUS_STRATEGY, CORPUS_STRATEGY, st.integers(1, 6))
def test_matching_statistics_equal_brute_force(indexed_texts, query_texts, depth):
    doc_ids = np.arange(len(indexed_texts))[::-1] * 10
    index = FmIndex(
        *flatten_with_offsets(indexed_texts), doc_ids, alphabet=4, depth=depth
    )
    lengths, rows = index.matching_statistics(*flatten_with_offsets(query_texts))

    def find_doc_ids(pattern: list[int]) -> list[int]:
        return [
            doc_id
            for doc_id, text in zip(doc_ids, indexed_texts)
            if bytes(pattern) in bytes(text)
        ]

    patterns = [text[i : i + depth] for text in query_texts for i in range(len(text))]
    expected_lengths = [
        max(n for n in range(len(p) + 1) if find_doc_ids(p[:n])) for p in patterns
    ]
    assert lengths.tolist() == expected_lengths
    expected_ids = [
        min(find_doc_ids(p))
        for p, length in zip(patterns, expected_lengths)
        if length == depth
    ]
    assert index.earliest_owner(rows[lengths == depth]).tolist() == expected_ids


@pytest.mark.parametrize(
    ("window", "hot_documents"), [(13, 20_000), (13, 3), (4, 1), (1, 50)]
)
def test_substring_deduplication_matches_brute_force(
    docs_of, corpus, window, hot_documents
):
    result = remove_duplicate_substrings(docs_of(corpus), window, hot_documents)
    rows = collect_by_id(result, "n_words", "n_removed", "text")
    actual = {
        doc_id: (*counts, text.encode().split())
        for doc_id, (*counts, text) in rows.items()
    }
    assert actual == brute_force_duplicate_substrings(corpus, window)


def test_preserves_whitespace_and_reports_spans_with_edge_case_ids(docs_of):
    rows = [
        (-5, "a b c"),
        (2**62, "x\na b\tc  y a b"),
        (9, "a b c"),
        (9, "a b c"),
        (None, "a b c"),
    ]
    result = remove_duplicate_substrings(docs_of(rows), 3)
    assert collect_by_id(result, "text", "removed", "_spans") == {
        -5: ("a b c", [], "extra"),
        9: ("", [(0, 3)], "extra"),
        2**62: ("x\n  y a b", [(1, 4)], "extra"),
    }


def test_handles_empty_input(docs_of):
    assert remove_duplicate_substrings(docs_of([])).isEmpty()
