import re
from math import ceil
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.decontamination import decontaminate, find_contamination
from starmart.llm.queries import read_table
from starmart.llm.suffix_automaton import SuffixAutomaton
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, words
from tests.support import to_multiset, frame, get_physical_plan

ITEMS_SCHEMA = {"item_id": "bigint", "text": "string"}
TOKEN_LIST_STRATEGY = st.lists(st.integers(0, 2), max_size=14)


def split(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_decontaminate(
    text: str | None, items: list, window: int, coverage: float
) -> tuple:
    tokens = split(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split(item)
        width = min(window, ceil(coverage * len(item)))
        ngrams = {
            tuple(item[pos : pos + width])
            for pos in range(len(item) - width + 1)
            if item
        }
        for pos in range(len(tokens) - width + 1):
            if tuple(tokens[pos : pos + width]) in ngrams:
                matched_positions.update(range(pos, pos + width))
                matched_ids.add(item_id)
    clean_tokens = [
        token for pos, token in enumerate(tokens) if pos not in matched_positions
    ]
    return (
        len(tokens),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
        clean_tokens,
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(TOKEN_LIST_STRATEGY, st.integers(1, 5)), max_size=5),
    TOKEN_LIST_STRATEGY,
)
def test_suffix_automaton_finds_all_matching_ngrams(items, text):
    automaton = SuffixAutomaton(
        [item for item, _ in items], [width for _, width in items]
    )
    matches = {
        (start, end, index)
        for start, end, item_indices in automaton.find(text)
        for index in item_indices
    }
    assert matches == {
        (pos, pos + width, index)
        for index, (item, width) in enumerate(items)
        for pos in range(len(text) - width + 1)
        if bytes(text[pos : pos + width]) in bytes(item)
    }


@pytest.mark.parametrize(
    ("coverage", "part_bytes"), [(1, 10**6), (1, 200), (0.5, 10**6)]
)
def test_find_contamination_matches_brute_force(spark, docs_of, coverage, part_bytes):
    rng = Random(4)
    item_tokens = [words(rng, length) for length in (2, 6, 9, 10, 11, 30)]
    items = [
        (n * 4, " ".join(item).title() + "?") for n, item in enumerate(item_tokens)
    ]
    items += [items[0], (100, items[-1][1]), (None, "É é"), (7, None), (9, " - ")]
    texts = [
        rng.choice([" ", ", ", "_"]).join(
            words(rng, 3) + rng.choice(item_tokens)[rng.randint(0, 1) :] + words(rng, 2)
        )
        for _ in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        " ".join(item_tokens[-1] * 700),
        item_tokens[0][0],
        item_tokens[0][1],
    ]
    benchmark_df = frame(spark, ITEMS_SCHEMA, items)
    result_df = find_contamination(
        docs_of(texts), benchmark_df, 10, coverage, part_bytes
    )
    actual = collect_by_id(result_df, "n_words", "n_hit", "item_ids", "clean_text")
    for doc_id, text in enumerate(texts):
        *stats, clean_text = actual[doc_id]
        assert (*stats, split(clean_text)) == brute_force_decontaminate(
            text, items, 10, coverage
        )


def test_removes_matched_spans_and_drops_heavily_contaminated_documents(spark, docs_of):
    benchmark_df = frame(spark, ITEMS_SCHEMA, [(1, "What is six times seven?")])
    partly_contaminated = "Some of us asked: what is SIX times seven, and nobody knew."
    rows = [
        (1, partly_contaminated),
        (1, partly_contaminated),
        (2, "What is six times seven? 42"),
        (None, "ok"),
        (4, None),
    ]
    docs_df = docs_of(rows)
    cleaned_df = decontaminate(docs_df, benchmark_df)
    cleaned_row = (1, "Some of us asked: , and nobody knew.")
    assert cleaned_df.columns == docs_df.columns
    assert to_multiset(cleaned_df.select("doc_id", "text")) == to_multiset(
        [cleaned_row, cleaned_row, *rows[3:]]
    )
    uncontaminated_df = decontaminate(docs_df, benchmark_df, max_hit_share=0)
    assert to_multiset(uncontaminated_df.select("doc_id", "text")) == to_multiset(
        rows[3:]
    )


def test_processes_documents_in_one_pass_without_shuffle(spark, sample_dir):
    docs_df, benchmark_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "benchmark")
    )
    plan = get_physical_plan(decontaminate(docs_df, benchmark_df))
    assert plan.count("EvalPython") == 1 and "Exchange" not in plan


def test_empty_tables(spark, docs_of):
    assert collect_by_id(
        find_contamination(docs_of(["a b"]), frame(spark, ITEMS_SCHEMA, [])), "n_hit"
    ) == {0: 0}
    assert decontaminate(docs_of([]), frame(spark, ITEMS_SCHEMA, [(1, "a")])).isEmpty()
