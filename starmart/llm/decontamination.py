"""Detect and remove benchmark contamination in training documents.

Benchmark items are sent to every task as a suffix automaton, so documents are scanned without a
shuffle. A benchmark larger than ``part_bytes`` is split into partitions, each of which needs its
own automaton and its own scan of the documents.
"""

from collections.abc import Sequence
from functools import partial
from itertools import repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.frames import (
    SPANS_TYPE,
    sanitize_text,
    unique_column_name,
    with_computed_columns,
)
from starmart.llm.suffix_automaton import SuffixAutomaton
from starmart.llm.words import NON_ALPHANUMERIC, TokenizedTexts
from starmart.operators.frames import union_all
from starmart.operators.ordering import running_totals
from starmart.scratch import materialize

# An automaton built from this much item text uses about 150 MB of memory per task.
MAX_PARTITION_BYTES = 2_000_000

_MATCHES_TYPE = "array<struct<start: long, end: long, item_ids: array<string>>>"
Match = tuple[int, int, list[str]]


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = 10,
    item_coverage: float = 1.0,
    part_bytes: int = MAX_PARTITION_BYTES,
) -> DataFrame:
    """Add ``clean_text``, ``n_words``, ``n_hit``, ``hit_spans`` (word ranges) and ``item_ids``.

    ``items`` has ``item_id`` and ``text``. Words are runs of digits, letters and non-ASCII
    characters, with A-Z lowercased. A word is contaminated if it is part of a match with a single
    item that spans at least ``window_words`` words or the fraction ``item_coverage`` of that item.
    ``clean_text`` omits those words, and ``item_ids`` lists the distinct ids of the matched items
    as sorted strings.

    Rows are processed independently, so duplicate rows and null ids are allowed. Null text in a
    document or item has no words. An item with a null id still matches but is not listed. Nothing
    matches if ``items`` is empty, and the result is empty if ``docs`` is empty.
    """
    if window_words < 1 or not 0 < item_coverage <= 1:
        raise ValueError(
            "a window needs a word, and the coverage must be above 0 and at most 1"
        )

    def build_matcher(partition: DataFrame) -> _Matcher:
        return _Matcher(partition.toArrow(), window_words, item_coverage)

    *earlier_partitions, last_partition = _partition_items(items, part_bytes)
    matches_col = unique_column_name(docs, "_matches")
    match_dfs = [
        _materialize_matches(docs, build_matcher(partition))
        for partition in earlier_partitions
    ]
    return with_computed_columns(
        _with_matches(docs, match_dfs, matches_col),
        partial(_build_contamination_rows, build_matcher(last_partition)),
        f"clean_text string, n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids array<string>",
        sanitize_text(),
        F.col(matches_col),
    ).drop(matches_col)


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    max_hit_share: float = 0.5,
    window_words: int = 10,
    item_coverage: float = 1.0,
) -> DataFrame:
    """Remove the words flagged by ``find_contamination`` and drop heavily contaminated documents.

    A document is dropped if its fraction of contaminated words exceeds ``max_hit_share``. The
    columns are preserved, and rows with no match, including those with null text, are unchanged.
    """
    nested_docs = docs.select("text", F.struct("*").alias("row"))
    annotated_docs = find_contamination(nested_docs, items, window_words, item_coverage)
    text = F.when(F.col("n_hit") > 0, F.col("clean_text")).otherwise(F.col("row.text"))
    return (
        annotated_docs.filter(F.col("n_hit") <= max_hit_share * F.col("n_words"))
        .select(F.col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


class _Matcher:
    """A suffix automaton over a set of benchmark items, with their vocabulary and ids."""

    def __init__(self, items: pa.Table, window_words: int, item_coverage: float):
        words = TokenizedTexts(items["text"], NON_ALPHANUMERIC)
        symbols, vocabulary = words.encoded(lower=True)
        sequences = [
            sequence.tolist() for sequence in np.split(symbols, words.first[1:-1])
        ]
        window_lengths = [
            min(window_words, ceil(item_coverage * count)) for count in words.counts
        ]
        self._automaton = SuffixAutomaton(sequences, window_lengths)
        self._symbols = {word: symbol for symbol, word in enumerate(vocabulary)}
        self._shortest = min(filter(None, window_lengths), default=window_words)
        self._item_ids = items["item_id"].to_pylist()

    def matches(self, words: TokenizedTexts) -> list[list[Match]]:
        """Return the matching windows per text, listing ids only on each item set's first match."""
        codes, vocabulary = words.encoded(lower=True)
        symbols = np.fromiter(map(self._symbols.get, vocabulary, repeat(-1)), np.int32)[
            codes
        ]
        matches_by_text = [[] for _ in words.counts]
        seen = set()
        for run_start, run_end in self._stretches(symbols, words.first):
            text_index = int(words.owners[run_start])
            offset = run_start - int(words.first[text_index])
            for start, end, items in self._automaton.find(
                symbols[run_start:run_end].tolist()
            ):
                ids = (
                    []
                    if (text_index, items) in seen
                    else [self._item_ids[item] for item in items]
                )
                seen.add((text_index, items))
                matches_by_text[text_index].append((offset + start, offset + end, ids))
        return matches_by_text

    def _stretches(
        self, symbols: np.ndarray, text_offsets: np.ndarray
    ) -> list[list[int]]:
        """Return in-vocabulary runs long enough to match. Any other word resets the automaton."""
        oov_indices = np.flatnonzero(symbols < 0)
        starts = np.sort(np.concatenate([text_offsets[:-1], oov_indices + 1]))
        ends = np.sort(np.concatenate([text_offsets[1:], oov_indices]))
        return np.column_stack([starts, ends])[ends - starts >= self._shortest].tolist()


def _partition_items(items: DataFrame, part_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and split them into one or more partitions.

    No partition exceeds ``part_bytes`` by more than one item.
    """
    items = items.select(F.col("item_id").cast("string"), sanitize_text()).distinct()
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= part_bytes:
        return [items]
    items_with_totals = running_totals(
        items, ["item_id", "text"], {"reach": item_bytes}
    )
    return [
        items_with_totals.filter(f"(reach - 1) div {part_bytes} = {partition_id}").drop(
            "reach"
        )
        for partition_id in range(ceil(total_bytes / part_bytes))
    ]


def _materialize_matches(docs: DataFrame, matcher: _Matcher) -> DataFrame:
    """Materialize the ``matches`` of each distinct contaminated text, keyed by its ``digest``."""

    def find_matches(texts: pa.Array) -> list[tuple]:
        return [
            (matches,)
            for matches in matcher.matches(TokenizedTexts(texts, NON_ALPHANUMERIC))
        ]

    annotated_docs = with_computed_columns(
        docs.select("text"), find_matches, f"matches {_MATCHES_TYPE}", sanitize_text()
    )
    matched_docs = annotated_docs.filter(F.size("matches") > 0)
    return materialize(
        matched_docs.select(F.sha2("text", 256).alias("digest"), "matches").distinct()
    )


def _with_matches(
    docs: DataFrame, match_dfs: Sequence[DataFrame], output_col: str
) -> DataFrame:
    if not match_dfs:
        return docs.withColumn(output_col, F.lit(None).cast(_MATCHES_TYPE))
    join_key = unique_column_name(docs, "_digest")
    matches = materialize(
        union_all(match_dfs)
        .groupBy(F.col("digest").alias(join_key))
        .agg(F.flatten(F.collect_list("matches")).alias(output_col))
    )
    return docs.join(matches, F.sha2("text", 256) == F.col(join_key), "left").drop(
        join_key
    )


def _build_contamination_rows(
    matcher: _Matcher, texts: pa.Array, earlier: pa.Array
) -> list[tuple]:
    words = TokenizedTexts(texts, NON_ALPHANUMERIC)
    spans, item_ids = [], []
    for offset, new_matches, earlier_matches in zip(
        words.first, matcher.matches(words), earlier.to_pylist()
    ):
        matches = new_matches + [
            tuple(match.values()) for match in earlier_matches or ()
        ]
        spans += [(offset + start, offset + end) for start, end, _ in matches]
        item_ids.append(
            sorted({item for *_, items in matches for item in items} - {None})
        )
    cleaned_rows = words.without(*np.array(spans, np.int64).reshape(-1, 2).T)
    return [(*row, ids) for row, ids in zip(cleaned_rows, item_ids)]
