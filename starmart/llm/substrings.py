"""Deduplicate substrings across documents, using one FM-index per shard.

Querying every shard with every document would take quadratic time, so text is sharded by content.
A window's *anchor* is the minimum hash of its half-window word n-grams (winnowing; Schleimer
et al., 2003). Identical windows always share an anchor, and adjacent windows usually do.

1. Shuffle the anchors to find those that occur in more than one document.
2. Extract the passages around those anchors, and route each distinct one to its anchor's shard.
3. Index each shard and query the index with its passages. Wherever the matching statistics reach
   the window length, emit the interval and the earliest document that contains it.
4. Join the intervals back to the documents and remove them from all but the earliest one.

Hashes are only used for sharding. The index compares the actual words.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    mark_run_starts,
    hash_ngrams,
    find_in_sorted,
    find_run_bounds,
    sorted_unique,
)
from starmart.llm.fm_index import FmIndex
from starmart.llm.frames import (
    SPANS_TYPE,
    choose_bucket_count,
    deduplicate_by_doc_id,
    map_blocks,
    materialize_result,
    sanitize_text,
    unique_column_name,
    with_computed_columns,
)
from starmart.llm.postings import (
    HOT_KEY_THRESHOLD,
    HotKeys,
    find_hot_keys,
    reduce_shared_postings,
)
from starmart.llm.words import TrimmedText, TokenizedTexts
from starmart.scratch import materialize, materialize_with_metrics

SHARD_WORDS = 1_000_000
# Prose has about one anchor per 25 bytes. Overestimating the count only makes the buckets smaller.
BYTES_PER_ANCHOR = 12


def remove_duplicate_substrings(
    docs: DataFrame, window_words: int = 50, hot_documents: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Remove every word window that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the
    original input, and repeats within one document are ignored. Returns each document with its
    remaining ``text``, ``n_words``, ``n_removed`` and the ``removed`` word spans.

    Text shorter than a window is unchanged, and null text becomes empty. Rows are deduplicated by
    id, keeping the maximum text; rows with a null id are dropped. Empty input returns an empty
    result. ``hot_documents`` only controls skew handling and does not affect the result.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    docs = deduplicate_by_doc_id(docs)
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text())
    spans_col = unique_column_name(docs, "_spans")
    find_spans = partial(_find_duplicate_spans, texts, window_words, hot_documents)
    duplicate_spans = materialize_result(docs.sparkSession, find_spans).toDF(
        "doc_id", spans_col
    )
    return with_computed_columns(
        docs.join(duplicate_spans, "doc_id", "left"),
        _remove_spans,
        f"text string, n_words long, n_removed long, removed {SPANS_TYPE}",
        sanitize_text(),
        F.col(spans_col),
    ).drop(spans_col)


def _find_duplicate_spans(
    texts: DataFrame, window: int, hot_documents: int
) -> DataFrame:
    """Return each document's word spans whose windows all occur in an earlier document.

    Spans may overlap.
    """
    passages, metrics = materialize_with_metrics(
        _find_shared_passages(texts, window, hot_documents).withColumn(
            "variant", F.xxhash64("text")
        ),
        words=F.sum("n_words"),
    )
    num_shards = choose_bucket_count(
        texts.sparkSession, metrics["words"] or 0, SHARD_WORDS
    )

    def search(shard: pa.Table) -> pa.Table:
        return _search_shard(shard, window)

    matches = materialize(
        passages.groupBy("route", "variant", "text")
        .agg(F.min("doc_id").alias("owner"))
        .withColumn("shard", F.pmod("route", F.lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(
            search, "route long, variant long, start long, end long, source long"
        )
    )
    return (
        passages.join(matches, ["route", "variant"])
        .filter("source < doc_id")
        .selectExpr("doc_id", "position + start AS start", "position + end AS end")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )


def _windows(
    words: TokenizedTexts, hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and anchor of every window that lies within a single text."""
    num_windows = max(len(words) - window + 1, 0)
    ngram_hashes = hash_ngrams(hashes, (window + 1) // 2)
    anchors = ngram_hashes[:num_windows].copy()
    for offset in range(1, window // 2 + 1):
        np.minimum(anchors, ngram_hashes[offset : offset + num_windows], out=anchors)
    starts = np.flatnonzero(words.owners[:num_windows] == words.owners[window - 1 :])
    return starts, anchors[starts]


def _find_window_runs(
    words: TokenizedTexts, starts: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return the bounds of each run of consecutive windows in one text that share a value."""
    follows_gap = mark_run_starts(starts - np.arange(len(starts)))
    return find_run_bounds(
        follows_gap | mark_run_starts(words.owners[starts]) | mark_run_starts(values)
    )


def _extract_anchor_sets(texts: pa.Array, window: int) -> list[np.ndarray]:
    words = TokenizedTexts(texts)
    starts, anchors = _windows(words, words.hashes(), window)
    anchors_by_text = np.split(anchors, np.searchsorted(starts, words.first[1:-1]))
    return [sorted_unique(text_anchors) for text_anchors in anchors_by_text]


def _find_shared_passages(
    texts: DataFrame, window: int, hot_documents: int
) -> DataFrame:
    """Return the passages whose windows share an anchor with another document."""
    extract_anchors = partial(_extract_anchor_sets, window=window)
    hot_keys = find_hot_keys(texts, extract_anchors, hot_documents)
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shared_anchors = reduce_shared_postings(
        texts,
        extract_anchors,
        hot_keys,
        total_bytes // BYTES_PER_ANCHOR,
        lambda postings: [postings.doc_ids, postings.keys],
        "doc_id long, anchor long",
    )
    anchors_by_doc = materialize(
        shared_anchors.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("anchor").alias("anchors"))
    )
    return map_blocks(
        texts.join(anchors_by_doc, "doc_id", "left" if len(hot_keys.keys) else "inner"),
        partial(_split_passages, window, hot_keys),
        "doc_id long, position long, n_words long, route long, text string",
    )


def _split_passages(window: int, hot: HotKeys, block: pa.RecordBatch) -> list:
    """Emit one passage per run of windows with the same shared anchor, its shard key (``route``).

    Windows with a hot anchor would skew that shard, so each is routed by its own hash instead.
    """
    words = TokenizedTexts(block["text"])
    hashes = words.hashes()
    starts, shard_keys = _windows(words, hashes, window)
    is_run_start = mark_run_starts(shard_keys)
    is_shared, _ = find_in_sorted(
        sorted_unique(block["anchors"].flatten().to_numpy()), shard_keys[is_run_start]
    )
    is_hot, _ = find_in_sorted(hot.keys, shard_keys)
    if is_hot.any():
        shard_keys[is_hot] = hash_ngrams(hashes, window)[starts[is_hot]]
    is_candidate = is_hot | is_shared[np.cumsum(is_run_start) - 1]
    starts = starts[is_candidate]
    shard_keys = shard_keys[is_candidate]

    # Periodic text can repeat one anchor indefinitely, so split runs at the normal maximum length.
    runs = _find_window_runs(words, starts, shard_keys)
    offset_in_run = np.arange(len(starts)) - np.repeat(runs[:-1], np.diff(runs))
    bounds = find_run_bounds(offset_in_run % (window // 2 + 1) == 0)
    span_starts = starts[bounds[:-1]]
    span_ends = starts[bounds[1:] - 1] + window
    text_indices = words.owners[span_starts]
    return [
        block["doc_id"].take(text_indices),
        span_starts - words.first[text_indices],
        span_ends - span_starts,
        shard_keys[bounds[:-1]],
        words.passages(span_starts, span_ends),
    ]


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Split each passage into intervals whose windows first occur in the same document."""
    words = TokenizedTexts(shard["text"])
    symbols, vocabulary = words.encoded()
    index = FmIndex(
        symbols, words.first, shard["owner"].to_numpy(), len(vocabulary), window
    )
    match_lengths, rows = index.matching_statistics(symbols, words.first)
    starts = np.flatnonzero(match_lengths >= window)
    source_doc_ids = index.earliest_owner(rows[starts])
    bounds = _find_window_runs(words, starts, source_doc_ids)
    span_starts = starts[bounds[:-1]]
    span_ends = starts[bounds[1:] - 1] + window
    passage_indices = words.owners[span_starts]
    return pa.table(
        {
            "route": shard["route"].take(passage_indices),
            "variant": shard["variant"].take(passage_indices),
            "start": span_starts - words.first[passage_indices],
            "end": span_ends - words.first[passage_indices],
            "source": source_doc_ids[bounds[:-1]],
        }
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> list[TrimmedText]:
    words = TokenizedTexts(texts)
    word_offsets = np.repeat(
        words.first[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        word_offsets + field.to_numpy() for field in spans.flatten().flatten()
    )
    return words.without(starts, ends)
