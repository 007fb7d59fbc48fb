"""Exact top-k search by inner product with MaxScore (Turtle and Flood, 1995).

Vectors are sparse: distinct integer ``terms`` with signed integer ``weights``. Rows are hash
partitioned into shards and queries into blocks, both of bounded size. Each task builds an inverted
index for one shard and runs one query block against it, then the per-shard results are merged for
each query. Nothing is broadcast.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import mark_run_starts, find_in_sorted, find_run_bounds
from starmart.operators.ordering import top_per_key
from starmart.scratch import materialize_with_metrics

SHARD_ROWS = 16_384
QUERIES_PER_BLOCK = 256
# The initial threshold comes from seed rows: this fraction of the query terms is scored first and
# used to select SEEDS_PER_RESULT seeds per requested result.
LEADING_FRACTION = 0.4
SEEDS_PER_RESULT = 4


def quantise_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Convert dense ``embedding`` arrays to one term per dimension, with weight floor(scale * x).

    Null vectors and vectors with a null or non-finite component are dropped.
    """
    values = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    return embeddings.filter(is_finite).select(
        "vec_id",
        F.transform(values, lambda _, position: position).alias("terms"),
        F.transform(values, lambda x: F.floor(scale * x)).alias("weights"),
    )


def top_k(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    exclude_self: bool = True,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id``, ``terms`` and ``weights``. Ties are broken by ascending id. Rows
    that share no term with the query, including empty vectors, score 0. Scores must fit in 64 bits.

    Rows with a null anywhere in those columns, or with mismatched array lengths, are dropped. Rows
    are deduplicated by id, keeping the greatest vector. If either input is empty, the result is
    empty. ``shard_rows`` and ``block_queries`` affect only partitioning, not the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    rows, num_shards = _assign_buckets(rows, "shard", shard_rows)
    queries, num_blocks = _assign_buckets(queries, "block", block_queries)
    rows = rows.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    queries = queries.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, exclude_self)

    shard_results = (
        queries.groupBy("shard", "block")
        .cogroup(rows.groupBy("shard", "block"))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    top_results = top_per_key(
        shard_results, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_results.select("query_id", "rank", "vec_id", "score")


def _assign_buckets(
    vectors: DataFrame, bucket_column: str, bucket_size: int
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated vectors with a hash bucket column, and the bucket count."""
    vector = F.struct("terms", "weights").cast(
        "struct<terms: array<long>, weights: array<long>>"
    )
    valid_vectors, metrics = materialize_with_metrics(
        vectors.filter("vec_id IS NOT NULL AND array_size(terms) = array_size(weights)")
        .filter(
            "NOT exists(terms, x -> x IS NULL) AND NOT exists(weights, x -> x IS NULL)"
        )
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(vector).alias("vector"))
        .select("vec_id", "vector.*"),
        rows=F.count("*"),
    )
    num_buckets = max(ceil(metrics["rows"] / bucket_size), 1)
    return (
        valid_vectors.withColumn(
            bucket_column, F.pmod(F.hash("vec_id"), F.lit(num_buckets))
        ),
        num_buckets,
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(block) and len(shard):
        index = InvertedIndex(shard)
        for query in block.to_pylist():
            terms, weights = (
                np.array(query[column], np.int64) for column in ("terms", "weights")
            )
            ids, scores = index.search(
                terms, weights, k, query["vec_id"] if exclude_self else None
            )
            results.append(np.stack([np.full_like(ids, query["vec_id"]), ids, scores]))
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


class InvertedIndex:
    """Posting lists for one shard, each in row order, with their minimum and maximum weights."""

    def __init__(self, shard: pa.Table):
        self._ids = shard["vec_id"].to_numpy()
        term_lists = shard["terms"].combine_chunks()
        terms = term_lists.flatten().to_numpy()
        order = np.argsort(terms, kind="stable")
        self._rows = np.repeat(
            np.arange(len(shard)), term_lists.value_lengths().to_numpy()
        )[order]
        self._weights = shard["weights"].combine_chunks().flatten().to_numpy()[order]
        self._bounds = find_run_bounds(mark_run_starts(terms[order]))
        self._terms = terms[order[self._bounds[:-1]]]
        self._least = np.minimum.reduceat(self._weights, self._bounds[:-1]).astype(
            float
        )
        self._greatest = np.maximum.reduceat(self._weights, self._bounds[:-1]).astype(
            float
        )
        self.postings_read = 0

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int, excluded_id: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` rows."""
        is_indexed, list_ids = find_in_sorted(self._terms, terms)
        weights = weights[is_indexed]
        # Upper bound on each term's contribution, floored at 0 because rows without the term get 0.
        max_scores = np.maximum(
            weights * self._least[list_ids], weights * self._greatest[list_ids]
        ).clip(0)
        order = np.argsort(-max_scores)
        query = list(zip(list_ids[order].tolist(), weights[order].tolist()))
        suffix_bounds = np.cumsum(max_scores[order][::-1])[::-1]

        rows = np.flatnonzero(self._ids != excluded_id)
        partial_scores = np.zeros(len(self._ids), np.int64)
        num_leading = ceil(LEADING_FRACTION * len(query))
        self._traverse(query[:num_leading], partial_scores)
        threshold = self._first_threshold(rows, partial_scores, query[num_leading:], k)

        # A row cannot reach the threshold on non-essential terms alone.
        num_essential = max(num_leading, np.count_nonzero(suffix_bounds >= threshold))
        self._traverse(query[num_leading:num_essential], partial_scores)
        scores = partial_scores[rows]
        for (list_id, weight), max_remaining in zip(
            query[num_essential:], suffix_bounds[num_essential:]
        ):
            competitive = np.flatnonzero(scores >= threshold - max_remaining)
            rows = rows[competitive]
            scores = scores[competitive]
            scores += weight * self._probe(list_id, rows)
        top_indices = np.lexsort((self._ids[rows], -scores))[:k]
        return self._ids[rows[top_indices]], scores[top_indices]

    def _postings(self, list_id: int) -> tuple[np.ndarray, np.ndarray]:
        list_slice = slice(self._bounds[list_id], self._bounds[list_id + 1])
        return self._rows[list_slice], self._weights[list_slice]

    def _traverse(self, query: list[tuple[int, int]], scores: np.ndarray) -> None:
        for list_id, weight in query:
            rows, weights = self._postings(list_id)
            scores[slice(None) if len(rows) == len(scores) else rows] += (
                weight * weights
            )
            self.postings_read += len(rows)

    def _probe(self, list_id: int, candidate_rows: np.ndarray) -> np.ndarray:
        """Look up the candidate rows' weights in a posting list, using 0 for missing rows."""
        rows, weights = self._postings(list_id)
        self.postings_read += len(candidate_rows)
        if len(rows) == len(self._ids):
            return weights[candidate_rows]
        found, positions = find_in_sorted(rows, candidate_rows)
        candidate_weights = np.zeros(len(candidate_rows), np.int64)
        candidate_weights[found] = weights[positions]
        return candidate_weights

    def _first_threshold(
        self,
        rows: np.ndarray,
        partial_scores: np.ndarray,
        remaining_terms: list[tuple[int, int]],
        k: int,
    ) -> float:
        """Compute a lower bound on the k-th best score by fully scoring the top partial matches."""
        num_seeds = SEEDS_PER_RESULT * k
        if len(rows) <= num_seeds:
            return -np.inf
        seeds = rows[np.argpartition(partial_scores[rows], -num_seeds)[-num_seeds:]]
        remaining_scores = sum(
            weight * self._probe(list_id, seeds) for list_id, weight in remaining_terms
        )
        return float(np.sort(partial_scores[seeds] + remaining_scores)[-k])
