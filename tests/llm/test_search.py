from random import Random

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm.search import InvertedIndex, quantise_embeddings, top_k
from tests.llm.samples import with_conflicting_columns
from tests.support import to_multiset

VECTORS_SCHEMA = "vec_id long, terms array<long>, weights array<long>"


def brute_force_top_k(queries: list, rows: list, k: int) -> list:
    results = []
    for query_id, terms, weights in queries:
        query_weights = dict(zip(terms, weights))
        ranked = sorted(
            (
                -sum(
                    query_weights.get(term, 0) * weight for term, weight in zip(*vector)
                ),
                vec_id,
            )
            for vec_id, *vector in rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


def generate_sparse_vectors(
    count: int, vocab_size: int, term_counts: range, weights: range
) -> list:
    rng = Random(6)
    term_lists = [
        rng.sample(range(vocab_size), rng.choice(term_counts)) for _ in range(count)
    ]
    return [
        (n - 9, terms, rng.choices(weights, k=len(terms)))
        for n, terms in enumerate(term_lists)
    ]


@pytest.mark.parametrize(
    "rows",
    [
        generate_sparse_vectors(400, 16, range(16, 17), range(-99, 99)),
        generate_sparse_vectors(400, 60, range(0, 9), range(1, 30)),
        generate_sparse_vectors(400, 6, range(0, 7), range(-1, 2)),
    ],
    ids=["dense", "sparse", "tied"],
)
@pytest.mark.parametrize("spread", [{}, {"shard_rows": 90, "block_queries": 7}])
def test_top_k_matches_brute_force(spark, rows, spread):
    queries = rows[::20]
    dfs = [
        with_conflicting_columns(spark.createDataFrame(r, VECTORS_SCHEMA))
        for r in (queries, rows)
    ]
    assert to_multiset(top_k(*dfs, 5, **spread)) == to_multiset(
        brute_force_top_k(queries, rows, 5)
    )


def test_search_avoids_full_scan_of_non_essential_posting_lists():
    common = [
        {"vec_id": n, "terms": [1, 2, 3], "weights": [1, 2, 1]} for n in range(5_000)
    ]
    rare = [
        {"vec_id": -n, "terms": [1, 8, 9], "weights": [1, 50, n]} for n in range(1, 30)
    ]
    index = InvertedIndex(pa.Table.from_pylist(common + rare))
    ids, scores = index.search(np.array([1, 2, 3, 8, 9]), np.ones(5, np.int64), 2, None)
    assert (ids.tolist(), scores.tolist()) == ([-29, -28], [80, 79])
    assert index.postings_read < 300


def test_handles_edge_case_embeddings(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, -0.001]), (1, [0.5, 1.0]), (1, [0.5, 1.0]), (2, []), (3, [-1.0])]
    rows += [
        (4, None),
        (5, [1.0, None]),
        (6, [nan, 1.0]),
        (7, [-inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors = quantise_embeddings(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )
    result = top_k(vectors.filter("vec_id IN (0, 4, 5, 6)"), vectors, 5)
    assert to_multiset(result) == to_multiset(
        [(0, 1, 1, 256 * 128 - 256), (0, 2, 2, 0), (0, 3, 3, -256 * 256)]
    )


def test_handles_empty_tables_and_vectors(spark):
    df = spark.createDataFrame([(1, [], []), (2, [], [])], VECTORS_SCHEMA)
    assert to_multiset(top_k(df, df, 3)) == to_multiset([(1, 1, 2, 0), (2, 1, 1, 0)])
    assert top_k(df, df.limit(0), 3).isEmpty() and top_k(df.limit(0), df, 3).isEmpty()
