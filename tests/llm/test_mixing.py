from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from starmart.llm.mixing import (
    MixtureLevel,
    MixtureRecipe,
    mix,
    plan_budgets,
    word_count,
)
from tests.llm.samples import with_conflicting_columns
from tests.support import to_multiset, frame

DOCS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "size": "int",
}


@pytest.fixture
def budgets_of(spark):
    def compute_budgets(tokens_by_leaf: dict, recipe: MixtureRecipe) -> dict:
        rows = [
            (n, "", *path, num_tokens)
            for n, (path, num_tokens) in enumerate(tokens_by_leaf.items())
        ]
        budget_rows = plan_budgets(
            frame(spark, DOCS_SCHEMA, rows), recipe, F.col("size")
        ).collect()
        return {tuple(row.path): row.budget for row in budget_rows}

    return compute_budgets


@pytest.fixture(scope="module")
def corpus(spark):
    rng = Random(7)
    sources = ["hot"] * 6 + ["b", "c", None]
    rows = [
        (
            n,
            f"text {n}",
            rng.choice(["en", "en", "de"]),
            rng.choice(sources),
            1 + n % 40,
        )
        for n in range(1_500)
    ]
    return with_conflicting_columns(frame(spark, DOCS_SCHEMA, rows))


def test_redistributes_shortfall_to_siblings_first(budgets_of):
    tokens_by_leaf = {
        ("en", "a"): 10,
        ("en", "b"): 900,
        ("en", "c"): 900,
        ("de", "a"): 900,
    }
    recipe = MixtureRecipe(
        [MixtureLevel("lang"), MixtureLevel("source", {"c": 2})], total_tokens=200
    )
    assert budgets_of(tokens_by_leaf, recipe) == dict(
        zip(tokens_by_leaf, [10, 30, 60, 100])
    )


def test_propagates_shortfall_to_parent_when_siblings_are_at_capacity(budgets_of):
    tokens_by_leaf = {
        ("en", "a"): 10,
        ("en", "b"): 5,
        ("de", "a"): 900,
        ("fr", "a"): 900,
        ("fr", "b"): 20,
    }
    levels = [MixtureLevel("lang", {"en": 6, "de": 1, "fr": 2}), MixtureLevel("source")]
    recipe = MixtureRecipe(levels, total_tokens=330, max_epochs=2)
    assert budgets_of(tokens_by_leaf, recipe) == dict(
        zip(tokens_by_leaf, [20, 10, 100, 160, 40])
    )


def test_excludes_zero_weight_paths_and_caps_budgets_at_max_epochs(budgets_of):
    tokens_by_leaf = {
        ("en", "a"): 10,
        ("en", "b"): 10,
        ("de", "b"): 10,
        ("xx", "a"): 10,
        (None, None): 4,
    }
    levels = [MixtureLevel("lang", {"xx": 0}), MixtureLevel("source", {("en", "b"): 0})]
    budgets = budgets_of(
        tokens_by_leaf, MixtureRecipe(levels, total_tokens=10**15, max_epochs=1.5)
    )
    assert budgets == {("en", "a"): 15, ("de", "b"): 15, (None, None): 6}


def test_fills_leaf_budgets_with_full_epochs_then_minimal_partial_epoch(corpus):
    recipe = MixtureRecipe(
        [MixtureLevel("lang", {"en": 0.7, "de": 0.3}), MixtureLevel("source")],
        31_111,
        2.5,
        seed=3,
    )
    budgets_df = plan_budgets(corpus, recipe, F.col("size"))
    budgets = {tuple(row.path): row for row in budgets_df.collect()}
    assert sum(row.budget for row in budgets.values()) == recipe.total_tokens

    doc_hash = F.xxhash64("doc_id", "text")
    ranks = [
        F.xxhash64(doc_hash, F.lit(3), F.lit(epoch).cast("long")) for epoch in range(3)
    ]
    candidates_by_leaf = defaultdict(list)
    for row in corpus.withColumn("ranks", F.array(*ranks)).collect():
        for epoch, rank in enumerate(row.ranks):
            candidates_by_leaf[row.lang, row.source].append(
                (epoch, rank % 2**64, row.doc_id, row.size)
            )
    expected, sampled_tokens = [], Counter()
    for leaf, candidates in candidates_by_leaf.items():
        for epoch, _, doc_id, size in sorted(candidates):
            if sampled_tokens[leaf] < budgets[leaf].budget:
                sampled_tokens[leaf] += size
                expected.append((doc_id, epoch, size))
    assert {epoch for _, epoch, _ in expected} == {0, 1, 2}
    mixed_df = mix(corpus.repartition(5), recipe, F.col("size"))
    assert to_multiset(mixed_df.select("doc_id", "epoch", "n_tokens")) == to_multiset(
        expected
    )
    assert sorted(mixed_df.columns) == sorted(corpus.columns)


def test_handles_edge_case_rows_and_rejects_negative_weights(spark):
    rows = [(1, None), (2, ""), (None, "a b"), (3, "c " * 30_000), (4, "d"), (4, "d")]
    docs_df = frame(spark, DOCS_SCHEMA, rows)
    recipe = MixtureRecipe([MixtureLevel("lang"), MixtureLevel("source")])
    mixed_df = mix(docs_df, recipe, word_count()).select("doc_id", "epoch", "n_tokens")
    assert to_multiset(mixed_df) == to_multiset(
        [(None, 0, 2), (3, 0, 30_000), (4, 0, 1), (4, 0, 1)]
    )
    assert mix(docs_df.limit(0), recipe, word_count()).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        MixtureLevel("lang", {"en": -1})
