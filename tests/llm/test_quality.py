"""Low-quality documents in these tests are synthetic, deliberately corrupted text."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm.arrays import sigmoid
from starmart.llm.quality import (
    fit_quality_model,
    filter_by_quality_score,
    score_quality,
    text_statistics,
)
from starmart.llm.rule_ensemble import fit_rule_ensemble, holds, fit_lasso_logistic
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from tests.support import frame, get_physical_plan

LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int"}
CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " #@ "),
    lambda text: text[:6] * 60,
    lambda text: " ".join(f"{word} {word}" for word in text.split()),
]


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Return 400 generated texts, with every fourth one corrupted."""
    rng = Random(11)
    clean_texts = [generate_text(rng, rng.randint(2, 40)) for _ in range(400)]
    return [
        text if n % 4 else rng.choice(CORRUPTIONS)(text)
        for n, text in enumerate(clean_texts)
    ]


@pytest.fixture(scope="module")
def model(spark, texts):
    labels = [(n, int(n % 4 > 0)) for n in range(300)] * 2 + [
        (None, 1),
        (301, None),
        (999, 0),
    ]
    return fit_quality_model(
        documents(spark, texts), frame(spark, LABELS_SCHEMA, labels)
    )


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    design = np.vstack([np.ones(2_000), rng.random((20, 2_000)) < 0.4]).astype(
        np.float32
    )
    labels = rng.random(2_000) < sigmoid(3 * design[1] - 2 * design[2])
    weights = fit_lasso_logistic(design, labels, penalty=0.02)
    gradient = design @ (sigmoid(weights @ design) - labels) / 2_000
    assert np.flatnonzero(weights[1:]).tolist() == [0, 1]
    assert gradient[:3] == pytest.approx([0, -0.02, 0.02], abs=1e-4)
    assert np.abs(gradient[3:]).max() <= 0.02


def test_rule_ensemble_learns_conjunction_from_noisy_labels_and_compiles_to_spark(
    spark,
):
    rng = np.random.default_rng(1)
    features = dict(zip("abcd", rng.random((4, 4_000))))
    true_labels = (features["a"] > 0.4) & (features["b"] <= 0.7)
    labels = (true_labels ^ (rng.random(4_000) < 0.1)).astype(int)
    ensemble = fit_rule_ensemble(
        {n: v[:3_000] for n, v in features.items()}, labels[:3_000], 0.005
    )
    assert len(ensemble.weights) < 25 and "a > 0." in str(ensemble)

    logits = ensemble.intercept + sum(
        w * holds(rule, features) for rule, w in ensemble.weights.items()
    )
    assert np.mean((logits > 0)[3_000:] == true_labels[3_000:]) > 0.98
    df = spark.createDataFrame(
        np.column_stack([*features.values()])[:50].tolist(), list(features)
    )
    predictions = df.select(
        ensemble.probability({name: F.col(name) for name in features})
    ).collect()
    assert [row[0] for row in predictions] == pytest.approx(sigmoid(logits[:50]))


def test_rule_ensemble_breaks_ties_by_widest_margin():
    labels = np.arange(100) % 2
    noise = np.random.default_rng(2).random((3, 100))
    features = {
        name: labels * gap + jitter
        for name, gap, jitter in zip("abc", (1, 9, 1.1), noise)
    }
    assert fit_rule_ensemble(features, labels).statistics == ["b"]


def test_text_statistics_match_expected_values(spark):
    statistics = text_statistics(F.lit("É1 b, #\n\nÉ1 b, #"))
    assert spark.range(1).withColumns(statistics).drop(
        "id"
    ).first().asDict() == pytest.approx(
        {
            "words": 6,
            "chars_per_word": 16 / 6,
            "words_per_line": 3,
            "distinct_word_share": 0.5,
            "vocabulary_growth": np.log(4) / np.log(7),
            "doubled_word_share": 0,
            "distinct_line_share": 0.5,
            "capital_share": 2 / 16,
            "digit_share": 2 / 16,
            "punctuation_share": 2 / 16,
            "symbol_share": 2 / 16,
        }
    )


def test_quality_filter_keeps_only_clean_held_out_documents(docs_of, texts, model):
    docs = docs_of(list(enumerate(texts))[300:])
    filtered_df = filter_by_quality_score(docs, model)
    assert filtered_df.columns == docs.columns and "Python" not in get_physical_plan(
        filtered_df
    )
    assert collect_by_id(filtered_df, "score") == {
        n: "extra" for n in range(300, 400) if n % 4
    }


def test_scores_edge_case_texts(docs_of, model):
    scored_df = score_quality(docs_of([*EDGE_CASE_TEXTS, "la " * 50_000]), model)
    scores = collect_by_id(scored_df, "score")
    assert [scores.pop(blank_doc_id) for blank_doc_id in range(3)] == [0, 0, 0]
    assert all(0 < score < 1 for score in scores.values())
    assert scored_df.first().symbol_share == "extra"
    assert filter_by_quality_score(docs_of([]), model).isEmpty()


def test_scores_are_constant_with_fewer_than_two_classes(spark, docs_of):
    docs = docs_of(["a", "B", "c"])
    for labels, expected_score in [([], 0.5), ([(0, 1), (1, 1)], 0.75)]:
        fitted_model = fit_quality_model(docs, frame(spark, LABELS_SCHEMA, labels))
        scores = collect_by_id(score_quality(docs, fitted_model), "score")
        assert scores == pytest.approx(dict.fromkeys(range(3), expected_score))
