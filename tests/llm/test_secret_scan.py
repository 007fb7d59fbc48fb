"""All credentials in these tests are fake."""

import string
from random import Random

import numpy as np
import pytest

from starmart.llm.character_network import (
    Candidate,
    ForwardPass,
    encode,
    fit_network,
    initialize_weights,
)
from starmart.llm.secret_examples import generate_examples
from starmart.llm.secret_patterns import MODEL_KIND, find_candidate_spans
from starmart.llm.secret_scan import (
    fit_secret_model,
    label_findings,
    redact_secrets,
    scan_secrets,
)
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from tests.support import to_multiset

HEX_SECRET = "0f1e2d3c4b5a69788796a5b4c3d2e1f0"
ACCESS_KEY = "AKIA" + "EXAMPLE234567890"
UNLISTED_KEY = "".join(Random(12).choices(string.ascii_letters + string.digits, k=36))


@pytest.fixture(scope="module")
def model(spark):
    return fit_secret_model(label_findings(documents(spark, [])))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("😀 PassWord = 'abcd1234'", [("assign", 2, 22)]),
        ('"apikey":"a/b+c_d.e=f-"', [("assign", 1, 22)]),
        ("secret=short token\t=abcdefghi toKen=abcdefghi", []),
        ("token=token=abcdefgh", [("assign", 0, 20)]),
        ("token=secret: abcdefgh", []),
        (f"x{ACCESS_KEY}y {ACCESS_KEY[:15]}", [("access", 1, 21)]),
        (f"{HEX_SECRET[1:]} G{HEX_SECRET}a", [("hex", 33, 66)]),
        (f"token={HEX_SECRET}", [("assign", 0, 38), ("hex", 6, 38)]),
    ],
)
def test_base_patterns_match_expected_spans(text, expected):
    base_spans = [
        span for span in find_candidate_spans(text) if span.kind != MODEL_KIND
    ]
    assert [(span.kind, span.start, span.end) for span in base_spans] == expected


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(float) for name, values in initialize_weights(rng).items()
    }
    candidates, labels = zip(*generate_examples(6))
    codes, candidate_indices = encode(candidates)
    labels = np.array(labels)[candidate_indices]

    def compute_loss(name: str, perturbation: np.ndarray) -> float:
        logits = ForwardPass(
            weights | {name: weights[name] + perturbation}, codes
        ).logits
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in ForwardPass(weights, codes).gradients(labels).items():
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        finite_diff = (
            compute_loss(name, perturbation) - compute_loss(name, -perturbation)
        ) / 2
        assert finite_diff == pytest.approx((gradient * perturbation).sum(), rel=1e-4)


def test_model_recall_precision_and_calibration_on_unseen_examples(model):
    candidates, labels = zip(*generate_examples(3_000, seed=1))
    probabilities = model.probabilities(candidates)
    labels = np.array(labels)
    flagged = probabilities >= model.threshold
    assert (
        model.recall >= 0.99
        and flagged[labels].mean() > 0.98
        and labels[flagged].mean() > 0.97
    )
    for low, high in [(0, 0.5), (0.5, 1)]:
        in_bin = (probabilities > low) & (probabilities <= high)
        assert probabilities[in_bin].mean() == pytest.approx(
            labels[in_bin].mean(), abs=0.02
        )


def test_threshold_is_lowered_to_meet_target_recall():
    rng = Random(13)
    candidates, labels = zip(*generate_examples(1_200))
    noisy_labels = [label ^ (rng.random() < 0.1) for label in labels]
    baseline, sensitive = (
        fit_network(candidates, noisy_labels, recall) for recall in (0.5, 0.98)
    )
    assert (
        sensitive.recall >= 0.98 > baseline.recall
        and sensitive.threshold < baseline.threshold == 0.5
    )
    with pytest.raises(ValueError, match="too few"):
        fit_network(candidates, [True] * len(candidates), 0.9)


def test_ambiguous_value_is_classified_by_context(model):
    password, version = (
        Candidate(prefix, "Maple7tree4", " ") for prefix in ("password is ", "version ")
    )
    probabilities = model.probabilities([password, version])
    assert probabilities[0] >= model.threshold > probabilities[1]


def test_label_findings_skips_ambiguous_candidates(docs_of):
    text = f"{ACCESS_KEY} from mail6.example.com with {UNLISTED_KEY}"
    findings = label_findings(docs_of([text, None])).select("value", "is_secret")
    assert to_multiset(findings) == to_multiset(
        [(ACCESS_KEY, True), ("mail6.example.com", False)]
    )


def test_model_detects_additional_secrets_in_long_text(docs_of, model):
    filler = generate_text(Random(14), 3_000)
    text = (
        f"{filler} Use {UNLISTED_KEY} on 2031-04-17 at 192.0.2.115 with {ACCESS_KEY}."
    )
    findings = collect_by_id(scan_secrets(docs_of([text]), model), "findings")[0]
    assert [
        (finding.kind, text[finding.start : finding.end]) for finding in findings
    ] == [
        ("model", UNLISTED_KEY),
        ("access", ACCESS_KEY),
    ]


def test_redaction_preserves_key_names_rows_and_columns(docs_of, model):
    secret_row = (None, f'é token = "{HEX_SECRET}" and {UNLISTED_KEY}.')
    docs = docs_of([secret_row, secret_row, *enumerate(EDGE_CASE_TEXTS)])
    redacted_df = redact_secrets(docs, model)
    expected_row = (None, 'é token = "[SECRET]" and [SECRET].')
    assert redacted_df.columns == docs.columns
    assert to_multiset(redacted_df.select("doc_id", "text")) == to_multiset(
        [expected_row, expected_row, *enumerate(EDGE_CASE_TEXTS)]
    )
    assert redact_secrets(docs_of([]), model).isEmpty()
