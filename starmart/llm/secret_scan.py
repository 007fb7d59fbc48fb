"""Detect and redact credentials in documents.

Three base patterns match the unambiguous secret types. A character-level network scores those
matches and all other candidates in context, and adds the candidates whose calibrated probability
meets its threshold. The model is a few kilobytes and ships with each task, so scanning needs no
shuffle.
"""

import re
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.character_network import (
    AFTER_CHARS,
    BEFORE_CHARS,
    Candidate,
    SecretModel,
    fit_network,
)
from starmart.llm.frames import sanitize_text, with_computed_columns
from starmart.llm.secret_examples import generate_examples
from starmart.llm.secret_patterns import MODEL_KIND, Span, find_candidate_spans

REDACTION_PLACEHOLDER = "[SECRET]"
SAMPLE_DOCUMENTS = 20_000
MAX_EXAMPLES = 3_000
MAX_EXAMPLE_CHARS = 200
NUM_SYNTHETIC_EXAMPLES = 5_000
MIN_RECALL = 0.99

_FINDING_TYPE = "struct<kind: string, start: long, end: long, probability: double>"
_EXAMPLE_TYPE = (
    "struct<before: string, value: string, after: string, is_secret: boolean>"
)
# Random keys often switch between digits, lowercase and uppercase; words and numbers don't.
_CHAR_CLASS_TRANSITION = re.compile(
    r"[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])"
)
_MAX_NON_SECRET_TRANSITIONS = 2


def label_findings(docs: DataFrame, sample_size: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Heuristically label findings in about ``sample_size`` documents of an unlabelled corpus.

    Base pattern matches are labelled as secrets. Other candidates are labelled as non-secrets if
    they look like words or numbers, and are dropped otherwise.
    """

    def extract_examples(texts: pa.Array) -> list[tuple]:
        return [(_label_candidates(text),) for text in texts.to_pylist()]

    hash_bucket = F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(docs.count(), 1)))
    sample = docs.filter(hash_bucket < sample_size).select("text")
    labelled = with_computed_columns(
        sample, extract_examples, f"examples array<{_EXAMPLE_TYPE}>", sanitize_text()
    )
    return labelled.select(F.inline("examples"))


def fit_secret_model(
    findings: DataFrame,
    min_recall: float = MIN_RECALL,
    max_examples: int = MAX_EXAMPLES,
    num_synthetic: int = NUM_SYNTHETIC_EXAMPLES,
) -> SecretModel:
    """Train the model on findings with ``before``, ``value``, ``after`` and ``is_secret`` columns.

    Samples by hash at most ``max_examples`` distinct findings with values of up to
    ``MAX_EXAMPLE_CHARS`` characters, then adds ``num_synthetic`` synthetic examples of public
    formats, so ``findings`` may be empty. Findings without a value or a label are ignored, and
    null context is treated as empty.
    """
    eligible = findings.filter(F.length("value").between(1, MAX_EXAMPLE_CHARS)).select(
        F.right(sanitize_text("before"), F.lit(BEFORE_CHARS)).alias("before"),
        "value",
        F.left(sanitize_text("after"), F.lit(AFTER_CHARS)).alias("after"),
        F.col("is_secret").cast("boolean"),
    )
    sample = (
        eligible.dropna()
        .distinct()
        .orderBy(F.xxhash64(*eligible.columns))
        .take(max_examples)
    )
    examples = [(Candidate(*row[:3]), row.is_secret) for row in sample]
    examples += generate_examples(num_synthetic)
    return fit_network(
        [candidate for candidate, _ in examples],
        [label for _, label in examples],
        min_recall,
    )


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Scan each document for secrets, adding ``findings`` and ``redacted`` text columns.

    A finding has a ``kind``, a ``start`` and exclusive ``end`` in code points, and the network's
    ``probability``. Findings are sorted by start and then kind, and may overlap. Base pattern
    matches are kept regardless of probability. Redaction replaces the secret's value and preserves
    its key name.

    Null or empty text yields no findings and an empty ``redacted`` string. Each row is scanned
    independently and in full, so long texts, duplicate rows and null ids need no special handling.
    Empty input returns an empty result.
    """
    ddl = f"findings array<{_FINDING_TYPE}>, redacted string"
    scanned = with_computed_columns(
        docs, partial(_scan_block, model), ddl, sanitize_text()
    )
    # Tasks return null for unchanged text, so fall back to the original.
    return scanned.withColumn("redacted", F.coalesce("redacted", "text", F.lit("")))


def redact_secrets(
    docs: DataFrame, model: SecretModel, length: str | None = None
) -> DataFrame:
    """Redact the secrets found by ``scan_secrets`` in ``text``, keeping all rows and columns.

    If ``length`` names a column, it is set to the new character count in the redacted rows.
    """
    scanned = scan_secrets(docs.select("text", F.struct("*").alias("row")), model)
    updated = F.col("row").withField("text", F.col("redacted"))
    if length:
        updated = updated.withField(
            length, F.length("redacted").cast(docs.schema[length].dataType)
        )
    row = F.when(F.size("findings") > 0, updated).otherwise(F.col("row"))
    return scanned.select(row.alias("row")).select("row.*")


def _label_candidates(text: str) -> list[tuple]:
    candidates = [
        (span.within(text), span.kind != MODEL_KIND)
        for span in find_candidate_spans(text)
    ]
    return [
        (*candidate, is_base_match)
        for candidate, is_base_match in candidates
        if is_base_match
        or len(_CHAR_CLASS_TRANSITION.findall(candidate.value))
        <= _MAX_NON_SECRET_TRANSITIONS
    ]


def _scan_block(model: SecretModel, block: pa.Array) -> list[tuple]:
    texts = block.to_pylist()
    spans_by_text = [find_candidate_spans(text) for text in texts]
    candidates = [
        span.within(text) for text, spans in zip(texts, spans_by_text) for span in spans
    ]
    probabilities = iter(model.probabilities(candidates).tolist())
    rows = []
    for text, spans in zip(texts, spans_by_text):
        detected = {
            span: probability
            for span, probability in zip(spans, probabilities)
            if span.kind != MODEL_KIND or probability >= model.threshold
        }
        findings = [
            (span.kind, span.start, span.end, detected[span]) for span in detected
        ]
        rows.append(
            (findings, _redact_spans(text, list(detected)) if detected else None)
        )
    return rows


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start >= position:
            parts += text[position:start], REDACTION_PLACEHOLDER
        position = max(position, end)
    return "".join(parts) + text[position:]
