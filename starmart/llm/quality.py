"""A document quality classifier built from interpretable rules over text features.

Features and rules are column expressions, so scoring is one scan with no Python UDF or shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.frames import (
    sanitize_text,
    unique_column_name,
    with_columns_evaluated_once,
)
from starmart.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble

MAX_TRAINING_ROWS = 20_000
QUALITY_THRESHOLD = 0.3
NUM_FOLDS = 5

# Each of these features is the fraction of a text's characters that match the pattern.
CHARACTER_CLASSES = {
    "capital_share": r"\p{Lu}",
    "digit_share": r"[0-9]",
    "punctuation_share": r"[.,;:?]",
    "symbol_share": r"[^a-z\s.,;:?\p{L}\p{M}\p{N}]",
}
REPEATED_WORD_PATTERN = r"(?<!\S)(\S++) \1(?!\S)"


def text_statistics(text: Column) -> dict[str, Column]:
    """Build feature expressions over a full, non-null text. Ratios of 0/0 evaluate to 0."""
    words = F.regexp_extract_all(text, F.lit(r"\S+"), 0)
    lines = F.array_remove(F.split(text, "\n"), "")
    n_chars = F.length(text)
    n_words = F.size(words)
    n_lines = F.size(lines)
    n_distinct_words = F.size(F.array_distinct(words))
    ratios = {
        "words": (n_words, F.lit(1)),
        "chars_per_word": (n_chars, n_words),
        "words_per_line": (n_words, n_lines),
        "distinct_word_share": (n_distinct_words, n_words),
        # Unlike the plain type-token ratio, this barely drops as ordinary prose gets longer.
        "vocabulary_growth": (F.log1p(n_distinct_words), F.log1p(n_words)),
        "doubled_word_share": (
            F.regexp_count(text, F.lit(REPEATED_WORD_PATTERN)),
            n_words,
        ),
        "distinct_line_share": (F.size(F.array_distinct(lines)), n_lines),
    } | {
        name: (F.regexp_count(text, F.lit(pattern)), n_chars)
        for name, pattern in CHARACTER_CLASSES.items()
    }
    return {
        name: count / F.greatest(total, F.lit(1e-9))
        for name, (count, total) in ratios.items()
    }


def is_held_out() -> Column:
    """Return whether a row is in the 20% test split, based on a hash of ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> RuleEnsemble:
    """Fit a model to binary ``labels.quality`` on up to ``max_rows`` texts, joined on ``doc_id``.

    Labels are sampled by a hash of their id. Null labels and ids are ignored, duplicates count
    once, and conflicting labels are both kept. With no labels, the model always predicts 0.5.
    """
    sample_key = F.xxhash64("doc_id")
    valid_labels = labels.select("doc_id", "quality").filter(
        "doc_id IS NOT NULL AND quality IN (0, 1)"
    )
    sampled_labels = (
        valid_labels.distinct().orderBy(sample_key, "quality").limit(max_rows)
    )
    features = text_statistics(F.col("text"))
    labelled_docs = docs.select("doc_id", sanitize_text()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sample = (
        with_columns_evaluated_once(labelled_docs, features)
        .drop("text")
        .distinct()
        .orderBy(sample_key, "quality", *features)
        .limit(max_rows)
        .toArrow()
    )
    feature_values = {name: sample[name].to_numpy() for name in features}
    return fit_rule_ensemble(feature_values, sample["quality"].to_numpy())


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add a ``score`` column with the probability, from 0 to 1, that the text is high quality.

    The score depends only on the row's full text, so duplicates score the same. Null or blank text
    scores 0. Only features used by the model are computed. Empty input produces empty output.
    """
    features = text_statistics(sanitize_text())
    temp_columns = {name: unique_column_name(docs, name) for name in model.statistics}
    if temp_columns:
        docs = with_columns_evaluated_once(
            docs, {temp_columns[name]: features[name] for name in temp_columns}
        )
    score = model.probability(
        {name: F.col(column) for name, column in temp_columns.items()}
    )
    has_words = F.col("text").rlike(r"\S")
    return docs.withColumn("score", F.when(has_words, score).otherwise(0.0)).drop(
        *temp_columns.values()
    )


def filter_by_quality_score(
    docs: DataFrame, model: RuleEnsemble, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the input rows, unchanged, whose quality score is at least ``threshold``."""
    scored = score_quality(docs.select("text", F.struct("*").alias("row")), model)
    return scored.filter(F.col("score") >= threshold).select("row.*")
