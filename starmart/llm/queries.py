"""Queries that run each operator with production settings on full tables in a Parquet directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontamination import find_contamination
from starmart.llm.extraction import extract_text
from starmart.llm.frames import normalize_whitespace
from starmart.llm.jaccard import jaccard_join
from starmart.llm.quality import (
    QUALITY_THRESHOLD,
    fit_quality_model,
    is_held_out,
    score_quality,
)
from starmart.llm.recipes import build_production_mixture
from starmart.llm.search import quantise_embeddings, top_k
from starmart.llm.secret_patterns import BASE_PATTERNS, MODEL_KIND
from starmart.llm.secret_scan import fit_secret_model, label_findings, scan_secrets
from starmart.llm.substrings import remove_duplicate_substrings
from starmart.llm.token_counts import TokenizerFile, count_tokens, token_cache
from starmart.scratch import scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the production mixture manifest, with one row per sampled document and epoch."""
    mixture = build_production_mixture(read_table(spark, data_dir, "documents"))
    return mixture.select("doc_id", "domain", "lang", "source", "epoch", "n_tokens")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document with a fresh cache and the tokenizer in TOKENIZER_DIR."""
    tokenizer = TokenizerFile.read(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    cache = token_cache(spark, scratch_folder(spark, "token-cache").uri)
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer, cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by quantised inner product."""
    vectors = quantise_embeddings(read_table(spark, data_dir, "embeddings"), scale=256)
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts by kind, a digest of base matches, and all spans."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        formatted = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(formatted, ",")

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_secrets(docs, fit_secret_model(label_findings(docs))).select(
        "doc_id",
        *[
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PATTERNS
        ],
        F.sha2(format_findings(filter_findings(*BASE_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_findings(F.col("findings")).alias("spans"),
        F.size(filter_findings(MODEL_KIND)).cast("long").alias("n_model"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's near-duplicate group and links (Jaccard >= 0.85, 4-word shingles)."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: words covered and items matched."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(
        docs.select("doc_id", "text"), items, window_words=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained without the held-out 20% of labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(
        docs, fit_quality_model(docs, labels.filter(~is_held_out()))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams seen in earlier documents, returning word counts and a text digest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = normalize_whitespace(F.col("text"))
    return remove_duplicate_substrings(docs, window_words=13).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )
