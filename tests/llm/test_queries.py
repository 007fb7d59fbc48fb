"""Compare named queries on the sample tables with SQL or Python reference implementations."""

import html
import os
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from starmart.llm import queries
from starmart.llm.recipes import PRODUCTION_RECIPE
from starmart.plain_sql import plain_sql
from tests.llm.samples import collect_by_id
from tests.support import to_multiset, run_reference_sql

# Base secret patterns as (kind, regex, group to length-check, minimum length).
SECRET_PATTERNS = [
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


@pytest.fixture
def column(sample_dir):
    """Return a function that reads a sample table column into a dict keyed by row ID."""

    def read_column(table_name: str, column_name: str) -> dict:
        table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
        return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))

    return read_column


@pytest.mark.parametrize(
    "name", ["near_duplicate_groups", "benchmark_contamination", "repeated_passages"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    actual = getattr(queries, name)(spark, sample_dir).toArrow()
    expected = run_reference_sql(plain_sql(name), sample_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize("name", ["near_duplicate_groups", "repeated_passages"])
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, sample_dir, struck_stages, name
):
    result = to_multiset(getattr(queries, name)(spark, sample_dir))
    assert struck_stages and result == to_multiset(
        run_reference_sql(plain_sql(name), sample_dir)
    )


def test_source_mixture_matches_domain_weights(spark, sample_dir):
    domain_tokens = Counter()
    for row in queries.source_mixture(spark, sample_dir).collect():
        assert row.epoch < PRODUCTION_RECIPE.max_epochs
        domain_tokens[row.domain] += row.n_tokens
    shares = {
        domain: count / domain_tokens.total() for domain, count in domain_tokens.items()
    }
    assert shares == pytest.approx(PRODUCTION_RECIPE.levels[0].weights, abs=0.02)


def test_token_counts(spark, sample_dir, column):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    result = collect_by_id(
        queries.token_counts(spark, sample_dir), "n_bytes", "n_tokens", "over_limit"
    )
    for doc_id, text in column("documents", "text").items():
        count = len(tokenizer.encode(text, add_special_tokens=False))
        assert result[doc_id] == (len(text.encode()), count, count > 2048)


def test_nearest_vectors(spark, sample_dir, column):
    ids, embeddings = map(np.array, zip(*column("embeddings", "embedding").items()))
    vectors = np.floor(256 * embeddings).astype(np.int64)
    expected = []
    for query_id, query in zip(ids[ids % 50 == 0], vectors[ids % 50 == 0]):
        scores = vectors @ query
        nearest = [row for row in np.lexsort((ids, -scores)) if ids[row] != query_id][
            :5
        ]
        expected += [
            (query_id, rank, ids[row], scores[row])
            for rank, row in enumerate(nearest, 1)
        ]
    assert to_multiset(queries.nearest_vectors(spark, sample_dir)) == to_multiset(
        expected
    )


def test_secret_findings(spark, sample_dir, column):
    texts = column("documents", "text")
    model_finding_counts = []
    rows = queries.secret_findings(spark, sample_dir).collect()
    for row in rows:
        matches = sorted(
            (match.start(), index, f"{kind}:{match.start()}:{match.end()}")
            for index, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
            for match in re.finditer(pattern, texts[row.doc_id], re.ASCII)
            if len(match[group]) >= min_length
        )
        base_spans = [span for *_, span in matches]
        counts = Counter(index for _, index, _ in matches)
        assert (row.n_assign, row.n_access, row.n_hex) == (
            counts[0],
            counts[1],
            counts[2],
        )
        assert row.base_sha256 == sha256(",".join(base_spans).encode()).hexdigest()
        assert set(base_spans) <= set(row.spans.split(","))
        model_finding_counts.append(row.n_model)
    assert len(rows) == len(texts) and any(row.n_assign for row in rows)
    assert sum(model_finding_counts) <= len(rows) / 500


def test_page_texts(spark, sample_dir, column):
    result = collect_by_id(
        queries.page_texts(spark, sample_dir), "text", "n_chars", key="page_id"
    )
    for page_id, page in column("pages", "html").items():
        article = re.search("(?s)<article>(.*)</article>", page)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert result[page_id] == (text, len(text))


def test_quality_scores_on_held_out_labels(spark, sample_dir, column):
    result = collect_by_id(
        queries.quality_scores(spark, sample_dir), "held_out", "score", "predicted"
    )
    for doc_id, (held_out, score, predicted) in result.items():
        assert held_out == (crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    labels = column("labels", "quality")
    correct = [
        result[doc_id][2] == label
        for doc_id, label in labels.items()
        if result[doc_id][0]
    ]
    assert len(correct) > 50 and np.mean(correct) > 0.95
