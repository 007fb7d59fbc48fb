import os
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starmart.llm import token_counts
from starmart.llm.token_counts import TokenizerFile, count_tokens, token_cache
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, generate_text
from tests.support import to_multiset, get_physical_plan

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "it's",
    "'S",
    "ΑΣ",
    "é",
    "́",
    "İ",
    "1234",
]
WHITESPACE = [" ", "  ", "\n", "\v", "\x1c", "\x85", " ", "　"]


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def make_reference_token_counter(name: str):
    if name == PIECES:
        processor = SentencePieceProcessor(model_file=str(get_tokenizer_path(name)))
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.fixture
def cache(spark, tmp_path):
    return token_cache(spark, str(tmp_path / "cache"))


def test_per_word_counts_match_full_text_counts():
    tokenizer = TokenizerFile.read(get_tokenizer_path(WORD_BPE))
    count_by_word = tokenizer.counter()
    count_full_text = make_reference_token_counter(WORD_BPE)

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS + WHITESPACE) | st.text(max_size=4)
        ).map("".join)
    )
    def assert_counts_match(text):
        assert list(count_by_word(pa.array([text]))) == [count_full_text(text)]

    assert (
        tokenizer.counts_by_word
        and not TokenizerFile.read(get_tokenizer_path(BYTE_BPE)).counts_by_word
    )
    assert_counts_match()


def test_counts_match_reference_tokenizers_with_shared_cache(docs_of, cache):
    texts = [
        *EDGE_CASE_TEXTS,
        *(space.join(EDGE_CASE_FRAGMENTS) for space in WHITESPACE),
        generate_text(Random(5), 3_000),
    ]
    for name in (WORD_BPE, BYTE_BPE, PIECES):
        reference_counter = make_reference_token_counter(name)
        result = count_tokens(
            docs_of(texts), TokenizerFile.read(get_tokenizer_path(name)), cache
        )
        assert collect_by_id(result, "n_bytes", "n_tokens") == {
            doc_id: (len((text or "").encode()), reference_counter(text or ""))
            for doc_id, text in enumerate(texts)
        }


def test_appends_only_distinct_cache_misses(docs_of, cache):
    tokenizer = TokenizerFile.read(get_tokenizer_path(WORD_BPE))
    rows = [(1, "a b"), (1, "a b"), (1, "c"), (None, " a\n\nb ")]
    result = count_tokens(docs_of(rows), tokenizer, cache)
    assert to_multiset(result) == to_multiset(
        [(1, 3, 2), (1, 3, 2), (1, 1, 1), (None, 6, 2)]
    )
    assert cache.read().count() == 2
    count_tokens(docs_of(["c", "a b", "new"]), tokenizer, cache)
    assert cache.read().count() == 3


def test_texts_are_shuffled_at_most_once(
    spark, configure, sample_dir, cache, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plans, original_encode = [], token_counts._encoded

    def record_plan_and_encode(texts, tokenizer):
        plans.append(get_physical_plan(texts))
        return original_encode(texts, tokenizer)

    monkeypatch.setattr(token_counts, "_encoded", record_plan_and_encode)
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    count_tokens(docs, TokenizerFile.read(get_tokenizer_path(WORD_BPE)), cache)
    # Expect one shuffle for the texts and one for the cache misses.
    assert [plan.count("Exchange") for plan in plans] == [2]


def test_reuses_cached_counts_despite_duplicate_entries(docs_of, cache):
    tokenizer = TokenizerFile.read(get_tokenizer_path(WORD_BPE))
    count_tokens(docs_of(["a b"]), tokenizer, cache)
    fake_counts_df = cache.read().selectExpr("tokenizer", "digest", "99L AS n_tokens")
    cache.replace(fake_counts_df.union(fake_counts_df))
    assert collect_by_id(
        count_tokens(docs_of(["a b"]), tokenizer, cache), "n_tokens"
    ) == {0: 99}
    assert len(cache.loads()) == 1


def test_handles_empty_input(docs_of, cache):
    assert count_tokens(
        docs_of([]), TokenizerFile.read(get_tokenizer_path(WORD_BPE)), cache
    ).isEmpty()
    assert not cache.exists()
