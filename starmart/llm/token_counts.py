"""Count tokens with a cache, so that each distinct text is encoded only once.

The cache maps a normalised text digest and a tokenizer digest to a token count. Lookups shuffle
only digests. Texts are read a second time only for distinct cache misses.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from hashlib import sha256
from importlib.metadata import version
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starmart.llm.frames import (
    normalize_whitespace,
    materialize_result,
    iter_text_blocks,
    sanitize_text,
)
from starmart.llm.words import TokenizedTexts
from starmart.operators.joins import null_safe_equal
from starmart.operators.ordering import first_per_key
from starmart.scratch import materialize, materialize_with_metrics
from starmart.sources.folders import Folder
from starmart.sources.tables import Table

CACHE_SCHEMA = {"tokenizer": "string", "digest": "binary", "n_tokens": "bigint"}
# Approximate size of each task's word cache, and the batch size for each tokenizer call.
MAX_CACHED_WORDS = 500_000
WORDS_PER_CALL = 1_000

# Tokenizer steps that process each word independently of its position and discard whitespace.
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
WORD_PRE_TOKENIZERS = [
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]


@dataclass(frozen=True)
class TokenizerFile:
    """A ``tokenizers`` JSON file or ``sentencepiece`` model whose content is sent to executors."""

    library: str
    content: bytes

    @classmethod
    def read(cls, path: str | Path) -> "TokenizerFile":
        libraries = {".json": "tokenizers", ".model": "sentencepiece"}
        path = Path(path)
        if path.suffix not in libraries:
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
        return cls(libraries[path.suffix], path.read_bytes())

    @cached_property
    def digest(self) -> str:
        """SHA-256 digest of the tokenizer library's version and the file content."""
        return sha256(version(self.library).encode() + b"\n" + self.content).hexdigest()

    @cached_property
    def counts_by_word(self) -> bool:
        """Whether a text's token count is known to equal the sum of its per-word token counts."""
        if self.library != "tokenizers":
            return False
        spec = json.loads(self.content)
        splitter, *remaining_steps = _get_stage_steps(
            spec["pre_tokenizer"], "pretokenizers"
        ) or [None]
        added_tokens = [token["content"] for token in spec["added_tokens"]]
        return (
            all(
                step in WORD_NORMALIZERS
                for step in _get_stage_steps(spec["normalizer"], "normalizers")
            )
            and splitter in WORD_PRE_TOKENIZERS
            and all(step["type"] == "ByteLevel" for step in remaining_steps)
            and all(token.split() == [token] for token in added_tokens)
        )

    def normalised(self, text: Column) -> Column:
        """Normalise whitespace if doing so is known not to affect the token count."""
        return normalize_whitespace(text) if self.counts_by_word else text

    def counter(self) -> Callable[[pa.Array], np.ndarray | list[int]]:
        """Load the tokenizer and return a token counter, with no truncation or BOS/EOS tokens."""
        if self.library == "sentencepiece":
            processor = SentencePieceProcessor(model_proto=self.content)
            return lambda texts: [
                len(processor.encode(text)) for text in texts.to_pylist()
            ]
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if self.counts_by_word:
            return _WordCounter(tokenizer)
        return lambda texts: [
            len(tokenizer.encode(text, add_special_tokens=False))
            for text in texts.to_pylist()
        ]


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


class _WordCounter:
    """Sums per-word token counts for each text, encoding only words that are not cached."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._known: dict[bytes, int] = {}

    def __call__(self, texts: pa.Array) -> np.ndarray:
        words = TokenizedTexts(texts)
        codes, vocabulary = words.encoded()
        counts = np.fromiter(map(self._known.get, vocabulary, repeat(-1)), np.int64)
        misses = np.flatnonzero(counts < 0)
        for start in range(0, len(misses), WORDS_PER_CALL):
            batch = misses[start : start + WORDS_PER_CALL]
            counts[batch] = self._encode([word.decode() for word in vocabulary[batch]])
        if len(self._known) < MAX_CACHED_WORDS:
            self._known.update(zip(vocabulary[misses], counts[misses].tolist()))
        return np.diff(np.append(0, np.cumsum(counts[codes]))[words.first])

    def _encode(self, words: list[str]) -> np.ndarray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))


def token_cache(spark: SparkSession, path: str) -> Table:
    """Open a new or existing cache table in a shared folder. Multiple tokenizers can share it."""
    return Table(Folder(spark, path), CACHE_SCHEMA)


def count_tokens(docs: DataFrame, tokenizer: TokenizerFile, cache: Table) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row, caching new counts.

    Null text is treated as empty, and long text is never truncated. Duplicate rows and rows with a
    null id each get their own result. Empty input returns an empty result and leaves the cache
    unchanged. Cache misses are appended atomically, and concurrent jobs can safely append the same
    entries.
    """
    return materialize_result(
        docs.sparkSession, partial(_count_tokens, docs, tokenizer, cache)
    )


def _count_tokens(docs: DataFrame, tokenizer: TokenizerFile, cache: Table) -> DataFrame:
    def read_cache() -> DataFrame:
        return cache.read().filter(F.col("tokenizer") == tokenizer.digest)

    row_key = F.concat_ws(":", F.xxhash64("text"), "doc_id").alias("place")
    texts = docs.select("doc_id", row_key, sanitize_text())
    digest = F.unhex(F.sha2(tokenizer.normalised(F.col("text")), 256)).alias("digest")
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    doc_digests = materialize(texts.select("doc_id", "place", digest, n_bytes))
    distinct_digests = doc_digests.groupBy("digest").agg(F.min("place").alias("place"))
    misses, metrics = materialize_with_metrics(
        distinct_digests.join(read_cache(), "digest", "left_anti"), misses=F.count("*")
    )
    if metrics["misses"]:
        # Join on the row key rather than the digest to avoid skew from duplicate texts.
        uncached_texts = first_per_key(
            texts.join(misses, "place"), ["place"], ["place"]
        )
        cache.append(_encoded(uncached_texts.select("digest", "text"), tokenizer))

    counts = (
        read_cache()
        .groupBy(F.col("digest").alias("known"))
        .agg(F.min("n_tokens").alias("n"))
    )
    return doc_digests.join(counts, null_safe_equal("digest", "known")).select(
        "doc_id", "n_bytes", F.col("n").alias("n_tokens")
    )


def _encoded(texts: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = None
        for block in iter_text_blocks(batches):
            counter = counter or tokenizer.counter()
            yield pa.record_batch(
                {"digest": block["digest"], "n_tokens": counter(block["text"])}
            )

    counts = texts.mapInArrow(encode_batches, "digest binary, n_tokens long")
    return counts.withColumn("tokenizer", F.lit(tokenizer.digest))
