"""Vectorised word tokenization for batches of texts, avoiding per-word Python overhead."""

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from starmart.llm.arrays import mark_run_starts, find_run_bounds

WHITESPACE = b"\t\n\v\f\r "
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


class TrimmedText(NamedTuple):
    """A text with word spans removed. Spans are zero-based, end-exclusive word offsets."""

    text: bytes
    n_words: int
    n_cut: int
    spans: list[tuple[int, int]]


class TokenizedTexts:
    """A batch of non-null texts split into words (runs of non-separator bytes).

    Words are indexed across the whole batch: text ``i`` covers ``first[i]`` up to, but excluding,
    ``first[i + 1]``. Separators must be ASCII characters and include the space.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        self._data = b" ".join([*encoded, b""])
        self._text_starts = np.cumsum([0, *(len(text) + 1 for text in encoded)])
        word_mask = self._data.translate(
            bytes(code not in separators for code in range(256))
        )
        self._edges = np.flatnonzero(
            np.diff(np.frombuffer(word_mask, bool), prepend=False)
        )
        self._starts, self._ends = self._edges[::2], self._edges[1::2]
        self.first = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self._starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def encoded(self, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode the words, returning their codes and the vocabulary as bytes.

        If ``lower`` is set, ASCII letters are lowercased first.
        """
        data = self._data.lower() if lower else self._data
        offsets = np.append(self._edges, len(data))
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(),
            len(self._edges),
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )
        dict_array = words_and_gaps.take(
            np.arange(0, len(self._edges), 2)
        ).dictionary_encode()
        return dict_array.indices.to_numpy(), dict_array.dictionary.to_numpy(
            zero_copy_only=False
        )

    def hashes(self, lower: bool = False) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        codes, vocabulary = self.encoded(lower)
        return np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[codes]

    def passages(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the original text of each word span."""
        bounds = zip(self._starts[starts].tolist(), self._ends[ends - 1].tolist())
        return [self._data[start:end] for start, end in bounds]

    def without(self, starts: np.ndarray, ends: np.ndarray) -> list[TrimmedText]:
        """Return each text with the given word spans removed. Spans may overlap.

        Separators on both sides of a removed span are kept, so the remaining words never merge.
        """
        size = len(self) + 1
        depth_deltas = np.bincount(starts, minlength=size) - np.bincount(
            ends, minlength=size
        )
        covered = np.cumsum(depth_deltas[:-1]) > 0
        bounds = find_run_bounds(
            mark_run_starts(covered) | mark_run_starts(self.owners)
        )
        is_removed = covered[bounds[:-1]]
        spans_by_text = [[] for _ in self.counts]
        for start, end in zip(
            bounds[:-1][is_removed].tolist(), bounds[1:][is_removed].tolist()
        ):
            spans_by_text[self.owners[start]].append((start, end))
        return [
            self._remainder(text_index, spans)
            for text_index, spans in enumerate(spans_by_text)
        ]

    def _remainder(
        self, text_index: int, removed_spans: list[tuple[int, int]]
    ) -> TrimmedText:
        parts = []
        position = self._text_starts[text_index]
        for start, end in removed_spans:
            parts.append(self._data[position : self._starts[start]])
            position = self._ends[end - 1]
        parts.append(self._data[position : self._text_starts[text_index + 1] - 1])
        word_offset = int(self.first[text_index])
        return TrimmedText(
            text=b"".join(parts),
            n_words=int(self.counts[text_index]),
            n_cut=sum(end - start for start, end in removed_spans),
            spans=[
                (start - word_offset, end - word_offset) for start, end in removed_spans
            ],
        )
