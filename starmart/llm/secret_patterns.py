"""Regex patterns for definite secrets and for candidates that a model must classify."""

import re
from collections.abc import Iterator
from typing import NamedTuple

from starmart.llm.character_network import AFTER_CHARS, BEFORE_CHARS, Candidate

# Definite secrets, as kind -> (pattern, minimum value length). The "value" group is the secret.
BASE_PATTERNS = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        8,
    ),
    "access": (r"(?P<value>AKIA[A-Z0-9]+)", 16),
    "hex": (r"(?P<value>[0-9a-f]{32,})", 32),
}
MODEL_KIND = "model"
KINDS = [*BASE_PATTERNS, MODEL_KIND]

# Matches a run of at least 20 credential characters, or at least 10 if it contains a digit.
_CANDIDATE_PATTERN = re.compile(
    r"(?<![A-Za-z0-9+/_.-])(?=[A-Za-z0-9+/_.-]{10})"
    r"(?:[A-Za-z0-9+/_.-]{20,}|[A-Za-z+/_.-]*[0-9][A-Za-z0-9+/_.-]*)={0,2}"
)


class Span(NamedTuple):
    """A match as 0-based, end-exclusive code point offsets. The secret starts at ``value_start``."""

    kind: str
    start: int
    value_start: int
    end: int

    def within(self, text: str) -> Candidate:
        before = text[max(self.value_start - BEFORE_CHARS, 0) : self.value_start]
        after = text[self.end : self.end + AFTER_CHARS]
        return Candidate(before, text[self.value_start : self.end], after)


def find_candidate_spans(text: str) -> list[Span]:
    """Return base matches and any candidates they don't fully cover, sorted by start and kind."""
    spans = list(_find_base_spans(text))
    covered = bytearray(len(text) if spans else 0)
    for span in spans:
        covered[span.start : span.end] = b"\1" * (span.end - span.start)
    for match in _CANDIDATE_PATTERN.finditer(text):
        start = match.start()
        end = match.start() + len(match[0].rstrip("."))
        if covered.count(1, start, end) < end - start:
            spans.append(Span(MODEL_KIND, start, start, end))
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _find_base_spans(text: str) -> Iterator[Span]:
    for kind, (pattern, min_length) in BASE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            if len(match["value"]) >= min_length:
                yield Span(kind, match.start(), match.start("value"), match.end())
