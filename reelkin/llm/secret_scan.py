"""Detect credentials in text using known patterns and sliding-window entropy.

The patterns match assignments, access keys and long hexadecimal strings. Keys in unknown formats
are detected by entropy: a window slides over every run of a character class in a candidate
string, which is flagged if any window's Shannon entropy reaches the threshold for that class.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from reelkin.llm.spans import SPANS_TYPE
from reelkin.llm.tasks import map_texts


class SecretPattern(NamedTuple):
    """A regex whose matches are secrets if ``group`` has at least ``min_length`` characters."""

    pattern: re.Pattern[str]
    group: int
    min_length: int


class CharacterClass(NamedTuple):
    """A character set used in keys, with the entropy threshold in bits for flagging a key."""

    run: re.Pattern[str]
    mix: re.Pattern[str]  # character types that a run must contain
    window: int
    min_entropy: float


class Span(NamedTuple):
    """The code point offsets of a secret. ``end`` is exclusive."""

    start: int
    end: int
    kind: str


SECRET_PATTERNS = {
    "assign": SecretPattern(
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        group=2,
        min_length=6,
    ),
    "access": SecretPattern(re.compile(r"AKIA[A-Z0-9]+"), group=0, min_length=20),
    "hex": SecretPattern(re.compile(r"[0-9a-f]{24,}"), group=0, min_length=24),
}
ENTROPY_KIND = "entropy"
CANDIDATE = re.compile(r"([A-Za-z0-9+/_-]{20,})={0,2}")
_DIGIT_AND_LETTER = re.compile(r"(?=.*\d)(?=.*\D)")
_DIGIT_AND_BOTH_CASES = re.compile(r"(?=.*\d)(?=.*[a-z])(?=.*[A-Z])")
# Each threshold is slightly below the entropy of a random window from that class. Runs with
# only digits or no digits match no class.
CHARACTER_CLASSES = (
    CharacterClass(re.compile(r"[0-9a-f]+"), _DIGIT_AND_LETTER, 20, 3.0),
    CharacterClass(re.compile(r"[0-9A-F]+"), _DIGIT_AND_LETTER, 20, 3.0),
    CharacterClass(re.compile(r"[0-9a-z]+"), _DIGIT_AND_LETTER, 20, 3.6),
    CharacterClass(re.compile(r"[0-9A-Z]+"), _DIGIT_AND_LETTER, 20, 3.6),
    CharacterClass(re.compile(r".+"), _DIGIT_AND_BOTH_CASES, 20, 3.8),
)
# Known high-entropy false positives. A candidate is skipped if it contains a match.
ALLOW_LIST = (
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",  # a UUID
    r"^sha(1|256|384|512)-",  # an integrity hash
    r"^(iVBORw0KGgo|/9j/|R0lGOD)",  # an inline PNG, JPEG or GIF image
    r"(?i:example|sample|placeholder|changeme|dummy|xxxxxx)",
    r"(?i:abcdefgh)|01234567",  # sequential characters
    r"^(?:[A-Za-z][a-z]{2,}+|[0-9]{1,4}+(?![0-9])|[/_-])++$",  # an identifier or path made of words
)


def scan_secrets(docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST) -> DataFrame:
    """Add a ``secrets`` column of the spans found in each full text, ordered by start, then kind.

    The ``allow_list`` only suppresses entropy findings; known patterns are always reported.
    Rows are scanned independently, without a shuffle. Null or empty text has no spans. Pass
    the spans to :func:`reelkin.llm.spans.redact` to mask them.
    """
    scan_text = partial(
        find_secrets, allowed=[re.compile(pattern) for pattern in allow_list]
    )
    return docs.withColumn("secrets", map_texts(partial(map, scan_text), SPANS_TYPE))


def find_secrets(encoded: bytes, allowed: Sequence[re.Pattern[str]]) -> list[Span]:
    """Return the secret spans in one UTF-8 text. Spans of different kinds may overlap."""
    text = encoded.decode(errors="replace")
    spans = [
        Span(*match.span(), kind)
        for kind, rule in SECRET_PATTERNS.items()
        for match in rule.pattern.finditer(text)
        if len(match[rule.group]) >= rule.min_length
    ]
    for match in CANDIDATE.finditer(text):
        if looks_random(match[1]) and not any(
            pattern.search(match[1]) for pattern in allowed
        ):
            spans.append(Span(*match.span(), ENTROPY_KIND))
    return sorted(spans, key=lambda span: span.start)


def looks_random(candidate: str) -> bool:
    """Return whether any window in a run of a character class reaches its entropy threshold."""
    return any(
        entropy >= min_entropy
        for run_pattern, required_chars, window_size, min_entropy in CHARACTER_CLASSES
        if required_chars.match(candidate)
        for run in run_pattern.findall(candidate)
        if len(run) >= window_size and required_chars.match(run)
        for entropy in window_entropies(run, window_size)
    )


def window_entropies(text: str, window_size: int) -> Iterator[float]:
    """Yield the Shannon entropy in bits of each sliding window, in constant time per step.

    The entropy is ``log2(window_size) - sum(c * log2(c)) / window_size`` over the character counts
    ``c``. Each step changes two counts, so only those two terms of the sum are updated.
    """
    terms = [0.0, *(count * math.log2(count) for count in range(1, window_size + 1))]
    counts: Counter[str] = Counter()
    total = 0.0
    for index, incoming in enumerate(text):
        if index >= window_size:
            outgoing = text[index - window_size]
            total += terms[counts[outgoing] - 1] - terms[counts[outgoing]]
            counts[outgoing] -= 1
        total += terms[counts[incoming] + 1] - terms[counts[incoming]]
        counts[incoming] += 1
        if index >= window_size - 1:
            yield math.log2(window_size) - total / window_size
