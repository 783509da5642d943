"""Detect and redact credentials.

Three regexes match assignments to password-like names, access key IDs and long hexadecimal strings. A
token efficiency check catches secrets with no known pattern: a BPE vocabulary encodes words and names as
long tokens, but needs nearly one token per character for a random string. Values that are random but
not secret, such as digests and UUIDs, are allowlisted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from tillhouse.llm.corpus import replace_text
from tillhouse.llm.tokenizer import Tokenizer
from tillhouse.llm.workers import apply_text_udf


class _DetectionRule(NamedTuple):
    """A regex whose last capture group (or whole match, if it has none) needs ``least`` or more characters.

    ``hint`` is a prefilter regex that must match every text containing a valid match.
    """

    pattern: re.Pattern[str]
    least: int
    hint: str


_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_RULES = {
    "assign": _DetectionRule(
        re.compile(_ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII),
        12,
        "(?i)passw|secret|token|api_?key",
    ),
    "access": _DetectionRule(re.compile("AKIA[A-Z0-9]+"), 18, "AKIA"),
    "hex": _DetectionRule(re.compile("[0-9a-f]{16,}"), 16, "[0-9a-f]{16}"),
}
RANDOM_KIND = "random"
SECRET_KINDS = (*_RULES, RANDOM_KIND)

# The standard and URL-safe base64 alphabets.
_KEY_CHARACTER_PATTERN = "[A-Za-z0-9+/_-]"
# Allowlisted values: numbers, UUIDs, ULIDs, hex digests from MD5 to SHA-512, integrity hashes and content IDs.
_ALLOWED_VALUE_PATTERN = re.compile(
    r"""
      [0-9T+/_-]+Z?
    | [0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}
    | [0-7][0-9A-HJKMNP-TV-Z]{25}
    | (0x)?([0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{96}|[0-9A-Fa-f]{128})
    | (md5|sha1|sha256|sha384|sha512)-.+
    | Qm[1-9A-HJ-NP-Za-km-z]{44} | baf[a-z2-7]{56}
    """,
    re.VERBOSE,
)
# Labels that mark the following value as a digest, an identifier or embedded data.
_ALLOWED_LABEL_PATTERN = re.compile(
    r"""(\b(md5|sha-?\d+)(sum)?|\b(checksum|digest|etag|commit|uuid|guid)|;base64)["']?[\s:=,]+["']?\Z""",
    re.IGNORECASE,
)
_LABEL_LOOKBACK_CHARS = 24
# Matches the words within snake_case, camelCase and path-like identifiers.
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]{3,}|[A-Z]{3,}(?![a-z])")
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


class Span(NamedTuple):
    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets using regex rules and token efficiency.

    A string of ``least_length`` or more key characters is considered random if its characters-per-token
    ratio is below ``chars_per_token``. Rare words also split into short tokens, so word-like strings must
    fall below the stricter ``word_chars_per_token``. Sequences of more than ``longest_word`` letters do not
    count as words: at that length even foreign compounds contain enough long tokens to clear the normal
    threshold, and the cap stops a single-case key from being mistaken for a word.
    """

    tokenizer: Tokenizer
    least_length: int = 16
    chars_per_token: float = 1.9
    word_chars_per_token: float = 1.6
    longest_word: int = 23

    def spans(self, texts: pa.Array) -> Iterator[list[Span]]:
        prefilter_masks = [
            pc.match_substring_regex(texts, rule.hint).to_pylist()
            for rule in _RULES.values()
        ]
        for text, *prefilter_hits in zip(texts.to_pylist(), *prefilter_masks):
            rule_spans = [
                Span(kind, *match.span())
                for (kind, rule), passes_prefilter in zip(
                    _RULES.items(), prefilter_hits
                )
                if passes_prefilter
                for match in rule.pattern.finditer(text)
                if len(match[rule.pattern.groups]) >= rule.least
            ]
            yield sorted(
                rule_spans + list(self._random_spans(text, rule_spans)),
                key=lambda span: span.start,
            )

    def is_random(self, candidate: str) -> bool:
        if (
            _ALLOWED_VALUE_PATTERN.fullmatch(candidate)
            or len(set(candidate)) < self.least_length // 2
        ):
            return False
        word_char_count = sum(
            len(word)
            for word in _NAME_TOKEN_PATTERN.findall(candidate)
            if len(word) <= self.longest_word
        )
        is_word_like = word_char_count >= 0.9 * sum(map(str.isalnum, candidate))
        threshold = self.word_chars_per_token if is_word_like else self.chars_per_token
        return len(candidate) / self.tokenizer.count(candidate) < threshold

    def _random_spans(self, text: str, rule_spans: list[Span]) -> Iterator[Span]:
        """Yield spans of random strings that are neither part of a longer word nor fully covered by ``rule_spans``."""
        covered = bytearray(len(text))
        for span in rule_spans:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
        word_chars = r"A-Za-z0-9+/_À-ɏ-"
        for match in re.finditer(
            f"(?<![{word_chars}])({_KEY_CHARACTER_PATTERN}{{{self.least_length},}}+)(?![{word_chars}])={{0,2}}",
            text,
        ):
            start, end = match.span()
            if (
                not all(covered[start:end])
                and self.is_random(match[1])
                and not _ALLOWED_LABEL_PATTERN.search(
                    text, max(start - _LABEL_LOOKBACK_CHARS, 0), start
                )
            ):
                yield Span(RANDOM_KIND, start, end)


def find_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Return each ``doc_id`` with the ``spans`` of its secrets, or an empty list if there are none.

    Each span has a ``kind`` and ``start`` and ``end`` (exclusive) offsets in code points. Spans are sorted by
    start, then in ``SECRET_KINDS`` order. Spans of different kinds may overlap, and an assignment span
    includes the variable name.
    """
    return_type = "array<struct<kind: string, start: long, end: long>>"
    return docs.select(
        "doc_id",
        apply_text_udf(docs.sparkSession, partial(_listed, scanner), return_type).alias(
            "spans"
        ),
    )


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace secrets with ``placeholder``, merging overlapping spans. Other texts, including nulls, are unchanged."""
    redacted = apply_text_udf(
        docs.sparkSession,
        partial(_redact_batch, scanner, placeholder),
        "string",
        "row.text",
    )
    return replace_text(docs.select(struct("*").alias("row")), redacted)


def _listed(scanner: SecretScanner, texts: pa.Array) -> pa.Array:
    return pa.array(list(scanner.spans(texts)), pa.list_(_SPAN_TYPE))


def _redact_batch(
    scanner: SecretScanner, placeholder: str, texts: pa.Array
) -> pa.Array:
    def redact(text: str, spans: list[Span]) -> str:
        clean_segments = [text[: spans[0].start]]
        end = spans[0].end
        for span in spans:
            if span.start > end:
                clean_segments.append(text[end : span.start])
            end = max(end, span.end)
        return placeholder.join([*clean_segments, text[end:]])

    texts_with_spans = zip(texts, scanner.spans(texts))
    return pa.array(
        [
            redact(text.as_py(), spans) if spans else None
            for text, spans in texts_with_spans
        ],
        pa.string(),
    )
