"""All keys, passwords and digests in this module are synthetic test data."""

from __future__ import annotations

import random
import string

import pyarrow as pa
import pytest

from tests.llm.prose import documents
from tests.support import collect_sorted
from tillhouse.llm.secret_scan import find_secrets, redact_secrets

FAKE_SECRET = "q7Zx2LmN9vTb4KcW8rYd1HsP"


def found(scanner, text: str) -> list[tuple[str, str]]:
    [spans] = scanner.spans(pa.array([text]))
    return [(kind, text[start:end]) for kind, start, end in spans]


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            '😀 PassWord\' : "correct.horse.1" x',
            [("assign", "PassWord' : \"correct.horse.1")],
        ),
        ("apikey=elevenchars", []),
        ("ſecret=correct.horse.1", []),
        (
            "token=0123456789abcdef",
            [("assign", "token=0123456789abcdef"), ("hex", "0123456789abcdef")],
        ),
        (
            "id AKIAMADEUP00000000, AKIA0000000000000",
            [("access", "AKIAMADEUP00000000")],
        ),
        ("0123456789abcde", []),
        (f"Bearer {FAKE_SECRET}==, thanks", [("random", f"{FAKE_SECRET}==")]),
        (f"secret: {FAKE_SECRET}", [("assign", f"secret: {FAKE_SECRET}")]),
    ],
)
def test_detects_expected_secret_spans(scanner, text, expected):
    assert found(scanner, text) == expected


@pytest.mark.parametrize(
    "harmless",
    [
        "3F2504E0-4F89-11D3-9A0C-0305E82C3301",
        "9E107D9D372BB6826BD81D3542A419D7",
        f"integrity=sha384-{FAKE_SECRET}",
        f"checksum: {FAKE_SECRET}",
        f"data:image/png;base64,{FAKE_SECRET}",
        "AbstractSingletonProxyFactoryBean MAX_RETRIES_PER_HOST /usr/local/share/applications utf8_to_utf16_converter",
        "Donaudampfschifffahrtsgesellschaft 2024-01-02T10-20-30Z ________________________",
        "lentokonesuihkuturbiinimoottori arbeidsongeschiktheidsverzekering konstantynopolitanczykowianeczka",
    ],
)
def test_ignores_digests_identifiers_and_words(scanner, harmless):
    assert found(scanner, harmless) == []


@pytest.mark.parametrize(
    "letters", [string.ascii_letters, string.ascii_lowercase, string.ascii_uppercase]
)
def test_detects_random_keys_without_known_pattern(scanner, letters):
    rng = random.Random(1)
    keys = ["".join(rng.choices(letters + string.digits, k=30)) for _ in range(300)]
    assert (
        sum(("random", key) in found(scanner, f"use {key} here") for key in keys) >= 291
    )


@pytest.mark.parametrize("letters", [string.ascii_lowercase, string.ascii_uppercase])
def test_long_single_case_keys_are_not_classified_as_words(scanner, letters):
    rng = random.Random(1)
    keys = ["".join(rng.choices(letters, k=32)) for _ in range(300)]
    assert (
        sum(("random", key) in found(scanner, f"use {key} here") for key in keys) >= 280
    )


def test_redaction_removes_all_detected_secrets(spark, scanner):
    docs_df = documents(
        spark, [f"é token=0123456789abcdef and {FAKE_SECRET}.", "nothing here", None]
    )
    redacted_df = redact_secrets(docs_df, scanner)
    assert collect_sorted(redacted_df, "doc_id", "text", "n_chars") == [
        (0, "é [REDACTED] and [REDACTED].", 28),
        (1, "nothing here", 12),
        (2, None, None),
    ]
    assert collect_sorted(find_secrets(docs_df, scanner))[0] == (
        0,
        [("assign", 2, 24), ("hex", 8, 24), ("random", 29, 53)],
    )
    assert collect_sorted(find_secrets(redacted_df, scanner), "spans") == [([],)] * 3
