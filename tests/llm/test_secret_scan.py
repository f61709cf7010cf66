"""Tests for secret patterns (against reference regexes) and token-efficiency detection.

All keys, passwords and digests in this file are fake test data.
"""

import hashlib
import random
import re
import string
import uuid

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tickloom.llm import queries, secret_scan

SECRET_NAME_PATTERN = "(password|passwd|secret|token|api_?key)"
ASSIGNMENT_PATTERN = (
    rf"""(?ai){SECRET_NAME_PATTERN}["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
FRAGMENTS = [
    "Token",
    "toKen",
    "api_key",
    "=",
    ":",
    " ",
    '"',
    "é",
    "AKIA",
    "ABC123",
    "0a1b2c3d" * 2,
]
FAKE_SECRET = "q8Zr2LxV0mTn7KwB4yHd9sGe"


def reference_spans(text):
    spans = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


@pytest.fixture(scope="module")
def scanner():
    return secret_scan.build_secret_scanner()


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_pattern_spans_match_reference(scanner, text):
    spans = scanner.find(pa.array([text]))[0]
    assert [span[:3] for span in spans if span.by_pattern] == reference_spans(text)


def test_detects_random_strings(scanner):
    rng = random.Random(0)
    alphabet = string.ascii_letters + string.digits
    keys = ["".join(rng.choices(alphabet, k=rng.randint(20, 60))) for _ in range(300)]
    keys += ["key_" + "".join(rng.choices(alphabet + "+/", k=40)) for _ in range(300)]
    keys += ["".join(rng.choices(alphabet[26:], k=24)) for _ in range(300)]
    assert sum(map(scanner.detector.is_random, keys)) >= 0.98 * len(keys)


def test_detector_ignores_digests_identifiers_and_prose(scanner):
    non_secrets = [
        str(uuid.UUID(int=random.Random(1).getrandbits(128))),
        hashlib.sha256(b"a").hexdigest().upper(),
        "sha384-oqVuAfXRKap7fdgcCY5uykM6+R9GqQ8K/uxy9rx7HNQlGYl1kPzQho1wx4JwY8wC",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "XMLHttpRequestFactoryV2 MAX_RETRY_COUNT_X86_64 libssl3-dev_amd64-rc1",
        "/usr/lib/x86_64-linux-gnu/libc 2024-01-31T235959Z 4111111111111111",
        *(generate_text(1, 5000, lang) for lang in SYLLABLES),
        generate_text(2, 5000, "de").upper(),
    ]
    assert list(scanner.detector(pa.array(non_secrets))) == []


def test_scan_and_redact_handle_edge_case_rows(spark):
    long_text = generate_text(3, 100_000, "fr")
    texts = [
        f"🙂é {FAKE_SECRET}.",
        f"{long_text} {FAKE_SECRET}",
        f'a token = "{"0f" * 20}" b',
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(
        documents(spark, [*texts, (None, FAKE_SECRET), (None, FAKE_SECRET)])
    )
    scanner = secret_scan.build_secret_scanner()
    scanned, redacted = collect_by_id(scanner.scan(docs)), collect_by_id(
        scanner.redact(docs, "#")
    )
    assert [span[:3] for span in scanned[0].spans] == [("random", 3, 27)]
    assert [span.start for span in scanned[1].spans] == [len(long_text) + 1]
    assert [span.kind for span in scanned[2].spans] == ["assign", "hex"]
    expected = ["🙂é #.", f"{long_text} #", 'a #" b', *EDGE_CASE_TEXTS]
    assert [redacted[n].text for n in range(len(texts))] == expected
    assert (redacted[None].text, redacted[None].spans) == ("#", "mine")
    assert scanner.scan(documents(spark, [])).collect() == []


def test_secrets_query_matches_reference_on_corpus(spark, medium_dir):
    actual = collect_by_id(queries.secrets(spark, medium_dir))
    for doc in queries.read_documents(spark, medium_dir).collect():
        spans, row = reference_spans(doc.text), actual[doc.doc_id]
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert (row.spans, row.base_sha256) == (
            serialized,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
        assert list(row[1:4]) == [
            serialized.count(kind) for kind, *_ in REFERENCE_RULES
        ]
