"""Test the PII patterns against reference regexes, and the tagger on unseen text.

All addresses and numbers in this module are synthetic.
"""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tickloom.llm import pii, pii_examples, queries
from tickloom.llm.spans import Scanner
from tickloom.llm.tagger import Tagger

FRAGMENTS = [*"a_@.- +(1é", "b.c", "25", "0256", ".7", "4111 ", "1111"]


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(digits):
    doubled = [n * 2 if index % 2 else n for index, n in enumerate(reversed(digits))]
    return sum(n - 9 if n > 9 else n for n in doubled) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def make_small_tagger(seed):
    rng = np.random.default_rng(seed)
    template_weights = Tagger.random(4, 3, rng, width=2, hidden=3).arrays()
    return (
        Tagger(*(rng.normal(0, 0.8, weights.shape) for weights in template_weights)),
        rng,
    )


@pytest.fixture(scope="module")
def scanner(spark, medium_dir):
    return pii.train(queries.read_documents(spark, medium_dir))


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_patterns_match_reference_rules(text):
    for case in (
        text,
        f"a@b.c{text}@d.e",
        f"+1 555 {text}",
        f"1.2.{text}",
        f"4111 1111 {text}",
    ):
        spans = Scanner(pii.PATTERNS).find(pa.array([case]))[0]
        assert [span[:3] for span in spans] == reference_spans(case)


def test_gradients_match_finite_differences():
    tagger, rng = make_small_tagger(0)
    batch = rng.integers(0, 4, (5, 2)), rng.integers(0, 3, (5, 2))
    loss, gradient = tagger.loss_and_gradient(*batch)
    for weights, analytic_grads in zip(tagger.arrays(), gradient.arrays()):
        for index in np.ndindex(weights.shape):
            weights[index] += 1e-6
            numeric_grad = (tagger.loss_and_gradient(*batch)[0] - loss) / 1e-6
            weights[index] -= 1e-6
            assert analytic_grads[index] == pytest.approx(numeric_grad, abs=1e-4)


@pytest.mark.parametrize("seed", range(6))
def test_decoding_finds_highest_scoring_path(seed):
    tagger, rng = make_small_tagger(seed)
    tagger.bias -= seed / 3
    symbols = rng.integers(0, 4, (5, 60))
    emission_scores = np.pad(tagger.emissions(symbols), ((0, 0), (1, 0), (0, 0)))
    paths = np.array(list(product(range(3), repeat=5)))
    transition_scores = tagger.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    path_scores = (
        emission_scores[np.arange(5), paths].sum(axis=1) + transition_scores[:, None]
    )
    assert (tagger.decode(symbols).T == paths[path_scores.argmax(axis=0)]).all()


def test_detects_unseen_pii_without_flagging_clean_text(scanner):
    rng, texts, expected = random.Random(9), [], set()
    for kind, templates in pii_examples.PII_TEMPLATES.items():
        for template in templates * 10:
            prefix = generate_text(rng.random(), rng.randrange(1, 150))
            value = pii_examples.made_up(template, rng)
            expected.add(
                (len(texts), kind, len(prefix) + 1, len(prefix) + 1 + len(value))
            )
            texts.append(
                f"{prefix} {value} {generate_text(rng.random(), rng.randrange(20))}"
            )
    texts += [generate_text(7, 20_000, lang) for lang in SYLLABLES]
    texts += [
        "On 2021-03-14 at 12:30:05, version 2.14.1 cost $19.99, up 12% from 1,204,500."
    ]
    detected = {(row, *span[:3]) for row, span in scanner.detector(pa.array(texts))}
    assert len(detected & expected) >= 0.95 * max(len(expected), len(detected))
    assert max(detected)[0] < len(expected)


def test_detects_full_span_across_window_boundaries(scanner):
    value = "jo.doe (at) example (dot) org"
    stride = pii.WINDOW - 2 * pii.MARGIN
    starts = range(stride - 70, stride + 40)
    texts = [f"{('écrivez à ' * 50)[-start:]}{value} please" for start in starts]
    detected = [(row, *span[:3]) for row, span in scanner.detector(pa.array(texts))]
    assert detected == [
        (row, "email", start, start + len(value)) for row, start in enumerate(starts)
    ]


def test_scan_handles_edge_case_rows(spark, scanner):
    long_text = generate_text(3, 100_000)
    texts = [
        f"{long_text} call 212-555-0147",
        "🙂 a@example.com",
        "9" * 20_000 + ".1.1.1",
    ]
    texts += EDGE_CASE_TEXTS[:-1]
    docs = with_conflicting_columns(
        documents(spark, [*texts, *[(None, "see 192.0.2.1")] * 2])
    )
    rows = scanner.scan(docs).collect()
    spans_by_id = {row.doc_id: list(map(tuple, row.spans)) for row in rows}
    assert len(rows) == len(texts) + 2
    assert spans_by_id[0] == [("phone", len(long_text) + 6, len(long_text) + 18, False)]
    assert (spans_by_id[1], spans_by_id[None]) == (
        [("email", 2, 15, True)],
        [("ip", 4, 13, True)],
    )
    assert not any(by_pattern for *_, by_pattern in spans_by_id[2])
    assert not any(spans_by_id[doc_id] for doc_id in range(3, len(texts)))


def test_trains_on_custom_labels_and_empty_input(spark):
    label = F.struct(
        F.lit("phone").alias("kind"), F.lit(4).alias("start"), F.lit(14).alias("end")
    )
    docs = documents(
        spark,
        [f"tel {n:05}/{n:04} {generate_text(n, 12)}" for n in range(1000, 9000, 97)],
    )
    trained_scanner = pii.train(docs, F.array(label), steps=120)
    assert trained_scanner.find(pa.array(["tel 04321/8765 is new"]))[0] == [
        ("phone", 4, 14, False)
    ]
    empty_df = documents(spark, [])
    assert pii.train(empty_df, steps=2).scan(empty_df).collect() == []


def test_personal_data_query_matches_reference(spark, medium_dir):
    results_by_id = collect_by_id(queries.personal_data(spark, medium_dir))
    for doc in queries.read_documents(spark, medium_dir).collect():
        row, expected_spans = results_by_id[doc.doc_id], [
            ":".join(map(str, span)) for span in reference_spans(doc.text)
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            ",".join(expected_spans).count(kind) for kind in REFERENCE_RULES
        ]
        assert set(expected_spans) <= set(row.spans.split(","))
        bounds = [
            (int(start), int(end))
            for start, end in re.findall(r":(\d+):(\d+)", row.spans)
        ]
        for match in re.finditer(r"(?<!\S)[0-9]{16}(?!\S)", doc.text):
            assert any(
                start <= match.start() and match.end() <= end for start, end in bounds
            )
        assert extract_digits(doc.text) or row.spans == ""
