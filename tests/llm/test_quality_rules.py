"""Test quality rule metrics and leave-one-out ablations against a pure Python reference."""

import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    python_nodes,
    sliding_windows,
    with_conflicting_columns,
    words,
)
from tickloom.llm import frames, queries, quality_rules
from tickloom.llm.quality_rules import RULE_BITS, MINIMAL, POLICIES, STRICT

BASE_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Synthetic low-quality texts, one failing example per rule.
FAILING_TEXTS = {
    "few_words": generate_text(1, 49),
    "repeated_phrases": (generate_text(2, 30) + " ") * 3,
    "odd_word_length": " ".join(word * 4 for word in words(generate_text(3, 80))),
    "many_symbols": generate_text(4, 80).replace(" ", "# "),
    "words_without_letters": " ".join(
        f"{word} {n}" for n, word in enumerate(words(generate_text(5, 80)))
    ),
    "shouting": generate_text(6, 80).upper(),
    "mostly_repeated_lines": generate_text(7, 60) + ("\n" + "x" * 90) * 8,
    "many_repeated_lines": "\nMore\n".join(
        generate_text(n, 30).replace("\n", " ") for n in range(9)
    ),
    "bullet_list": "\n".join(f" - {word}" for word in words(generate_text(9, 80))),
    "trailing_ellipses": "...\n".join(words(generate_text(10, 80))),
    "many_words": generate_text(11, 100_001),
}


def measured(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigram_counts = Counter(sliding_windows(tokens, 3))
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(sliding_windows(tokens, 3))
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return [
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    fuzz_texts = [
        "".join(rng.choices("ab#🙂  \n\r", k=rng.randrange(150))) for _ in range(200)
    ]
    return [
        *FAILING_TEXTS.values(),
        generate_text(12, 50),
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        "la " * 100_000,
        "a a a",
    ]


@pytest.fixture(scope="module")
def ledger(spark, texts):
    return frames.store(
        quality_rules.evaluate_rules(with_conflicting_columns(documents(spark, texts)))
    )


def test_metrics_match_python_reference(ledger, texts):
    actual = collect_by_id(ledger)
    assert [[actual[n][name] for name in BASE_METRICS] for n in range(len(texts))] == [
        *map(measured, texts)
    ]


def test_each_rule_rejects_failing_text_and_accepts_prose(ledger):
    strict = collect_by_id(quality_rules.apply_policy(ledger, STRICT))
    assert list(FAILING_TEXTS) == list(RULE_BITS)
    for doc_id, rule in enumerate(FAILING_TEXTS):
        assert rule in strict[doc_id].failed_rules and not strict[doc_id].kept
    assert (
        strict[len(FAILING_TEXTS)].failed_rules,
        strict[len(FAILING_TEXTS)].kept,
    ) == ([], True)
    minimal = collect_by_id(quality_rules.apply_policy(ledger, MINIMAL))
    assert [minimal[doc_id].kept for doc_id in range(4)] == [False, False, True, True]


def test_exactly_half_repeated_still_passes(spark):
    unique = " ".join(f"word{n}" for n in range(30))
    docs = documents(spark, [unique + " la" * 30, unique + " la" * 31])
    actual = collect_by_id(
        quality_rules.apply_policy(quality_rules.evaluate_rules(docs), MINIMAL)
    )
    assert (actual[0].kept, actual[1].kept) == (True, False)


def test_ablations_match_leave_one_out_reference(ledger):
    entries = ledger.collect()
    ablations = {
        (row.policy, row.rule): row
        for row in quality_rules.compute_ablations(ledger).collect()
    }
    assert len(ablations) == sum(len(policy.rules) for policy in POLICIES)
    for policy in POLICIES:
        passed = {entry for entry in entries if not entry.failure_bits & policy.mask}
        for rule in policy.rules:
            passed_without_rule = {
                e
                for e in entries
                if not e.failure_bits & policy.mask & ~RULE_BITS[rule]
            }
            row = ablations[policy.version, rule]
            assert (row.n_kept, row.n_regained) == (
                len(passed),
                len(passed_without_rule - passed),
            )
            assert row.words_regained == sum(
                entry.n_words for entry in passed_without_rule - passed
            )
            assert row.n_failed == sum(
                bool(e.failure_bits & RULE_BITS[rule]) for e in entries
            )


def test_handles_duplicate_rows_and_empty_input_without_python_udfs(spark):
    evaluated = quality_rules.evaluate_rules(documents(spark, [(None, "a b")] * 2))
    assert [row.n_words for row in evaluated.collect()] == [2, 2]
    assert python_nodes(evaluated) == []
    assert (
        quality_rules.compute_ablations(
            quality_rules.evaluate_rules(documents(spark, []))
        ).count()
        == 0
    )


def test_rule_queries_match_reference_on_corpus(spark, medium_dir):
    actual = collect_by_id(queries.rule_verdicts(spark, medium_dir))
    for doc in queries.read_documents(spark, medium_dir).collect():
        row, expected = actual[doc.doc_id], measured(doc.text)
        assert [row[name] for name in BASE_METRICS] == expected
        assert row.base_failed == (expected[0] < 50 or 2 * expected[4] > expected[0])
        assert not (row.base_failed and row.kept)
    labels = queries.read_table(spark, medium_dir, "labels").collect()
    eval_labels = [label for label in labels if not actual[label.doc_id].base_failed]
    assert sum(
        actual[label.doc_id].kept == label.quality for label in eval_labels
    ) >= 0.99 * len(eval_labels)
    standard = (
        queries.rule_ablations(spark, medium_dir)
        .filter("policy = 'standard-1'")
        .first()
    )
    assert standard.n_kept == sum(row.kept for row in actual.values())
