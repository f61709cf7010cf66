"""Heuristic quality rules, evaluated into a table of metrics and failure bitmasks.

The texts are scanned once. Applying another policy or running a rule ablation then needs only the
rule results. Only built-in Spark functions are used.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.binding import let
from tickloom.llm import frames

# Failure predicates over a document's metrics. A rule's position determines its bit in stored
# results, so new rules must be appended at the end.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m.n_words < 50,
    "repeated_phrases": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "odd_word_length": lambda m: ~m.word_chars.between(2 * m.n_words, 12 * m.n_words),
    "many_symbols": lambda m: 100 * m.n_symbols > 10 * m.n_words,
    "words_without_letters": lambda m: 100 * m.n_letterless_words > 20 * m.n_words,
    "shouting": lambda m: 100 * m.n_capital_words > 50 * m.n_words,
    "mostly_repeated_lines": lambda m: 100 * m.dup_line_chars > 50 * m.line_chars,
    "many_repeated_lines": lambda m: 100 * m.n_dup_lines > 30 * m.n_lines,
    "bullet_list": lambda m: 100 * m.n_bullet_lines > 90 * m.n_lines,
    "trailing_ellipses": lambda m: 100 * m.n_ellipsis_lines > 30 * m.n_lines,
    "many_words": lambda m: m.n_words > 100_000,
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass. Never modify a version that is in use."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bitmask of this policy's rules."""
        return sum(RULE_BITS[name] for name in set(self.rules))

    def extended(self, version: str, *rules: str) -> "Policy":
        """Return a new policy version with additional rules."""
        return Policy(version, self.rules + rules)

    def violations(self) -> Column:
        """Return ``failure_bits`` masked to this policy's rules."""
        return F.col("failure_bits").bitwiseAND(self.mask)


MINIMAL = Policy("minimal-1", ("few_words", "repeated_phrases"))
STANDARD = MINIMAL.extended(
    "standard-1",
    "odd_word_length",
    "many_symbols",
    "words_without_letters",
    "shouting",
    "mostly_repeated_lines",
    "bullet_list",
    "trailing_ellipses",
)
STRICT = STANDARD.extended("strict-1", "many_repeated_lines", "many_words")
POLICIES = (MINIMAL, STANDARD, STRICT)


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the quality metrics and ``failure_bits`` for each input row.

    A null text has no words, so its metrics are 0 and it fails ``few_words``. Texts are never
    truncated. Duplicate rows and rows with a null ``doc_id`` are evaluated normally, other columns
    are ignored, and empty input returns an empty result.
    """
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(frames.WORD_PATTERN))
    tokenized = docs.select("doc_id", frames.sanitize_text().alias("text")).select(
        "doc_id",
        "text",
        frames.extract_words(text).alias("words"),
        lines.alias("lines"),
    )
    metric_cols = [
        value.cast("long").alias(name) for name, value in _metric_columns().items()
    ]
    # Pass the metrics through a generator so that Spark does not recompute them for each rule.
    metrics = tokenized.select(
        "doc_id", F.explode(F.array(F.struct(*metric_cols))).alias("measured")
    )
    bits = [
        F.when(RULES[name](F.col("measured")), bit).otherwise(0)
        for name, bit in RULE_BITS.items()
    ]
    return metrics.select(
        "doc_id", "measured.*", sum(bits).cast("long").alias("failure_bits")
    )


def apply_policy(rule_results: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the ``policy`` version, the names of its ``failed_rules``, and the ``kept`` flag."""
    violations = policy.violations()
    names = [
        F.when(violations.bitwiseAND(bit) != 0, name) for name, bit in RULE_BITS.items()
    ]
    return rule_results.withColumns(
        {
            "policy": F.lit(policy.version),
            "failed_rules": F.array_compact(F.array(*names)),
            "kept": violations == 0,
        }
    )


def compute_ablations(
    rule_results: DataFrame, policies: tuple[Policy, ...] = POLICIES
) -> DataFrame:
    """Compute the effect of removing each rule from each policy, using counts per failure bitmask.

    ``n_failed`` documents fail the rule; ``fails_with`` is the bitmask of the policy's other rules
    that any of them fails. The policy keeps ``n_kept`` documents. Without the rule it would keep
    ``n_regained`` more, with ``words_regained`` words. Empty input returns no rows.
    """
    policy_rules = [
        F.struct(
            F.lit(policy.version).alias("policy"),
            F.lit(rule).alias("rule"),
            F.lit(RULE_BITS[rule]).cast("long").alias("bit"),
            policy.violations().alias("violations"),
        )
        for policy in policies
        for rule in policy.rules
    ]
    violations = F.col("violations")
    bit = F.col("bit")
    failed = violations.bitwiseAND(bit) != 0

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(name)).otherwise(0))

    return (
        rule_results.groupBy("failure_bits")
        .agg(F.count("*").alias("docs"), F.sum("n_words").alias("words"))
        .select("docs", "words", F.inline(F.array(*policy_rules)))
        .groupBy("policy", "rule")
        .agg(
            sum_if("docs", failed).alias("n_failed"),
            F.bit_or(F.when(failed, violations.bitwiseXOR(bit)).otherwise(0)).alias(
                "fails_with"
            ),
            sum_if("docs", violations == 0).alias("n_kept"),
            sum_if("docs", violations == bit).alias("n_regained"),
            sum_if("words", violations == bit).alias("words_regained"),
        )
    )


def _metric_columns() -> dict[str, Column]:
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    padded_text = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    distinct_lines = F.array_distinct(lines)

    def count_chars(strings: Column) -> Column:
        return F.length(F.concat_ws("", strings))

    def count_lines(predicate: Callable[[Column], Column]) -> Column:
        return F.size(
            F.filter(lines, lambda line: predicate(F.btrim(line, F.lit(" \t\r"))))
        )

    return {
        "n_words": F.size(words),
        "word_chars": count_chars(words),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(distinct_lines),
        "n_repeat_words": _count_words_in_repeated_ngrams(words, 3),
        "n_letterless_words": F.regexp_count(padded_text, F.lit(r" [^\p{L} ]++(?= )")),
        "n_capital_words": F.regexp_count(
            padded_text, F.lit(r" \p{Lu}\p{Lu}[^\p{Ll} ]*+(?= )")
        ),
        "n_lines": F.size(lines),
        "line_chars": count_chars(lines),
        "dup_line_chars": count_chars(lines) - count_chars(distinct_lines),
        "n_bullet_lines": count_lines(
            lambda line: line.substr(1, 2).isin("- ", "* ", "• ")
        ),
        "n_ellipsis_lines": count_lines(
            lambda line: line.endswith("...") | line.endswith("…")
        ),
    }


def _count_words_in_repeated_ngrams(words: Column, ngram_size: int) -> Column:
    """Count words in repeated n-grams in ``O(n log n)``, by sorting to make duplicates adjacent."""
    n_ngrams = F.size(words) - (ngram_size - 1)
    ngrams = F.transform(
        F.sequence(F.lit(0), n_ngrams - 1),
        lambda start: F.struct(
            F.concat_ws(" ", *(words[start + i] for i in range(ngram_size))).alias(
                "phrase"
            ),
            start.alias("at"),
        ),
    )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_repeated(ngram: Column, index: Column) -> Column:
            before, after = (
                F.get(sorted_ngrams, index + offset)["phrase"] for offset in (-1, 1)
            )
            return (ngram["phrase"] == before) | (ngram["phrase"] == after)

        starts = F.filter(sorted_ngrams, is_repeated)["at"]
        positions = F.transform(
            starts, lambda start: F.array(*(start + i for i in range(ngram_size)))
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    return F.when(
        n_ngrams > 1, let(F.sort_array(ngrams), count_covered_words)
    ).otherwise(0)
