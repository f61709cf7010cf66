"""Small test corpora and pure-Python references for word splitting and sliding windows."""

import random
import re

from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th he in er an re on at en nd ing tion sh wh ly ea ou".split(),
    "de": "en er ch sch ein ung ge ie keit ü ä ö ß tz pf au lich".split(),
    "fr": "é è le ou eau aux oi ai ç ê ment que eux ier tre elle".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ая ж щ ю".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "no break em\x1cseparator\x85next",
    "a\x00b c",
    "日本語のテキストには空白がありません。" * 5,
    "🙂 🙂 é 👩‍👩‍👧",
    "x" * 50_000,
    "1234567890 " * 30,
]

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "salt bucket size count fields repeated hashes content kept words spans ids length start "
    "offset rank host path score label n_words component_id block measurements failure_bits"
).split()


def generate_text(seed, n_words, lang="en"):
    """Generate sentences and lines of synthetic words with a Zipf-like distribution."""
    rng = random.Random(f"{seed}-{lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice((1, 2, 2, 3, 3, 4))))
        for _ in range(n_words)
    ]
    parts, capitalize_next = [], True
    for word in words:
        punctuation = rng.choices(["", ",", ".", ".\n"], [82, 8, 7, 3])[0]
        parts.append(
            (word.capitalize() if capitalize_next else word)
            + punctuation
            + " " * (punctuation != ".\n")
        )
        capitalize_next = punctuation.startswith(".")
    return "".join(parts).strip()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def documents(spark, rows, partitions=3):
    """Build a documents DataFrame from texts or from tuples of leading column values."""
    records = []
    for doc_id, row in enumerate(rows):
        values = row if isinstance(row, tuple) else (doc_id, row)
        records.append(
            (*values, *("en", "site")[len(values) - 2 :], len(values[1] or ""))
        )
    return spark.createDataFrame(
        spark.sparkContext.parallelize(records, partitions), DOCUMENT_SCHEMA
    )


def with_conflicting_columns(docs):
    return docs.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def collect_by_id(df):
    return {row.doc_id: row for row in df.collect()}


def python_nodes(df):
    """Return the names of the physical plan nodes that run Python on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"\w*(?:Python|Pandas|Arrow)\w*", plan)
