"""Test BPE encoding and decoding against the ``tokenizers`` reference implementation."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    python_nodes,
    with_conflicting_columns,
)
from tickloom.llm import bpe, queries
from tickloom.llm.vocabulary import resolve_tokenizer_path

TEXT_FRAGMENTS = "' s t re ll d a aa é 1 0 ! - = 日 🙂 <|endoftext|> <| ² ́".split(" ")
SPACES = [" ", "  ", "\n", "\t", "　", "\xa0", "\x85", "\x1c"]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS + SPACES) | st.text(max_size=3)).map(
    "".join
)


def unpacked(ids):
    return np.frombuffer(ids, "<u4").tolist()


def reference_token_ids(reference_tokenizer, text):
    return reference_tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=150, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=8))
def test_batch_encoding_matches_reference(tokenizer, library, texts):
    encoded = tokenizer.encode(pa.array(texts))
    assert list(map(unpacked, encoded.to_pylist())) == [
        reference_token_ids(library, text) for text in texts
    ]
    assert tokenizer.decode(encoded).cast(pa.string()).to_pylist() == texts


def test_repeated_text_matches_reference_around_long_word_limit(tokenizer, library):
    texts = [
        unit * count
        for unit in ("a", "-", "0", " ", "ab", "語")
        for count in range(140)
    ]
    encoded = tokenizer.encode(pa.array(texts)).to_pylist()
    assert list(map(unpacked, encoded)) == [
        reference_token_ids(library, text) for text in texts
    ]


def test_adjacent_token_check_matches_reference_merges(tokenizer, library):
    rng = random.Random(0)
    repeated_char_ids = [
        library.token_to_id(text)
        for text in "a aa aaa aaaa 0 00 000 . .. - -- ---".split()
    ]
    pairs = [(rng.randrange(3000), rng.randrange(50_256)) for _ in range(20_000)]
    pairs += [
        (left, right) for left in repeated_char_ids for right in repeated_char_ids
    ]
    retokenized = [
        library.model.tokenize("".join(map(library.id_to_token, pair)))
        for pair in pairs
    ]
    is_unchanged = [
        tuple(token.id for token in tokens) == pair
        for tokens, pair in zip(retokenized, pairs)
    ]
    assert tokenizer.stay_apart(*np.array(pairs).T).tolist() == is_unchanged
    assert 100 < is_unchanged.count(False)


def test_added_token_can_be_encoded_as_plain_text(library):
    encoded = bpe.ByteBpe(split_added_tokens=True).encode(pa.array(["<|endoftext|>"]))
    assert unpacked(encoded[0].as_py()) == reference_token_ids(
        library, "<|endoftext"
    ) + reference_token_ids(library, "|>")


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.ByteBpe(resolve_tokenizer_path("word_bpe_49k.json"))


def test_edge_case_rows_round_trip(spark, tokenizer, library):
    rows = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 200_000),
        (None, "twice"),
        (None, "twice"),
    ]
    encoded_df = bpe.encode(with_conflicting_columns(documents(spark, rows)), tokenizer)
    decoded_rows = bpe.decode(encoded_df, tokenizer).collect()
    assert len(decoded_rows) == len(rows)
    for row in decoded_rows:
        assert unpacked(row.ids) == reference_token_ids(library, row.text)
        assert (row.n_tokens, row.decoded, row.size) == (
            len(row.ids) // 4,
            row.text or "",
            "mine",
        )
    assert bpe.encode(documents(spark, []), tokenizer).collect() == []


def test_decoding_arbitrary_ids_matches_reference(spark, tokenizer, library):
    rng = random.Random(2)
    cases = [rng.choices(range(94, 256), k=8) for _ in range(2000)] + [
        [50_256, 99_999, 64],
        [],
    ]
    rows = [
        (doc_id, np.array(ids, "<u4").tobytes()) for doc_id, ids in enumerate(cases)
    ] + [(-1, None)]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids binary")
    results_by_id = collect_by_id(bpe.decode(encoded_df, tokenizer))
    assert results_by_id[-1].decoded == ""
    for doc_id, ids in enumerate(cases):
        assert results_by_id[doc_id].decoded == library.decode(
            ids, skip_special_tokens=False
        )


def test_round_trip_query_matches_reference(spark, small_dir, library):
    result_df = queries.token_round_trip(spark, small_dir)
    assert python_nodes(result_df) == ["ArrowEvalPython"]
    results_by_id = collect_by_id(result_df)
    for doc in queries.read_documents(spark, small_dir).collect():
        ids = np.array(reference_token_ids(library, doc.text), "<u4")
        digests = [
            hashlib.sha256(data).hexdigest() for data in (ids, doc.text.encode())
        ]
        assert list(results_by_id[doc.doc_id][1:]) == [len(ids), *digests]
