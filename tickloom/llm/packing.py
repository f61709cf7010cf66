"""Pack tokenised documents into training sequences with minimal padding.

Documents are tokenised once, split into chunks no longer than one sequence, and stored. Spark
builds a histogram of chunk lengths, a packing plan is computed from it, and each chunk is assigned
a slot by its rank among chunks of the same length. Frequent lengths are ranked in many small groups
to avoid skew.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm import arrays, frames, packing_plan
from tickloom.llm.bpe import ID_TYPE, ByteBpe
from tickloom.llm.packing_plan import Slots

SEQUENCE_TOKENS = 1024
MAX_PADDING = 8
# Group size scales with the input, so there are at most this many rank groups plus one per length.
RANK_GROUPS = 1 << 18
_MIN_GROUP_SIZE = 200

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOTS_SCHEMA = ", ".join(f"{name} long" for name in Slots._fields)


def pack(
    docs: DataFrame,
    tokenizer: ByteBpe,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    max_padding: int = MAX_PADDING,
) -> DataFrame:
    """Return one row per document chunk, with its position in a sequence of ``capacity`` tokens.

    The output columns are ``doc_id``, ``start`` (token offset within the document), ``length``,
    ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset``. Every document ends with ``end_id``.
    It is split at each multiple of ``capacity``, and once more only if its last chunk fits no
    sequence with at most ``max_padding`` unused tokens. Only the last sequence may exceed that
    limit. Setting ``max_padding=capacity`` disables the extra splits.

    A null or empty text becomes the single token ``end_id``. All rows are packed, including
    duplicates and rows with a null ``doc_id``. Other columns are ignored, and empty input returns
    an empty DataFrame. The result does not depend on the order or partitioning of the input.
    """
    if capacity < 1:
        raise ValueError("a sequence needs room for at least one token")
    spark = docs.sparkSession
    texts = docs.select(
        F.col("doc_id").cast("long"), frames.sanitize_text().alias("text")
    )
    split = partial(
        _tokenize_and_split, tokenizer=tokenizer, capacity=capacity, end_id=end_id
    )
    chunk_hash = F.xxhash64("doc_id", "start", "ids")
    chunks = frames.store(
        frames.map_batches(texts, split, _PIECES_SCHEMA).withColumn("draw", chunk_hash)
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in chunks.groupBy("length").count().collect():
        histogram[length] = count
    plan = pd.DataFrame(
        packing_plan.plan_packing(histogram, max_padding), columns=Slots._fields
    )
    slots = F.broadcast(
        spark.createDataFrame(pa.table(plan.astype("int64")), _SLOTS_SCHEMA)
    )

    idx = F.col("rank") - F.col("first_rank")
    per_seq = F.col("in_a_row")
    position = (
        F.col("position")
        + _div(idx, per_seq) * capacity
        + idx % per_seq * F.col("length")
    )
    assigned_chunks = (
        _rank_within_length(chunks, histogram)
        .join(slots, "length")
        .where("first_rank <= rank AND rank < end_rank")
        .withColumn("position", position)
    )
    return _split_at_sequence_boundaries(assigned_chunks, capacity)


def assemble_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate the chunks from :func:`pack` into one row per sequence.

    The output columns are ``sequence_id``, ``n_tokens``, ``segments`` and ``ids``. ``segments``
    lists the chunks in order, for building attention masks. ``ids`` is padded to ``capacity``
    unless ``n_tokens`` is a power of two.
    """
    segment = F.struct("offset", "length", "doc_id", "start", "ids")
    sequences = (
        chunks.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(segment)).alias("parts"),
        )
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.transform("parts", lambda chunk: chunk.dropFields("ids")).alias("segments"),
        F.rpad(
            token_ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding
        ).alias("ids"),
    )


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], tokenizer: ByteBpe, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in arrays.text_slices(batch["text"], 8 << 20):
            token_bytes, offsets = arrays.flatten_bytes(
                tokenizer.encode(batch["text"][row_slice])
            )
            offsets = offsets // ID_TYPE.itemsize
            ids = np.insert(token_bytes.view(ID_TYPE), offsets[1:], end_id)
            doc_tokens = np.diff(offsets) + 1
            chunk_counts = -(-doc_tokens // capacity)
            doc_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
            start = (
                arrays.concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
                * capacity
            )
            length = np.minimum(doc_tokens[doc_indices] - start, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": arrays.to_binary_array(
                        ids, arrays.lengths_to_offsets(length)
                    ),
                }
            )


def _rank_within_length(chunks: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add a zero-based ``rank`` per chunk length, salting frequent lengths to avoid skew."""
    group_size = max(_MIN_GROUP_SIZE, int(histogram.sum()) // RANK_GROUPS + 1)
    groups_by_length = frames.long_array_literal((histogram // group_size + 1).tolist())
    salted = chunks.withColumn(
        "part", F.pmod("draw", groups_by_length[F.col("length")])
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("part"))
    rank_offsets = (
        salted.groupBy("length", "part")
        .count()
        .select("length", "part", (running_count - F.col("count")).alias("earlier"))
    )
    window = Window.partitionBy("length", "part").orderBy(
        "draw", "doc_id", "start", "doc_tokens"
    )
    return salted.join(F.broadcast(rank_offsets), ["length", "part"]).withColumn(
        "rank", F.col("earlier") + F.row_number().over(window) - 1
    )


def _split_at_sequence_boundaries(chunks: DataFrame, capacity: int) -> DataFrame:
    head_length = F.least("length", capacity - F.col("position") % capacity)
    splits = F.array(
        F.struct(F.lit(0).cast("long").alias("skipped"), head_length.alias("taken")),
        F.struct(
            head_length.alias("skipped"), (F.col("length") - head_length).alias("taken")
        ),
    )
    offset = F.col("skipped")
    length = F.col("taken")
    width = ID_TYPE.itemsize
    position = F.col("position") + offset
    return (
        chunks.select("*", F.inline(splits))
        .where(length > 0)
        .select(
            "doc_id",
            (F.col("start") + offset).alias("start"),
            length.alias("length"),
            F.substr(
                "ids", (offset * width + 1).cast("int"), (length * width).cast("int")
            ).alias("ids"),
            "doc_tokens",
            _div(position, capacity).alias("sequence_id"),
            (position % capacity).alias("offset"),
        )
    )
