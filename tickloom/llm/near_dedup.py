"""Cluster near-duplicate documents by the Jaccard similarity of their shingle sets.

Locality-sensitive hashing (LSH) on min-max signatures assigns similar sets to the same buckets,
and every match is verified against the full sets. The result is equivalent to an all-pairs
comparison within each bucket, but takes fewer comparisons:

1. Identical sets are linked to one representative, and only the representative is bucketed.
2. The smallest set in each bucket (the pivot) is compared with the others. This connects clusters
   of near-duplicates in time linear in the cluster size.
3. In buckets that still span multiple components, documents that share too few shingles with other
   components to reach the threshold are pruned. This rules out documents that only have a passage
   in common.
4. Remaining documents outside a bucket's largest component are compared with the rest of the bucket.

Comparisons run in blocks of bounded size, so no task has to hold a whole bucket in memory.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm import arrays, frames
from tickloom.llm.components import connected_components
from tickloom.llm.frames import Materializer, with_group_aggregates
from tickloom.llm.minmax import SKETCH_SCHEMA, MinMaxHasher

SIMILARITY_PERCENT = 75
# Target number of shingles and bucket entries held in memory per comparison block.
BLOCK_ENTRIES = 1 << 20
# Enough blocks to balance the load. More would only add copies of the anchor rows.
BLOCKS_PER_CORE = 8


def find_near_duplicates(
    docs: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    hasher: MinMaxHasher = MinMaxHasher(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two documents match if the Jaccard similarity of their shingle sets, as a percentage, is at
    least ``percent``. ``component_id`` is the minimum ``doc_id`` in each connected component of
    matches, and that document is kept.

    Text that is null or has no words yields an empty set and never matches. Rows that share a
    ``doc_id`` are treated as one document with the matches of all its texts. A row with a null
    ``doc_id`` has no matches and no component, and is kept. Text is never truncated, other columns
    are ignored, and empty input produces an empty result.
    """
    sketches, components = _sketches_and_components(docs, percent, hasher)
    return _with_component(sketches.select("doc_id", "size"), components).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    hasher: MinMaxHasher = MinMaxHasher(),
) -> DataFrame:
    """Return the input rows that :func:`find_near_duplicates` marks as kept, with all columns.

    Rows are also deduplicated on ``doc_id`` and ``text``.
    """
    sketches, components = _sketches_and_components(docs, percent, hasher)
    if not sketches.groupBy("doc_id", "content").count().filter("count > 1").isEmpty():
        docs = docs.dropDuplicates(["doc_id", "text"])
    return docs.join(components, docs["doc_id"] == components["doc_id"], "left_anti")


def _sketches_and_components(
    docs: DataFrame, percent: int, hasher: MinMaxHasher
) -> tuple[DataFrame, DataFrame]:
    if not 0 < percent <= 100:
        raise ValueError("percent must lie between 1 and 100")
    texts = docs.select(
        F.col("doc_id").cast("long"), frames.sanitize_text().alias("text")
    )
    sketch_udf = frames.make_text_udf(
        texts, hasher.sketches, SKETCH_SCHEMA, slice_bytes=1 << 20
    )
    sketches = frames.store(
        frames.with_struct_fields(texts, sketch_udf("text")).drop("text")
    )
    valid_sketches = sketches.filter("size > 0 AND doc_id IS NOT NULL")
    exact_match_edges = with_group_aggregates(
        valid_sketches.select("doc_id", "content"),
        "content",
        "doc_id",
        other_id=F.min("doc_id"),
    ).select("doc_id", "other_id")

    with frames.scratch_tables(docs.sparkSession, "near_dedup") as store:
        members = store(_find_candidate_buckets(valid_sketches))
        shingle_sets = _FullSets.of(texts, members, hasher, percent, store)
        edges = store(
            shingle_sets.compare(
                members.filter("is_pivot"), members.filter("NOT is_pivot")
            )
        )
        components = connected_components(exact_match_edges.union(edges), store)

        candidates = store(
            _filter_multi_component_buckets(
                _with_component(members.filter("NOT is_pivot"), components)
            )
        )
        if not candidates.isEmpty():
            candidates = store(
                _filter_multi_component_buckets(
                    store(shingle_sets.within_reach(candidates))
                )
            )
        if not candidates.isEmpty():
            edges = shingle_sets.compare(_get_minority_members(candidates), candidates)
            components = _compose_merges(components, connected_components(edges, store))
        return sketches, frames.store(components)


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of each bucket with multiple distinct sets. The smallest set is the pivot."""
    banded = (
        sketches.groupBy("content")
        .agg(*(F.min(name).alias(name) for name in ("doc_id", "size", "buckets")))
        .select(F.explode("buckets").alias("bucket"), "doc_id", "size")
    )
    members = with_group_aggregates(banded, "bucket", "doc_id", having=F.count("*") > 1)
    members = with_group_aggregates(
        members, "bucket", "doc_id", pivot=F.min(F.struct("size", "doc_id"))
    )
    return members.select(
        "bucket",
        "doc_id",
        "size",
        F.col("doc_id").alias("component_id"),
        F.col("size").alias("shareable"),
        F.col("pivot.size").alias("least_size"),
        (F.struct("size", "doc_id") == F.col("pivot")).alias("is_pivot"),
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.drop("component_id").join(components, "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _has_multiple_components() -> Column:
    return F.min("component_id") < F.max("component_id")


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    return with_group_aggregates(
        members, "bucket", "doc_id", having=_has_multiple_components()
    )


def _get_minority_members(members: DataFrame) -> DataFrame:
    """Return the members that are not in their bucket's largest component."""
    largest_components = (
        members.groupBy("bucket", "component_id")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "component_id"))["component_id"].alias(
                "component_id"
            )
        )
    )
    return members.join(largest_components, ["bucket", "component_id"], "left_anti")


def _compose_merges(components: DataFrame, new_merges: DataFrame) -> DataFrame:
    """Apply the component-level ``new_merges`` to the document assignments in ``components``."""
    remapped = components.join(
        new_merges.toDF("component_id", "target"), "component_id", "left"
    )
    return new_merges.union(
        remapped.select("doc_id", F.coalesce("target", "component_id"))
    )


def _meets_jaccard_threshold(intersection_size, size, other_size, percent: int):
    """Return whether the given intersection and set sizes meet the Jaccard threshold ``percent``."""
    return (100 + percent) * intersection_size >= percent * (size + other_size)


@dataclass(frozen=True)
class _FullSets:
    """Materialized shingle sets of documents that share a bucket, used to prune and verify candidates.

    A member row has ``bucket``, ``doc_id``, ``size``, ``component_id`` and ``shareable``, an upper
    bound on the number of shingles it can share with a document in another component.
    """

    rows: DataFrame
    blocks: int
    percent: int

    @classmethod
    def of(
        cls,
        texts: DataFrame,
        members: DataFrame,
        hasher: MinMaxHasher,
        percent: int,
        store: Materializer,
    ) -> "_FullSets":
        entry_count = (F.max("size") + F.count("*")).alias("entries")
        candidate_docs = store(members.groupBy("doc_id").agg(entry_count))
        shingles_udf = frames.make_text_udf(
            texts,
            lambda batch: arrays.to_list_array(*hasher.shingle_sets(batch)),
            "array<long>",
        )
        candidate_texts = texts.join(candidate_docs, "doc_id", "left_semi").distinct()
        shingles_df = store(
            candidate_texts.select("doc_id", shingles_udf("text").alias("shingles"))
        )
        total_entries = candidate_docs.agg(F.sum("entries")).first()[0] or 0
        num_cores = texts.sparkSession.sparkContext.defaultParallelism
        num_tasks = min(
            frames.get_shuffle_partitions(texts), BLOCKS_PER_CORE * num_cores
        )
        return cls(
            shingles_df,
            num_tasks * (total_entries // (num_tasks * BLOCK_ENTRIES) + 1),
            percent,
        )

    def compare(self, anchors: DataFrame, members: DataFrame) -> DataFrame:
        """Return enough edges between components to connect each anchor to the matches in its buckets.

        Each member is hashed to one block, and each anchor is replicated once to every block that
        holds members of its buckets. Blocks are encoded as bitmasks, one per block group
        (``shelf``), so a large bucket needs only a few rows.
        """
        block_id = F.pmod(F.xxhash64("doc_id"), self.blocks).cast("int")
        assigned_members = members.withColumn(
            "shelf", F.floor(block_id / frames.NUM_SALTS).cast("int")
        )
        block_mask = frames.salt_mask(block_id % frames.NUM_SALTS)
        bucket_masks = assigned_members.groupBy("bucket", "shelf").agg(
            block_mask.alias("blocks")
        )

        def build_entries(df: DataFrame, mask: Column, is_anchor: bool) -> DataFrame:
            return df.groupBy("doc_id", "component_id", "shelf").agg(
                F.lit(is_anchor).alias("is_anchor"),
                mask.alias("blocks"),
                F.max("shareable").alias("shareable"),
                F.collect_list("bucket").alias("buckets"),
            )

        return (
            build_entries(assigned_members, block_mask, is_anchor=False)
            .union(
                build_entries(
                    anchors.join(bucket_masks, "bucket"),
                    F.bit_or("blocks"),
                    is_anchor=True,
                )
            )
            .join(self.rows, "doc_id")
            .withColumn("place", frames.explode_salt_mask(F.col("blocks")))
            .withColumn("block", F.col("shelf") * frames.NUM_SALTS + F.col("place"))
            .repartitionById(
                min(self.blocks, frames.get_shuffle_partitions(members)), "block"
            )
            .sortWithinPartitions("block", "is_anchor")
            .mapInArrow(
                partial(_verify_candidates, percent=self.percent),
                "doc_id long, other_id long",
            )
        )

    def within_reach(self, members: DataFrame) -> DataFrame:
        """Return the members that share enough shingles with other components to possibly match one."""
        shingles = (
            members.select("doc_id", "component_id")
            .distinct()
            .join(self.rows, "doc_id")
            .select("doc_id", "component_id", F.explode("shingles").alias("shingle"))
        )
        shared_counts = (
            with_group_aggregates(
                shingles, "shingle", "doc_id", having=_has_multiple_components()
            )
            .groupBy("doc_id")
            .agg(F.count("*").alias("shareable"))
        )
        max_overlap = F.col("shareable")
        best_case_size = F.greatest("shareable", "least_size")
        with_counts = members.drop("shareable").join(shared_counts, "doc_id")
        return with_counts.filter(
            _meets_jaccard_threshold(
                max_overlap, F.col("size"), best_case_size, self.percent
            )
        )


class _BlockEntry(NamedTuple):
    block: int
    is_anchor: bool
    component_id: int
    shareable: int
    buckets: np.ndarray
    shingles: np.ndarray


def _iter_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[_BlockEntry]:
    for batch in batches:
        scalar_cols = [batch[name].to_pylist() for name in _BlockEntry._fields[:4]]
        list_cols = [
            arrays.flatten_lists(batch[name]) for name in _BlockEntry._fields[4:]
        ]
        yield from map(
            _BlockEntry,
            *scalar_cols,
            *(np.split(values, offsets[1:-1]) for values, offsets in list_cols),
        )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    for _, block_entries in groupby(_iter_entries(batches), lambda entry: entry.block):
        edges = np.array(
            list(_find_links_in_block(block_entries, percent)), np.int64
        ).reshape(-1, 2)
        yield pa.record_batch({"doc_id": edges[:, 0], "other_id": edges[:, 1]})


def _find_links_in_block(
    entries: Iterator[_BlockEntry], percent: int
) -> Iterator[tuple[int, int]]:
    """Index the block's members by bucket, then stream the anchors and merge matches with union-find.

    Members must precede anchors in ``entries``.
    """
    members: list[_BlockEntry] = []
    indices_by_bucket = defaultdict(list)
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parent
        return node

    for entry in entries:
        if not entry.is_anchor:
            for bucket in entry.buckets.tolist():
                indices_by_bucket[bucket].append(len(members))
            members.append(entry)
            continue
        for index in set().union(
            *(indices_by_bucket.get(bucket, ()) for bucket in entry.buckets.tolist())
        ):
            candidate = members[index]
            min_root, max_root = sorted(
                (find_root(entry.component_id), find_root(candidate.component_id))
            )
            if min_root != max_root and _is_near_duplicate(entry, candidate, percent):
                parents[max_root] = min_root
    for node in list(parents):
        yield node, find_root(node)


def _is_near_duplicate(left: _BlockEntry, right: _BlockEntry, percent: int) -> bool:
    sizes = len(left.shingles), len(right.shingles)
    if not _meets_jaccard_threshold(
        min(left.shareable, right.shareable), *sizes, percent
    ):
        return False
    aligned_shingles = left.shingles.take(
        left.shingles.searchsorted(right.shingles), mode="clip"
    )
    return _meets_jaccard_threshold(
        np.count_nonzero(aligned_shingles == right.shingles), *sizes, percent
    )
