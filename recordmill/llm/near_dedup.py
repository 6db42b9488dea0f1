"""Group near-duplicate texts with circulant MinHash signatures and exact Jaccard verification.

Two permutations give the whole signature: the first scatters a text's shingles
over a table of ranks, the second is that table, and coordinate k is the lowest
rank after shifting the table by k places. Equal runs of coordinates (bands)
only propose groups. Whether two texts are linked is decided on their complete
shingle sets, inside each proposed group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordmill.llm.common import Words, mix, rolling_hash, small_side, stored, text_chunks
from recordmill.operators.components import connected_components
from recordmill.tables import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 85
# A pair at the threshold shares none of the bands with a chance of about 3 in a million.
BANDS, BAND_ROWS = 40, 8
RANK_BITS = 20
BROADCAST_ROWS = 500_000  # about 130 bytes a row in memory
GROUP_SHINGLES = 2_000_000  # a proposed group with more is compared in blocks
PIVOT_BYTES = 32 << 20


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct shingles; a text of fewer words has one, its whole sequence."""
    words = Words(texts, lower=True)
    hashes = words.hashes()
    rolled = rolling_hash(hashes, size) if len(hashes) >= size else hashes
    out = []
    for start, end in zip(words.starts[:-1].tolist(), words.starts[1:].tolist()):
        if end - start >= size:
            out.append(np.unique(rolled[start:end - size + 1]))
        elif end > start:
            out.append(np.array([xxhash.xxh64_intdigest(hashes[start:end].tobytes())], np.uint64))
        else:
            out.append(np.empty(0, np.uint64))
    return out


@lru_cache(maxsize=1)
def _shifted_ranks() -> np.ndarray:
    """Row x holds the ranks that position x has under each shift of the permutation."""
    ranks = np.random.default_rng(20_240_229).permutation(1 << RANK_BITS).astype(np.int32)
    coordinates = BANDS * BAND_ROWS
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[:coordinates - 1]]), coordinates)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The lowest rank of the set for each shift."""
    places, table = (shingles >> np.uint64(64 - RANK_BITS)).astype(np.int64), _shifted_ranks()
    parts = [table[places[i:i + 512]].min(axis=0) for i in range(0, len(places), 512)]
    return np.minimum.reduce(parts)


def _signatures(df: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = np.arange(BANDS, dtype=np.uint64)
        for batch in text_chunks(batches):
            sets = shingle_sets(batch.column("text"))
            prints = [xxhash.xxh128_digest(s.tobytes()) for s in sets]
            filled = [s for s in sets if len(s)]
            bands = np.empty((len(sets), BANDS), np.int64)
            if filled:
                rows = np.stack([signature(s) for s in filled]).astype(np.uint64).reshape(-1, BAND_ROWS)
                keys = np.tile(numbers, len(filled))
                for column in rows.T:
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
                bands[[len(s) > 0 for s in sets]] = keys.reshape(-1, BANDS).view(np.int64)
            edges = np.arange(0, len(sets) * BANDS + 1, BANDS, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(prints, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(edges), pa.array(bands.ravel()))],
                ["doc_id", "n_shingles", "print", "bands"])

    return df.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, print binary, bands array<long>")


def link_sets(nodes: list[int], sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the smallest node of its component under links of at least ``percent`` Jaccard similarity.

    One set after another is compared with all others, from the smallest
    component first. As soon as the sets not yet compared are all connected, no
    further comparison can change the components.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    distinct, flat = np.unique(np.concatenate(sets), return_inverse=True)
    component = np.array(nodes, np.int64)
    open_ = np.ones(len(sets), bool)
    while True:
        rest = np.flatnonzero(open_)
        _, label, count = np.unique(component[rest], return_inverse=True, return_counts=True)
        if len(count) < 2:
            return component
        pivot = rest[count[label].argmin()]
        mark = np.zeros(len(distinct), np.int32)
        mark[flat[starts[pivot]:starts[pivot] + sizes[pivot]]] = 1
        shared = np.add.reduceat(mark[flat], starts)
        linked = component[100 * shared >= percent * (sizes + sizes[pivot] - shared)]
        component[np.isin(component, linked)] = linked.min()
        open_[pivot] = False


def _link_small(sets: DataFrame, percent: int) -> DataFrame:
    """Components inside proposed groups that fit one task."""
    def run(group: pa.Table) -> pa.Table:
        nodes = group["doc_id"].to_pylist()
        found = link_sets(nodes, [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()], percent)
        return pa.table({"node": pa.array(nodes, pa.int64()), "component": pa.array(found)})

    return sets.groupBy("group").applyInArrow(run, "node long, component long")


def _link_large(sets: DataFrame, percent: int, pivot_bytes: int = PIVOT_BYTES) -> DataFrame:
    """The same for groups of any size: a few sets a round are compared with all sets of their groups, block by block."""
    labels = stored(sets.select("group", "doc_id", F.col("doc_id").alias("component")), "labels")
    done = stored(labels.select("doc_id").limit(0), "compared")
    while True:
        rest = labels.join(done, "doc_id", "left_anti")
        size = rest.groupBy("group", "component").agg(F.count("*").alias("size"))
        split = size.groupBy("group").agg(F.count("*").alias("parts")).where("parts > 1").select("group")
        waiting = rest.join(split, "group", "left_semi").join(size, ["group", "component"])
        queue = waiting.join(sets.select("doc_id", F.octet_length("shingles").alias("bytes")), "doc_id")
        first = queue.orderBy("size", "doc_id").limit(1024).select("doc_id", "bytes").collect()
        if not first:
            return labels.select(F.col("doc_id").alias("node"), "component")
        total, chosen = 0, []
        for row in first:  # one pivot at least
            total += row["bytes"]
            if chosen and total > pivot_bytes:
                break
            chosen.append(row["doc_id"])
        pivots = {}
        for row in sets.where(F.col("doc_id").isin(chosen)).collect():
            pivots.setdefault(row["group"], []).append((row["doc_id"], np.frombuffer(row["shingles"], np.uint64)))

        def compare(batches: Iterator[pa.RecordBatch], pivots: dict = pivots) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = []
                for group, doc, raw in zip(*[batch.column(c).to_pylist() for c in ("group", "doc_id", "shingles")]):
                    own = np.frombuffer(raw, np.uint64)
                    for pivot, other in pivots.get(group, []):
                        shared = len(np.intersect1d(own, other, assume_unique=True))
                        if 100 * shared >= percent * (len(own) + len(other) - shared):
                            found.append((doc, pivot))
                yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["a", "b"])

        links = sets.mapInArrow(compare, "a long, b long")
        known = labels.select("doc_id", "component")
        merged = stored(connected_components(links.union(known)), "components")
        labels = stored(labels.select("group", "doc_id").join(
            merged.select(F.col("node").alias("doc_id"), "component"), "doc_id").select("group", "doc_id", "component"), "labels")
        spark = sets.sparkSession
        done = stored(done.union(spark.createDataFrame([(d,) for d in chosen], "doc_id long")), "compared")


def group_near_duplicates(df: DataFrame, percent: int = MIN_SIMILARITY_PERCENT,
                          group_shingles: int = GROUP_SHINGLES) -> DataFrame:
    """One row per row of ``df`` (columns doc_id, text): doc_id, n_shingles, component_id and kept.

    Two texts are linked if the Jaccard similarity of their sets of distinct
    five-word shingles, in lower-case letters, is ``percent`` or more;
    ``component_id`` is the smallest doc_id reachable over links. Null and blank
    texts have no shingles and stay alone. Rows that repeat a doc_id are one
    document with the links of all its texts. Rows with a null doc_id are kept
    and never linked. Other columns are ignored.
    """
    signed = stored(_signatures(df.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))), "signatures")
    linkable = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    # Equal sets are one node, named by the smallest doc_id.
    nodes = stored(linkable.groupBy("print").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")), "nodes")
    first = linkable.join(small_side(nodes.select("print", F.col("node").alias("doc_id")), BROADCAST_ROWS),
                          ["print", "doc_id"], "left_semi")
    banded = first.select("doc_id", F.explode("bands").alias("band"))
    buckets = stored(banded.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                     .where("low < high").select("band", "low"), "buckets")
    proposed = banded.join(small_side(buckets, BROADCAST_ROWS), "band").where("doc_id > low").select("doc_id", "low").distinct()
    groups = stored(connected_components(proposed).select(F.col("node").alias("doc_id"), F.col("component").alias("group")),
                    "proposed-groups")

    chosen = first.select("doc_id", "print", "n_shingles").join(small_side(groups, BROADCAST_ROWS), "doc_id")
    sizes = chosen.groupBy("group").agg(F.sum("n_shingles").alias("total"))
    members = stored(groups.join(sizes, "group").select("doc_id", "group", (F.col("total") > group_shingles).alias("large")), "members")

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            sets = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("doc_id", "group", "large")] + [sets],
                                             ["doc_id", "group", "large", "shingles"])

    texts = df.where("text IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sets = texts.join(small_side(members, BROADCAST_ROWS), "doc_id").select("doc_id", "group", "large", "text") \
        .mapInArrow(read_sets, "doc_id long, group long, large boolean, shingles binary").where(F.octet_length("shingles") > 0)
    linked = _link_small(sets.where(~F.col("large")), percent)
    if members.where("large").limit(1).count():
        linked = linked.union(_link_large(stored(sets.where("large"), "large-groups"), percent))
    linked = linked.groupBy("node").agg(F.min("component").alias("component"))

    # Only sets with copies or links need a lookup; all other documents are their own component.
    joined = nodes.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    found = stored(joined.where("copies > 1 OR component < node").select("print", "component"), "components")
    component = F.when(F.col("doc_id").isNotNull(), F.least("component", "doc_id"))
    return (signed.select("doc_id", "n_shingles", "print").join(small_side(found, BROADCAST_ROWS), "print", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(df: DataFrame, **options) -> DataFrame:
    """One document of each group, the one with the smallest doc_id, with all its columns.

    Of rows that repeat the doc_id of a kept document one stays; rows with a null doc_id all stay.
    """
    grouped = stored(group_near_duplicates(df, **options).select("doc_id", "kept"), "kept")
    counted = grouped.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.bool_and("kept").alias("kept"), F.count("*").alias("rows"))
    changed = stored(counted.where("NOT kept OR rows > 1").select("doc_id", "kept"), "dropped")
    rest = df.join(small_side(changed.select("doc_id"), BROADCAST_ROWS), "doc_id", "left_anti").select(*df.columns)
    repeated = df.join(small_side(changed.where("kept").select("doc_id"), BROADCAST_ROWS), "doc_id", "left_semi")
    return rest.unionByName(repeated.select(*df.columns).dropDuplicates(["doc_id"]))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return group_near_duplicates(read_table(spark, folder, "documents"))
