"""Find benchmark items inside documents by size-partitioned MinHash containment search.

An item's MinHash sketch is the set of its shingles with the smallest hashes.
Items are partitioned by size; the sketch of a size class is one shingle longer
than the number of shingles that a matching document may lack, so every
document that contains the required share of an item holds at least one
sketched shingle, however long it is. Documents are probed with the sketches
only; what is hit is verified on the complete shingle sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordmill.llm.common import small_side, stored, words_of
from recordmill.tables import read_table

SHINGLE_WORDS = 5
MIN_CONTAINMENT_PERCENT = 80
BROADCAST_ROWS = 1_000_000  # two numbers a row


def _shingles(df: DataFrame, keep: list[str], size: int) -> DataFrame:
    """One row per word position with the hash of the shingle that starts there.

    A text of fewer words has one shingle, its whole sequence: positions past
    the end are null and leave the hash unchanged.
    """
    words = df.select(*keep, F.explode(F.array(words_of(F.lower("text")))).alias("words"))
    last: Column = F.greatest(F.size("words") - size, F.lit(0))
    return (words.select(*keep, "words", F.posexplode("words").alias("at", "word"))
            .where(F.col("at") <= last)
            .select(*keep, F.xxhash64("word", *[F.get("words", F.col("at") + i) for i in range(1, size)])
                    .alias("shingle")))


def find_contained_items(documents: DataFrame, items: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         min_percent: int = MIN_CONTAINMENT_PERCENT) -> DataFrame:
    """One row per (doc_id, item_id) where the document holds ``min_percent`` of the item's distinct shingles.

    ``documents`` needs doc_id and text, ``items`` item_id and text; other
    columns are ignored. Letters are compared in lower case. An item of fewer
    words than a shingle matches only documents that consist of the same words.
    Null or blank texts match nothing, rows with a null id are left out, and
    rows that repeat an id count as one text with all their shingles. Returns
    doc_id, item_id, item_shingles, shared_shingles and containment (0 to 1).
    """
    docs = documents.select("doc_id", "text").where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    wanted = items.select("item_id", "text").where(F.col("item_id").isNotNull() & F.col("text").isNotNull())
    shingles = stored(_shingles(wanted, ["item_id"], shingle_words).distinct(), "item-shingles")
    sizes = shingles.groupBy("item_id").agg(F.count("*").alias("item_shingles"))
    # The largest size of the class sets the sketch length for all of its items.
    largest = F.pow(F.lit(2), F.length(F.bin("item_shingles"))) - 1
    sketch = F.floor(largest * (100 - min_percent) / 100) + 1
    # Shingles that several items share are hashed alike, so one probe serves all of them.
    ranked = (shingles.groupBy("item_id")
              .agg(F.sort_array(F.collect_list(F.struct(F.xxhash64(F.lit(1), "shingle").alias("rank"), "shingle")))
                   .alias("ranked"), F.count("*").alias("item_shingles"))
              .select("item_id", F.explode(F.slice("ranked", F.lit(1), sketch.cast("int"))).alias("probe")))
    probes = stored(ranked.select(F.col("probe.shingle").alias("shingle"), "item_id").distinct(), "item-sketches")
    hits = _shingles(docs, ["doc_id"], shingle_words).join(small_side(probes, BROADCAST_ROWS), "shingle")
    candidates = stored(hits.select("doc_id", "item_id").distinct(), "candidates")

    ids = stored(candidates.select("doc_id").distinct(), "candidate-documents")
    suspects = docs.join(small_side(ids, BROADCAST_ROWS), "doc_id", "left_semi")
    shared = (_shingles(suspects, ["doc_id"], shingle_words).join(small_side(shingles, BROADCAST_ROWS), "shingle")
              .groupBy("doc_id", "item_id").agg(F.count_distinct("shingle").alias("shared_shingles")))
    return (shared.join(candidates, ["doc_id", "item_id"], "left_semi").join(sizes, "item_id")
            .where(F.col("shared_shingles") * 100 >= F.col("item_shingles") * min_percent)
            .select("doc_id", "item_id", "item_shingles", "shared_shingles",
                    (F.col("shared_shingles") / F.col("item_shingles")).alias("containment")))


def remove_contaminated(documents: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents that contain no item, with all their columns; rows without doc_id or text stay."""
    leaks = stored(find_contained_items(documents, items, **options).select("doc_id").distinct(), "leaks")
    return documents.join(small_side(leaks, BROADCAST_ROWS), "doc_id", "left_anti").select(*documents.columns)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items occur in which documents."""
    return find_contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
