"""Helpers shared by the text operators: stored stage results, size-checked broadcasts, words as arrays."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordmill.session import job_folder

WORD = "[^\\x20\\x09-\\x0D]+"
SPACES = "[\\x20\\x09-\\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later stages start from files that every executor can read again after a
    loss, and Spark knows the table's size when it plans a join with it.
    """
    path = job_folder(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark a stored join side for broadcast if it has at most ``max_rows`` rows; else leave it to the planner."""
    return F.broadcast(df) if df.count() <= max_rows else df


def words_of(text: Column) -> Column:
    """The words of a text column as an array; empty for null or blank texts."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES))


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds about ``max_bytes`` of text (one row at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // max_bytes
        edges = np.flatnonzero(np.diff(block, prepend=-1)).tolist() + [batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()  # or each worker keeps the most that any batch took


class Words:
    """The white-space separated words of a batch of texts, as flat arrays.

    ``starts[i]:starts[i + 1]`` are the positions of text i; ``codes`` index the
    distinct words in ``vocabulary`` (an Arrow string array).
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = pc.ascii_trim_whitespace(pc.fill_null(texts, ""))
        if lower:
            texts = pc.ascii_lower(texts)
        blank = pc.equal(texts, "")
        lists = pc.ascii_split_whitespace(pc.if_else(blank, pa.scalar(None, texts.type), texts))
        counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        self.starts = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        encoded = lists.flatten().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy(zero_copy_only=False)

    def vocabulary_hashes(self) -> np.ndarray:
        """A 64-bit hash of every distinct word."""
        return np.fromiter((xxhash.xxh64_intdigest(w) for w in self.vocabulary.to_pylist()), np.uint64,
                           len(self.vocabulary))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, in text order."""
        table = self.vocabulary_hashes()
        return table[self.codes] if len(table) else np.empty(0, np.uint64)


def rolling_hash(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words that start at each position (positions near the end are partial)."""
    out, step = word_hashes.copy(), np.uint64(0x9E3779B97F4A7C15)
    for shift in range(1, size):
        out[:-shift] = (out[:-shift] ^ (out[:-shift] >> np.uint64(29))) * step + word_hashes[shift:]
        out[len(out) - shift:] *= step
    return mix(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit hashes so that every bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
