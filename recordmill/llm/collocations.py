"""Find phrases whose words occur together more often than their parts suggest.

Every task counts the word sequences of its texts, its shard, and builds count
transducers from them: deterministic acyclic automata whose paths are sorted word
sequences and whose weights are counts. Each transducer holds one range of
prefixes, so that the transducers of a range from all shards meet in one task,
where their union adds up the weights. The parts of a phrase are then looked up by
running them through the transducer of their range.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordmill.llm.common import mix, stored, text_chunks
from recordmill.tables import read_table

BREAKS = "[.,;:!?\\x0A-\\x0D]+"
SHARD_WORDS = 2_000_000  # words of a language that a task counts before it passes them on
RANGE_BYTES = 16 << 20  # text per prefix range; a range is merged in memory
MERGED_PATHS = 2_000_000  # paths of waiting transducers that trigger a union
TRANSDUCER = "part int, lang string, total long, words binary, labels binary, fans binary, weights binary"


def order_keys(paths: np.ndarray, size: int) -> np.ndarray:
    """One integer per path of three labels below ``size``, in the order of the paths."""
    first, second, third = paths.astype(np.int64)
    pairs = first * size + second
    if size >= 1 << 21:  # three labels do not fit into 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1].astype(np.int64)
    return pairs * size + third


def add_up(paths: np.ndarray, weights: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct paths with the sums of their weights."""
    keys = order_keys(paths, size)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return paths[:, order[starts]], np.add.reduceat(weights[order], starts) if len(starts) else weights[:0]


class CountTransducer:
    """Word sequences of one to three words and their counts, as an acyclic automaton.

    A state is a prefix. ``labels[d]`` holds the arcs that leave the states of depth
    d, sorted; ``fans[d]`` tells how many arcs leave the state that each of them leads
    to. A label is the word's position in ``words`` plus one; 0 ends a sequence.
    """

    def __init__(self, words: pa.Array, labels: list[np.ndarray], fans: list[np.ndarray], weights: np.ndarray):
        self.words, self.labels, self.fans, self.weights = words, labels, fans, weights

    @classmethod
    def build(cls, words: pa.Array, paths: np.ndarray, weights: np.ndarray) -> CountTransducer:
        """From sorted distinct paths: each adds the states and arcs that the one before it lacks.

        ``words`` may hold more than the paths use; only those used are kept.
        """
        used = np.zeros(len(words) + 1, bool)
        used[paths.ravel()] = True
        used[0] = True
        paths = (np.cumsum(used) - 1).astype(np.int32)[paths]
        first = np.diff(paths[0], prepend=-1) != 0
        second = first | (np.diff(paths[1], prepend=-1) != 0)
        ends = [np.flatnonzero(second), np.arange(paths.shape[1])]
        fans = [np.diff(np.append(np.searchsorted(ends[0], np.flatnonzero(first)), len(ends[0]))),
                np.diff(np.append(ends[0], paths.shape[1]))]
        return cls(words.filter(pa.array(used[1:])), [paths[0][first], paths[1][second], paths[2]],
                   [f.astype(np.int32) for f in fans], weights)

    def paths(self) -> np.ndarray:
        """All paths as three rows of labels."""
        first = np.repeat(np.repeat(self.labels[0], self.fans[0]), self.fans[1])
        return np.stack([first, np.repeat(self.labels[1], self.fans[1]), self.labels[2]])

    @classmethod
    def union(cls, parts: list[CountTransducer]) -> CountTransducer:
        """One transducer with the summed weights of several."""
        if len(parts) == 1:
            return parts[0]
        coded = pa.concat_arrays([p.words for p in parts]).dictionary_encode()
        order = pc.sort_indices(coded.dictionary).to_numpy()
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(1, len(order) + 1)
        merged = rank[coded.indices.to_numpy()]
        edges = np.cumsum([0] + [len(p.words) for p in parts])
        paths = np.concatenate([np.concatenate([[0], merged[a:b]]).astype(np.int32)[p.paths()]
                                for p, a, b in zip(parts, edges, edges[1:])], axis=1)
        paths, weights = add_up(paths, np.concatenate([p.weights for p in parts]), len(order) + 1)
        return cls.build(coded.dictionary.take(pa.array(order)), paths, weights)

    def frequent(self, least: int) -> CountTransducer:
        """The sequences that occur ``least`` times or more; those of two words get the sum over what follows them.

        In: single words, and sequences of two words by the word that follows or 0.
        """
        paths, weights = self.paths(), self.weights
        pairs = paths[:, paths[1] > 0]
        pairs[2] = 0
        triples = paths[2] > 0
        single = paths[1] == 0
        pairs, pair_weights = add_up(pairs, weights[paths[1] > 0], len(self.words) + 1)
        paths = np.concatenate([paths[:, single], pairs, paths[:, triples]], axis=1)
        weights = np.concatenate([weights[single], pair_weights, weights[triples]])
        kept = weights >= least
        return self.build(self.words, *add_up(paths[:, kept], weights[kept], len(self.words) + 1))

    def compose(self, phrases: list[str]) -> np.ndarray:
        """The weight of each space-joined phrase; 0 for phrases that the transducer does not accept."""
        steps = [p.split(" ") for p in phrases]
        flat = pc.index_in(pa.array([w for s in steps for w in s], pa.string()), self.words)
        labels = pc.fill_null(pc.add(flat, 1), -1).to_numpy(zero_copy_only=False)
        paths = np.zeros((3, len(phrases)), np.int64)
        row = np.repeat(np.arange(len(steps)), [len(s) for s in steps])
        depth = np.concatenate([np.arange(len(s)) for s in steps]) if steps else row
        paths[depth, row] = labels
        known = (paths >= 0).all(axis=0)
        both = np.concatenate([self.paths(), np.where(known, paths, 0)], axis=1)
        keys = order_keys(both, len(self.words) + 1)
        own, asked = keys[:len(self.weights)], keys[len(self.weights):]
        place = np.searchsorted(own, asked)
        place[place == len(own)] = 0
        hit = known & (own[place] == asked) if len(own) else np.zeros(len(phrases), bool)
        return np.where(hit, self.weights[place] if len(own) else 0, 0)

    def texts(self) -> list[str]:
        """The space-joined words of every path."""
        words = np.array([""] + self.words.to_pylist(), object)
        return [" ".join(w for w in path if w) for path in zip(*words[self.paths()])]

    def row(self, part: int, lang: str, total: int = 0) -> tuple:
        """The transducer as a table row."""
        sizes = np.array([len(x) for x in self.labels], np.int32)
        table = pa.record_batch([self.words], ["words"])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write_batch(table)
        return (part, lang, total, sink.getvalue().to_pybytes(), np.concatenate([sizes, *self.labels]).astype(np.int32).tobytes(),
                np.concatenate(self.fans).astype(np.int32).tobytes(), self.weights.astype(np.int64).tobytes())

    @classmethod
    def from_row(cls, row: dict) -> CountTransducer:
        """Read a table row back."""
        words = pa.ipc.open_stream(row["words"]).read_all()["words"].combine_chunks()
        labels, fans = np.frombuffer(row["labels"], np.int32), np.frombuffer(row["fans"], np.int32)
        a, b, _ = labels[:3]
        return cls(words, np.split(labels[3:], [a, a + b]), np.split(fans, [a]), np.frombuffer(row["weights"], np.int64))


def word_hashes(words: list[str]) -> np.ndarray:
    """A 64-bit hash of every word, with 0 for label 0 in front."""
    return np.fromiter((0, *(xxhash.xxh64_intdigest(w) for w in words)), np.uint64, len(words) + 1)


def prefix_range(first: np.ndarray, second: np.ndarray, ranges: int) -> np.ndarray:
    """The range of sequences by the hashes of their first two words (0: no second word).

    Two words, because a single word may begin a large share of all sequences.
    """
    return (mix(first * np.uint64(0x9E3779B97F4A7C15) + second) % np.uint64(ranges)).astype(np.int32)


def _coded_words(texts: pa.Array) -> pa.DictionaryArray:
    """All words of some texts in one array, with a '.' after every piece."""
    texts = pc.binary_join_element_wise(pc.ascii_lower(pc.fill_null(texts, "")), "", ".")
    texts = pc.ascii_trim_whitespace(pc.replace_substring_regex(texts, BREAKS, " . "))
    return pc.ascii_split_whitespace(texts).flatten().dictionary_encode()


def shard_transducers(lang: str, chunks: list[pa.DictionaryArray], ranges: int) -> pa.RecordBatch:
    """Count the word sequences of a shard and build one transducer for each prefix range that occurs."""
    coded = pa.concat_arrays([c.dictionary for c in chunks]).dictionary_encode()
    names = coded.dictionary
    order = pc.sort_indices(names).to_numpy()
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(1, len(order) + 1)
    rank[pc.index(names, ".").as_py()] = 0
    merged = rank[coded.indices.to_numpy()]
    edges = np.cumsum([0] + [len(c.dictionary) for c in chunks])
    labels = np.concatenate([merged[a:b][c.indices.to_numpy()] for c, a, b in zip(chunks, edges, edges[1:])] + [np.zeros(2, np.int32)])
    words = names.take(pa.array(order))
    size = len(order) + 1
    at = np.flatnonzero((labels[:-2] > 0) & (labels[1:-1] > 0))
    paths, weights = add_up(np.stack([labels[at], labels[at + 1], labels[at + 2]]), np.ones(len(at), np.int64), size)
    counts = np.bincount(labels, minlength=size)
    counts[0] = 0
    single = np.flatnonzero(counts)
    singles = np.zeros((3, len(single)), np.int32)
    singles[0] = single
    paths, weights = np.concatenate([singles, paths], axis=1), np.concatenate([counts[single], weights])
    hashes = word_hashes(words.to_pylist())
    part = prefix_range(hashes[paths[0]], hashes[paths[1]], ranges)
    # By range, then in the order of the paths.
    keys = order_keys(paths, size)
    order = np.lexsort((keys, part))
    part = part[order]
    starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist() + [len(part)]
    rows = []
    for a, b in zip(starts, starts[1:]):
        own = order[a:b]
        rows.append(CountTransducer.build(words, paths[:, own], weights[own]).row(int(part[a]), lang))
    return _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int32(), pa.string(), pa.int64(), *[pa.binary()] * 4]
    columns = zip(*rows) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)],
                                      ["part", "lang", "total", "words", "labels", "fans", "weights"])


def count_sequences(df: DataFrame, ranges: int, least: int) -> DataFrame:
    """Transducers of all sequences of one to three words that occur ``least`` times in a language.

    One row per prefix range and language; ``total`` adds up its single words, rare ones included.
    """
    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, words = defaultdict(list), defaultdict(int)
        for batch in text_chunks(batches):
            for lang in pc.unique(batch.column("lang")).to_pylist():
                coded = _coded_words(batch.filter(pc.equal(batch.column("lang"), lang)).column("text"))
                waiting[lang].append(coded)
                words[lang] += len(coded)
                if words[lang] >= SHARD_WORDS:
                    yield shard_transducers(lang, waiting.pop(lang), ranges)
                    words[lang] = 0
        for lang, chunks in waiting.items():
            yield shard_transducers(lang, chunks, ranges)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows))
        for (part, lang), group in groupby(rows, key=lambda r: (r["part"], r["lang"])):
            parts, size = [], 0
            for row in group:
                parts.append(CountTransducer.from_row(row))
                size += len(parts[-1].weights)
                if size > MERGED_PATHS and len(parts) > 1:
                    parts = [CountTransducer.union(parts)]
                    size = len(parts[0].weights) // 2  # wait until as much again has come
            whole = CountTransducer.union(parts)
            total = int(whole.weights[whole.paths()[1] == 0].sum())
            yield _batch([whole.frequent(least).row(part, lang, total)])
            pa.default_memory_pool().release_unused()

    texts = df.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    shards = texts.mapInArrow(shard, TRANSDUCER)
    return shards.repartitionById(ranges, F.col("part")).sortWithinPartitions("part", "lang").mapInArrow(merge, TRANSDUCER)


def phrase_cuts(transducers: DataFrame, ranges: int) -> DataFrame:
    """Every phrase of two or three words, once per cut: ``lang, phrase, a, cut`` and the two parts with their ranges."""
    schema = "lang string, phrase string, a long, cut int, left string, right string, left_part int, right_part int"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = CountTransducer.from_row(row)
                paths, texts = found.paths(), np.array(found.texts(), object)
                hashes = word_hashes(found.words.to_pylist())
                none = np.uint64(0)
                for cut in (1, 2):
                    own = np.flatnonzero(paths[cut] > 0)
                    h = hashes[paths[:, own]]
                    halves = [_halves(t, cut) for t in texts[own]]
                    left = prefix_range(h[0], h[1] if cut == 2 else np.zeros_like(h[0]) + none, ranges)
                    right = prefix_range(h[cut], h[2] if cut == 1 else np.zeros_like(h[0]) + none, ranges)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["lang"]] * len(own), pa.string()), pa.array(texts[own], pa.string()),
                         pa.array(found.weights[own]), pa.array(np.full(len(own), cut, np.int32)),
                         pa.array([x for x, _ in halves], pa.string()), pa.array([x for _, x in halves], pa.string()),
                         pa.array(left), pa.array(right)],
                        ["lang", "phrase", "a", "cut", "left", "right", "left_part", "right_part"])

    return transducers.mapInArrow(run, schema)


def _halves(phrase: str, cut: int) -> tuple[str, str]:
    words = phrase.split(" ")
    return " ".join(words[:cut]), " ".join(words[cut:])


def _look_up(transducers: pd.DataFrame, phrases: pd.DataFrame) -> pd.DataFrame:
    """Counts of the phrases of one prefix range."""
    found = []
    for row in transducers.to_dict("records"):
        own = phrases[phrases["lang"] == row["lang"]]
        found.append(own.assign(count=CountTransducer.from_row(row).compose(own["phrase"].tolist())))
    return pd.concat(found)[["lang", "phrase", "longer", "count"]] if found else phrases.assign(count=0).iloc[:0]


def find_collocations(df: DataFrame, least: int = 10, inside_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``df`` has ``text`` and ``lang``; other columns are ignored. A-Z are lower-cased,
    and phrases do not cross ``. , ; : ! ?`` or line ends. ``a`` counts the phrase, and
    ``score`` is 1,000,000 a * a / (l * r), rounded down, at the cut into two parts with
    counts ``l`` and ``r`` where it is lowest (ties: the earliest cut). Phrases that occur
    less than ``least`` times are left out, and so are those found inside a longer one
    that occurs at least ``inside_percent`` % as often. ``n`` counts the language's words.
    Equal scores are ordered by ``a``, then by the phrase. A null lang is ``und``; null
    and empty texts have no words, and repeated rows count each time.
    """
    size = df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 4, size // RANGE_BYTES, 1)
    transducers = stored(count_sequences(df, ranges, least), "sequence-counts")
    cuts = stored(phrase_cuts(transducers, ranges), "phrase-cuts")
    # Each part is looked up once, with the count of the most frequent longer phrase around it.
    parts = cuts.select("lang", "a", F.explode(F.array(
        F.struct(F.col("left").alias("phrase"), F.col("left_part").alias("part")),
        F.struct(F.col("right").alias("phrase"), F.col("right_part").alias("part")))).alias("p"))
    parts = parts.groupBy("lang", "p.phrase", "p.part").agg(F.max("a").alias("longer"))
    counts = stored(transducers.groupBy("part").cogroup(parts.groupBy("part")).applyInPandas(
        _look_up, "lang string, phrase string, longer long, count long"), "part-counts")
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r"))
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r")}
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"])
    scored = scored.withColumns({"top": wide["a"] * wide["a"] * F.lit(1_000_000), "bottom": wide["l"] * wide["r"]})
    scored = scored.withColumn("score", F.expr("top div bottom"))
    phrases = scored.groupBy("lang", "phrase").agg(
        F.first("a").alias("a"), F.min_by(F.struct("l", "r", "score"), F.struct("score", "cut")).alias("cut"))
    phrases = phrases.join(counts.select("lang", "phrase", "longer"), ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a"))).select("lang", "phrase", "a", "cut.*")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First within slices of a language, so that no task sorts all its phrases.
    phrases = phrases.withColumn("slice", F.abs(F.xxhash64("phrase")) % 64)
    phrases = phrases.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "slice").orderBy(*best))).where(F.col("rank") <= top)
    phrases = phrases.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    totals = transducers.groupBy("lang").agg(F.sum("total").alias("n"))
    return phrases.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return find_collocations(read_table(spark, folder, "documents"))
