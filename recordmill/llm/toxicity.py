"""Score texts for toxicity with gradient-boosted trees over a few dense features.

The lexicon is learned first: words, and beginnings of words, that labelled
toxic texts use far more often than others. Trees then weigh how dense the
lexicon's words are, how near to a second-person pronoun they stand, and how
much a text shouts or hides words behind look-alike characters. Isotonic
regression turns the trees' sum into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordmill.llm.common import Words, stored, text_chunks, words_of
from recordmill.tables import read_table

SAMPLE_DOCUMENTS = 16_000  # labelled texts that the lexicon and the trees learn from, at most
STEM = 4  # characters of a word's beginning
LEXICON_TERMS = 2_000
MIN_SHARE, MIN_ODDS = 0.01, 10.0  # a term's share of the toxic texts, and how much more often they have it
NEAR_WORDS = 4
SECOND_PERSON = ["you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch",
                 "tu", "te", "toi", "ton", "ta", "tes", "vous", "votre", "vos", "usted", "ustedes", "ti", "tus"]
LOOKALIKES = [("0", "o"), ("1", "i"), ("3", "e"), ("4", "a"), ("5", "s"), ("7", "t"), ("@", "a"), ("$", "s"), ("!", "i")]
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»“”„…"
FEATURES = ["log_words", "word_density", "stem_density", "log_hits", "near_second_person", "hidden_density", "obfuscated",
            "capitals", "exclamations", "punctuation"]


@dataclass
class Lexicon:
    words: list[str]
    stems: list[str]


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """The terms that mark toxic texts, from rows with ``text`` and ``toxic`` (0 or 1)."""
    plain = F.transform(words_of(F.lower("text")), lambda w: F.btrim(w, F.lit(PUNCTUATION)))
    terms = F.array_distinct(F.flatten(F.transform(plain, lambda w: F.array(
        w, F.when(F.length(w) >= STEM, F.concat(F.lit("^"), F.substring(w, 1, STEM)))))))
    totals = labelled.agg(F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good")).first()
    counts = labelled.select("toxic", F.explode(terms).alias("term")).where("term is not null and term != ''").groupBy("term") \
        .agg(F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good"))
    odds = (F.col("bad") + 0.5) / (totals["bad"] + 1) / ((F.col("good") + 0.5) / (totals["good"] + 1))
    chosen = (counts.where((F.col("bad") >= max(2.0, MIN_SHARE * totals["bad"])) & (odds >= MIN_ODDS))
              .orderBy(F.desc("bad"), "term").limit(LEXICON_TERMS).select("term").collect())
    found = [r["term"] for r in chosen]
    return Lexicon([t for t in found if t[0] != "^"], [t[1:] for t in found if t[0] == "^"])


def features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """One row of ``FEATURES`` per text."""
    words = Words(texts)
    starts, n = words.starts, np.maximum(np.diff(words.starts), 1)
    vocabulary = words.vocabulary
    lower = pc.utf8_trim(pc.utf8_lower(vocabulary), characters=PUNCTUATION)
    array = lambda x: pc.fill_null(x, 0).to_numpy(zero_copy_only=False).astype(np.float64)
    known = lambda x, terms: array(pc.is_in(x, pa.array(terms, pa.string())).cast(pa.int8()))
    hit = known(lower, lexicon.words)
    stem = known(pc.utf8_slice_codeunits(lower, 0, STEM), lexicon.stems)
    mixed = array(pc.match_substring_regex(lower, r"\pL[0-9@$!*]+\pL").cast(pa.int8()))
    shown = lower
    for sign, letter in LOOKALIKES:
        shown = pc.replace_substring(shown, sign, letter)
    hidden = known(shown, lexicon.words) * (1 - hit)
    letters, capitals = (array(pc.count_substring_regex(vocabulary, p)) for p in (r"\pL", r"\p{Lu}"))
    marks, signs = (array(pc.count_substring_regex(vocabulary, p)) for p in ("!", r"[^\pL\pN]"))

    def total(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(values)])
        return sums[starts[1:]] - sums[starts[:-1]]

    def of(values: np.ndarray) -> np.ndarray:
        return values[words.codes] if len(values) else np.empty(0)

    any_hit = of(np.maximum(hit, np.maximum(stem, hidden)))
    person = of(known(lower, SECOND_PERSON)) > 0
    text = np.repeat(np.arange(len(texts)), np.diff(starts))
    near = np.zeros(len(any_hit), bool)
    for step in range(1, NEAR_WORDS + 1):
        same = text[step:] == text[:-step]
        near[step:] |= person[:-step] & same
        near[:-step] |= person[step:] & same
    hits = total(any_hit)
    return np.stack([np.log1p(n), total(of(hit)) / n, total(of(stem)) / n, np.log1p(hits), total(any_hit * near) / n,
                     total(of(hidden)) / n, total(of(mixed)) / n, total(of(capitals)) / np.maximum(total(of(letters)), 1),
                     total(of(marks)) / n, total(of(signs)) / n], axis=1)


class BoostedTrees:
    """Gradient boosting of shallow regression trees for log loss, on features cut into quantile bins."""

    def __init__(self, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64, min_rows: int = 10,
                 ridge: float = 1.0):
        self.n_trees, self.depth, self.rate, self.bins, self.min_rows, self.ridge = trees, depth, rate, bins, min_rows, ridge

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], side="left") for j, e in enumerate(self.edges)], axis=1)

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        self.edges = [np.unique(np.quantile(c, np.linspace(0, 1, self.bins + 1)[1:-1])) for c in x.T]
        binned = self._binned(x)
        share = np.clip(y.mean(), 1e-4, 1 - 1e-4)
        self.base = np.log(share / (1 - share))
        score, self.trees = np.full(len(y), self.base), []
        for _ in range(self.n_trees):
            p = 1 / (1 + np.exp(-score))
            tree = self._grow(binned, y - p, p * (1 - p))
            self.trees.append(tree)
            score += tree[2][self._leaf(tree, binned)]
        return self

    def _grow(self, x: np.ndarray, gradient: np.ndarray, curvature: np.ndarray) -> tuple:
        """A complete tree in heap order: feature and last left-hand bin per node, and value per leaf."""
        inner = 2 ** self.depth - 1
        feature, cut = np.zeros(inner, int), np.full(inner, self.bins)
        node = np.zeros(len(x), int)
        for i in range(inner):
            rows = np.flatnonzero(node == i)
            best = 1e-6
            for j in range(x.shape[1]):
                g, h, n = (np.cumsum(np.bincount(x[rows, j], w, self.bins))[:-1]
                           for w in (gradient[rows], curvature[rows], None))
                all_g, all_h = gradient[rows].sum(), curvature[rows].sum()
                gain = (g ** 2 / (h + self.ridge) + (all_g - g) ** 2 / (all_h - h + self.ridge)
                        - all_g ** 2 / (all_h + self.ridge))
                gain[(n < self.min_rows) | (len(rows) - n < self.min_rows)] = 0
                if gain.max() > best:
                    best, feature[i], cut[i] = gain.max(), j, gain.argmax()
            node[rows] = 2 * i + 1 + (x[rows, feature[i]] > cut[i])
        leaf = node - inner
        g, h = (np.bincount(leaf, w, inner + 1) for w in (gradient, curvature))
        return feature, cut, self.rate * g / (h + self.ridge)

    def _leaf(self, tree: tuple, x: np.ndarray) -> np.ndarray:
        node, rows = np.zeros(len(x), int), np.arange(len(x))
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[rows, tree[0][node]] > tree[1][node])
        return node - (2 ** self.depth - 1)

    def raw_score(self, x: np.ndarray) -> np.ndarray:
        binned = self._binned(x)
        return self.base + sum(tree[2][self._leaf(tree, binned)] for tree in self.trees)


def isotonic(score: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Score and probability of the steps of the best non-decreasing fit (pool adjacent violators)."""
    order = np.argsort(score, kind="stable")
    blocks: list[list[float]] = []  # labels, rows, scores
    for s, y in zip(score[order], label[order]):
        blocks.append([float(y), 1.0, float(s)])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.array([b[2] / b[1] for b in blocks]), np.array([b[0] / b[1] for b in blocks])


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    trees: BoostedTrees
    steps: tuple[np.ndarray, np.ndarray]

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        raw = self.trees.raw_score(features(texts, self.lexicon))
        # The trees' own order breaks ties inside a step of the calibration.
        return np.clip(0.98 * np.interp(raw, *self.steps) + 0.02 / (1 + np.exp(-raw)), 0, 1)


def train_toxicity(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_DOCUMENTS) -> ToxicityModel | None:
    """Learn from about ``rows`` labelled texts (all if there are fewer); None if both labels do not occur.

    ``documents`` has doc_id and text, ``labels`` doc_id and toxic; unlabelled
    documents and labels without a document are ignored. Half of the texts give
    the lexicon, so that the trees see it on texts it does not know; a quarter
    of the others calibrates the score.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    share = rows / max(known.count(), rows)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003.0
    chosen = known.where(draw <= share).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(8))
    # The sample's size is bounded by ``rows``.
    sample = stored(documents.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id")
                    .withColumn("part", part), "toxicity-sample")
    if sample.select("toxic").distinct().count() < 2:
        return None
    lexicon = learn_lexicon(sample.where("part < 4"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            rows = pa.array(list(features(batch.column("text"), lexicon)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), batch.column("part"), rows], ["toxic", "part", "x"])

    table = sample.select("toxic", "part", "text").mapInArrow(run, "toxic int, part long, x array<double>").toPandas()
    x, y, part = np.stack(table["x"]), table["toxic"].to_numpy(float), table["part"].to_numpy()
    fit, check = part % 4 != 3, part >= 4
    fit &= check
    check &= ~fit
    if len(np.unique(y[fit])) < 2 or len(np.unique(y[check])) < 2:  # too few texts to set some aside
        fit = check = np.ones(len(y), bool)
    trees = BoostedTrees().fit(x[fit], y[fit])
    return ToxicityModel(lexicon, trees, isotonic(trees.raw_score(x[check]), y[check]))


def score_toxicity(df: DataFrame, model: ToxicityModel | None, column: str = "toxicity") -> DataFrame:
    """Add the probability of toxicity to rows with ``text``; null texts count as empty. All rows and columns stay.

    Without a model every score is 0.
    """
    rest = [c for c in df.columns if c != column]
    if model is None:
        return df.select(*rest, F.lit(0.0).alias(column))
    packed = df.select(F.struct(*rest).alias("row"), F.col("text").cast("string"))
    schema = packed.select("row").schema.add(column, "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(model.score(batch.column("text")))], ["row", column])

    return packed.mapInArrow(run, schema).select("row.*", column)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; one labelled document in five is held out from learning."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    model = train_toxicity(documents.where(~held_out), labels.where(~held_out))
    # Only the text enters the score; it is not returned.
    scored = score_toxicity(documents.select("doc_id", "text"), model, "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
