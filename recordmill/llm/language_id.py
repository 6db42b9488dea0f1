"""Identify the language of texts with one interpolated Kneser-Ney character model per language.

All models share sorted arrays of hashed character sequences with one column of
log probabilities per language, so a whole batch of texts is scored by binary
search. The language with the lowest cross-entropy per character wins; texts
that fit it worse than nearly all known texts of that language are flagged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordmill.llm.common import mix, text_chunks
from recordmill.tables import read_table

ORDER = 4
DISCOUNT = 0.75
POWERS = np.uint64(0x9E3779B97F4A7C15) ** np.arange(ORDER, dtype=np.uint64)
SAMPLE_DOCUMENTS = 3000  # whole texts that the models learn from, over all languages
REJECT_SHARE = 0.001  # of a language's own texts that may be flagged as unlike it
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters with one space between runs of them, and where each text starts.

    Every text begins with ``ORDER - 1`` spaces, so no sequence reaches into the text before it.
    """
    joined = pc.utf8_lower(pc.fill_null(texts, ""))
    lengths = pc.utf8_length(joined).to_numpy(zero_copy_only=False).astype(np.int64)
    codes = np.frombuffer("".join(joined.to_pylist()).encode("utf-32-le"), np.uint32)
    text = np.repeat(np.arange(len(lengths)), lengths)
    letter = _letters()[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1] & (text[1:] == text[:-1])  # the first character after a word stands for the gap
    counts = np.bincount(text[keep], minlength=len(lengths)) + ORDER - 1
    starts = np.concatenate([[0], np.cumsum(counts)])
    out = np.full(starts[-1], 32, np.uint64)
    inside = np.ones(len(out), bool)
    inside[(starts[:-1, None] + np.arange(ORDER - 1)).ravel()] = False
    out[inside] = np.where(letter, codes, 32)[keep]
    return out, starts


def sequence_keys(codes: np.ndarray) -> list[np.ndarray]:
    """For k = 0 to ``ORDER``: a hash of the k characters that end at each position."""
    total = np.zeros(len(codes), np.uint64)
    keys = [total.copy()]
    for k in range(1, ORDER + 1):
        total[k - 1:] += (codes[:len(codes) - k + 1] + np.uint64(1)) * POWERS[k - 1]
        keys.append(mix(total + np.uint64(k)))
    return keys


def _scored(starts: np.ndarray) -> np.ndarray:
    """All positions except the spaces that begin each text."""
    keep = np.ones(starts[-1], bool)
    keep[(starts[:-1, None] + np.arange(ORDER - 1)).ravel()] = False
    return np.flatnonzero(keep)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class LanguageModels:
    """Kneser-Ney models of several languages over common, sorted hash arrays.

    ``grams[k]`` holds the keys of all sequences of k characters that any
    language has, and their log probabilities per language; ``contexts[k]`` the
    keys of what comes before the last character, and the log back-off weights.
    """

    def __init__(self, texts: dict[str, pa.Array]):
        self.languages = sorted(texts)
        counted = {language: self._counts(texts[language]) for language in self.languages}
        alphabet = len(np.unique(np.concatenate([c[1][0] for c in counted.values()])))
        self.unseen = -np.log(alphabet + 1)
        self.grams: list = [None]
        self.contexts: list = [None]
        for k in range(1, ORDER + 1):
            columns = [np.concatenate([counted[x][k][i] for x in self.languages]) for i in (0, 2, 3)]
            keys, first = np.unique(columns[0], return_index=True)
            context, suffix = columns[1][first], columns[2][first]
            contexts = np.unique(context)
            weights = np.zeros((len(contexts), len(self.languages)), np.float32)
            values = np.empty((len(keys), len(self.languages)), np.float32)
            place = np.searchsorted(contexts, context)
            for column, language in enumerate(self.languages):
                own, count, own_context, _ = counted[language][k]
                at = np.searchsorted(contexts, own_context)
                total = np.bincount(at, count, len(contexts))
                kinds = np.bincount(at, minlength=len(contexts))
                weight = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
                lower = np.exp(self.grams[k - 1][1][np.searchsorted(self.grams[k - 1][0], suffix), column]) \
                    if k > 1 else np.exp(self.unseen)
                probability = weight[place] * lower
                probability[np.searchsorted(keys, own)] += (count - DISCOUNT) / total[at]
                values[:, column] = np.log(probability)
                weights[:, column] = np.log(weight)
            self.grams.append((keys, values))
            self.contexts.append((contexts, weights))
        self.sharpness = 1.0
        self.limits = np.full(len(self.languages), np.inf)

    @staticmethod
    def _counts(texts: pa.Array) -> dict[int, tuple[np.ndarray, ...]]:
        """Per length: distinct keys, counts, keys of the context and of the sequence without its first character.

        Below the full length a sequence counts once for each different character before it.
        """
        codes, starts = characters(texts)
        keys = sequence_keys(codes)
        at, out = _scored(starts), {}
        for k in range(ORDER, 0, -1):
            distinct, first, count = np.unique(keys[k][at], return_index=True, return_counts=True)
            at = at[first]
            out[k] = distinct, count, keys[k - 1][at - 1], keys[k - 1][at]
        return out

    def _log_probabilities(self, keys: list[np.ndarray], at: np.ndarray, k: int = ORDER) -> np.ndarray:
        known, values = self.grams[k]
        row, hit = _find(known, keys[k][at])
        out = values[row]
        miss = np.flatnonzero(~hit)
        if len(miss):
            contexts, weights = self.contexts[k]
            row, hit = _find(contexts, keys[k - 1][at[miss] - 1])
            lower = self._log_probabilities(keys, at[miss], k - 1) if k > 1 else self.unseen
            out[miss] = lower + np.where(hit[:, None], weights[row], 0)
        return out

    def cross_entropy(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Mean negative log probability per character, a row per text and a column per language; and the lengths."""
        codes, starts = characters(texts)
        at = _scored(starts)
        lengths = np.diff(starts) - (ORDER - 1)
        sums = np.zeros((len(lengths), len(self.languages)))
        filled = np.flatnonzero(lengths)
        if len(filled):
            edges = np.concatenate([[0], np.cumsum(lengths)])[filled]
            sums[filled] = -np.add.reduceat(self._log_probabilities(sequence_keys(codes), at), edges,
                                            axis=0, dtype=np.float64)
        return sums / np.maximum(lengths, 1)[:, None], lengths

    def posterior(self, entropy: np.ndarray) -> np.ndarray:
        weight = np.exp(self.sharpness * (entropy.min(1, keepdims=True) - entropy))
        return weight / weight.sum(1, keepdims=True)

    def calibrate(self, texts: pa.Array, languages: list[str]) -> None:
        """Fit how sure the score is, and each language's cross-entropy limit, on texts the models have not seen."""
        entropy, _ = self.cross_entropy(texts)
        known = {language: i for i, language in enumerate(self.languages)}
        label = np.array([known.get(x, -1) for x in languages])
        entropy, label = entropy[label >= 0], label[label >= 0]
        if not len(label):
            return
        losses = []
        grid = 2.0 ** np.arange(-2, 9)
        for self.sharpness in grid:
            chosen = self.posterior(entropy)[np.arange(len(label)), label]
            losses.append(-np.log(np.maximum(chosen, 1e-9)).mean())
        self.sharpness = float(grid[int(np.argmin(losses))])
        for i in np.unique(label):
            self.limits[i] = np.quantile(entropy[label == i, i], 1 - REJECT_SHARE)


def train_models(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> LanguageModels | None:
    """Learn from about ``documents`` whole texts (columns doc_id, text, lang), shared evenly between the languages.

    The sample follows a hash of doc_id. One text in five calibrates the models. None if there is no labelled text.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, documents / len(counts) / n)])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003.0
    sample = labelled.where(draw < F.element_at(share, F.col("lang"))).select(
        "text", "lang", (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) == 0).alias("check")).toArrow()
    check = sample["check"]
    fit = sample.filter(pc.invert(check)) if 0 < pc.sum(check).as_py() < len(sample) else sample
    texts = {x: fit.filter(pc.equal(fit["lang"], x))["text"].combine_chunks() for x in fit["lang"].unique().to_pylist()}
    if not texts:
        return None
    models = LanguageModels({x: t if isinstance(t, pa.Array) else pa.concat_arrays(t.chunks) for x, t in texts.items()})
    test = sample.filter(check) if pc.sum(check).as_py() else sample
    models.calibrate(pa.concat_arrays(test["text"].chunks), test["lang"].to_pylist())
    return models


def identify(df: DataFrame, models: LanguageModels | None, key: str = "doc_id") -> DataFrame:
    """One row per text: key, ``lang_pred``, ``score`` (0 to 1), ``cross_entropy`` and ``accepted``.

    ``lang_pred`` is always a known language if the text has a letter, and
    ``und`` with score 0 otherwise (also for null texts, or without models).
    ``accepted`` is false for texts that fit their language worse than nearly
    all known texts of it, so callers can treat them as undetermined.
    """
    schema = (df.select(key).schema.add("lang_pred", "string").add("score", "double")
              .add("cross_entropy", "double").add("accepted", "boolean"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, max_bytes=max(1 << 16, (8 << 20) // len(models.languages))):
            entropy, lengths = models.cross_entropy(batch.column("text"))
            best = entropy.argmin(1)
            rows, some = np.arange(len(best)), lengths > 0
            names = np.where(some, np.array(models.languages, object)[best], UNDETERMINED)
            yield pa.RecordBatch.from_arrays([
                batch.column(key), pa.array(names, pa.string()),
                pa.array(np.where(some, models.posterior(entropy)[rows, best], 0.0)),
                pa.array(entropy[rows, best], mask=~some),
                pa.array(some & (entropy[rows, best] <= models.limits[best]))], schema.names)

    if models is None:
        return df.select(key, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"),
                         F.lit(None).cast("double").alias("cross_entropy"), F.lit(False).alias("accepted"))
    return df.select(key, F.col("text").cast("string")).mapInArrow(run, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    documents = read_table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    models = train_models(documents.where(~held_out).select("doc_id", "text", "lang"))
    return identify(documents, models).select("doc_id", held_out.alias("held_out"), "lang_pred", "score",
                                              "cross_entropy", "accepted")
