"""Evaluate quality rules once, keep the outcome as a bitmask, and apply versioned policies to the mask.

The ledger has every measurement and one failure bit per rule. A policy is the
set of rules that reject a document, so a new policy, or the effect of leaving
a rule out, needs no second look at the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordmill.llm.common import Words, rolling_hash, mix, text_chunks
from recordmill.tables import read_table

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_letters"]

# Rule names in bit order, each with the condition under which a document fails it.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 60 * n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "mostly_capitals": "n_letters > 0 AND 100 * n_capitals > 40 * n_letters",
    "few_letters": "100 * n_letters < 60 * word_chars",
}
BASE_RULES = ("few_words", "repeated_windows")
# Policy versions: the rules whose failure rejects a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "v1": BASE_RULES,
    "v2": tuple(RULES),
}


def rule_mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[starts[1:]] - total[starts[:-1]]


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The measurements of each text, by name."""
    texts = pc.fill_null(texts, "")
    words = Words(texts)
    starts, n_words = words.starts, np.diff(words.starts)
    lengths = pc.utf8_length(words.vocabulary).to_numpy(zero_copy_only=False)
    doc = np.repeat(np.arange(len(texts), dtype=np.uint64), n_words)

    windows = rolling_hash(words.hashes(), 3) ^ mix(doc)
    inside = np.arange(len(windows)) + 2 < np.repeat(starts[1:], n_words)
    repeated = np.zeros(len(windows), bool)
    repeated[inside] = _repeated(windows[inside])
    covered = repeated.copy()
    covered[1:] |= repeated[:-1]
    covered[2:] |= repeated[:-2]

    lines = pc.split_pattern(texts, "\n")
    flat = lines.flatten()
    line_doc = np.repeat(np.arange(len(texts)), pc.list_value_length(lines).to_numpy(zero_copy_only=False))
    worded = pc.not_equal(pc.ascii_trim_whitespace(flat), "").to_numpy(zero_copy_only=False)
    codes = flat.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    distinct = np.unique(line_doc[worded] * (len(flat) + 1) + codes[worded]) // (len(flat) + 1)
    n_lines = np.bincount(line_doc[worded], minlength=len(texts))
    count = lambda pattern: pc.count_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    return {"n_words": n_words, "word_chars": _sums(lengths[words.codes] if len(lengths) else np.empty(0), starts),
            "n_symbols": count(r"[#*$%&|<>]"), "n_dup_lines": n_lines - np.bincount(distinct, minlength=len(texts)),
            "n_repeat_words": _sums(covered, starts), "n_lines": n_lines,
            "n_capitals": count(r"\p{Lu}"), "n_letters": count(r"\p{L}")}


def quality_ledger(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per text: the key, every measurement, and ``failed``, the bitmask of the rules that fail.

    Null texts count as empty and fail ``few_words``. Null and repeated keys
    stay as they are; other columns are left out.
    """
    schema = df.select(key).schema
    for name in MEASURES:
        schema = schema.add(name, "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            found = measure(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), *[pa.array(found[m].astype(np.int64)) for m in MEASURES]], [key, *MEASURES])

    measured = df.select(key, F.col("text").cast("string")).mapInArrow(run, schema)
    bits = [F.when(F.expr(rule), 1 << i).otherwise(0) for i, rule in enumerate(RULES.values())]
    return measured.withColumn("failed", sum(bits[1:], bits[0]).cast("bigint"))


def accepted(policy: str) -> Column:
    """Whether a ledger row passes a policy version."""
    return F.col("failed").bitwiseAND(rule_mask(POLICIES[policy])) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: how many documents it rejects, and how many only it rejects."""
    mask = rule_mask(POLICIES[policy])
    rejects = F.col("failed").bitwiseAND(mask)
    sums = [F.struct(F.lit(r).alias("rule"), F.count_if(rejects.bitwiseAND(rule_mask((r,))) != 0).alias("rejected"),
                     F.count_if(rejects == rule_mask((r,))).alias("rejected_alone")) for r in POLICIES[policy]]
    return ledger.agg(F.array(*sums).alias("rules")).select(F.inline("rules"))


def document_quality(spark: SparkSession, folder: str, policy: str = "v2") -> DataFrame:
    """Measurements and verdict for every document."""
    ledger = quality_ledger(read_table(spark, folder, "documents"))
    base_failed = F.col("failed").bitwiseAND(rule_mask(BASE_RULES)) != 0
    return ledger.select("doc_id", *MEASURES[:5], base_failed.alias("base_failed"),
                         (~base_failed & accepted(policy)).alias("kept"), F.lit(policy).alias("policy"), "failed")
