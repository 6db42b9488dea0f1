"""Phrase mining against plain Python counts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from recordmill.llm import collocations as col


def plain(rows, least, top):
    count, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in (1, 2, 3):
                count.update((lang, *words[i:i + n]) for i in range(len(words) - n + 1))
    found = {k: v for k, v in count.items() if len(k) > 2 and v >= least}
    out = {}
    for (lang, *words), a in found.items():
        longer = [v for (l2, *w2), v in found.items() if l2 == lang and len(w2) > len(words)
                  and words in [w2[i:i + len(words)] for i in range(len(w2))]]
        if any(100 * v >= 50 * a for v in longer):
            continue
        cuts = []
        for k in range(1, len(words)):
            l, r = count[(lang, *words[:k])], count[(lang, *words[k:])]
            cuts.append((1_000_000 * a * a // (l * r), k, l, r))
        score, _, l, r = min(cuts)
        out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return sorted((lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for lang, found in out.items()
                  for i, (s, a, p, l, r) in enumerate(sorted(found)[:top]))


@pytest.mark.parametrize("shard", [col.SHARD_WORDS, 50])
def test_matches_plain_counts(spark, monkeypatch, shard):
    """With the small shard, transducers of many shards are joined."""
    rng = random.Random(8)
    words = ["The", "of", "é", "tea", "x y", "\U0001F600", "zz", "ﬁ", "a"]
    rows = [(rng.choice(["en", "en", "en", "de", None]), "".join(
        rng.choice(words[:rng.choice([3, 9])]) + rng.choice([" ", " ", " ", "\t ", ". ", "\n", ",,", " - "]) for _ in range(40))) for _ in range(120)]
    rows += [("en", None), ("en", ""), ("xx", " . "), (None, "a b c " * 3000)] + [("fr", "hot pot stew")] * 12
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, a int")
    got = []
    with monkeypatch.context() as m:
        m.setattr(col, "SHARD_WORDS", shard)
        got = sorted(map(tuple, col.find_collocations(df, top=40).collect()))
    want = plain(rows, 10, 40)
    assert len(want) > 50 and got == want


def test_no_phrases(spark):
    df = spark.createDataFrame([], "lang string, text string")
    assert col.find_collocations(df).count() == 0
    assert col.find_collocations(spark.createDataFrame([("en", "one two")], df.schema)).count() == 0


def test_paths_keep_their_order_with_many_words():
    rng = np.random.default_rng(1)
    paths = rng.integers(0, 50, (3, 400))
    small, large = col.order_keys(paths, 50), col.order_keys(paths, 1 << 22)
    assert (np.argsort(small, kind="stable") == np.argsort(large, kind="stable")).all()


def test_union_adds_weights():
    import pyarrow as pa
    one = col.CountTransducer.build(pa.array(["a", "b", "unused"]), np.array([[1, 1], [0, 2], [0, 0]]), np.array([3, 2]))
    two = col.CountTransducer.build(pa.array(["b", "c"]), np.array([[1], [2], [1]]), np.array([5]))
    both = col.CountTransducer.union([one, two, one])
    assert dict(zip(both.texts(), both.weights.tolist())) == {"a": 6, "a b": 4, "b c b": 5}
    assert both.compose(["a b", "b", "no", "b c b"]).tolist() == [4, 0, 0, 5]
