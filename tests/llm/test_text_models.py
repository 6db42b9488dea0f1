"""Tokenizer, language, toxicity, extraction and scoring: exact round trips and held-out accuracy on made-up rows."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken.load
from pyspark.sql import functions as F

from recordmill.llm import bpe, html_extract, language_id, toxicity

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
ODD = [None, "", " ", "\n\n  a \n", "it's 12 o'clock!!  é ü", "<|endoftext|>  x\x85y\x1cz", "日本語 \U0001f600\U0001f600", "x" * 40_000]


def test_encoding_equals_the_rank_file(spark):
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    ranks = tiktoken.load.load_tiktoken_bpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    other = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(ODD)] + [(None, "a", 0)], "doc_id long, text string, ids int")
    rows = {r["doc_id"]: r for r in bpe.encode_texts(df, VOCABULARY).collect()}
    assert len(rows) == len(ODD) + 1
    for i, text in enumerate(ODD):
        assert rows[i]["ids"] == other.encode_ordinary(text or "") and rows[i]["lossless"]
    # Characters that are split over tokens belong to each of them.
    coder = bpe.load_vocabulary(VOCABULARY)
    ids = coder.encode(["a\U0001f600b"])[0]
    assert coder.offsets("a\U0001f600b", ids).tolist() == [[0, 1]] + [[1, 2]] * (len(ids) - 2) + [[2, 3]]
    assert coder.decode(ids) == "a\U0001f600b" and coder.decode(ids[:2]) == "a�"
    assert bpe.encode_texts(df.limit(0), VOCABULARY).count() == 0


def sentences(rng, syllables, n):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 3))) for _ in range(n))


LANGUAGES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ein", "ver"], "cc": ["eau", "ois", "qué", "le"]}


def test_language_of_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, sentences(rng, LANGUAGES[x], 30), x) for i, x in enumerate(rng.choices(sorted(LANGUAGES), k=300))]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language_id.train_models(df.where("doc_id < 150"))
    odd = spark.createDataFrame([(-1, None, None), (-2, "12 !", None), (-3, "", "aa"), (None, "kato", None)], df.schema)
    got = language_id.identify(df.where("doc_id >= 150").union(odd), models).collect()
    truth = {r[0]: r[2] for r in rows} | {-1: "und", -2: "und", -3: "und", None: "aa"}
    assert all(r["lang_pred"] == truth[r["doc_id"]] and 0 <= r["score"] <= 1 for r in got) and len(got) == 154
    # Each model is a distribution: the chances of all known next letters stay below one.
    letters = sorted(set("".join("".join(s) for s in LANGUAGES.values())))
    entropy, _ = models.cross_entropy(pa.array(["ka" + c for c in letters] + ["ka"]))
    sizes = np.array([3] * len(letters) + [2])[:, None]
    chances = np.exp(-(entropy * sizes)[:-1] + (entropy * sizes)[-1])
    assert (chances.sum(axis=0) <= 1.0001).all() and (chances.sum(axis=0) > 0.5).all()
    assert language_id.train_models(df.limit(0)) is None
    assert language_id.identify(df, None).select("lang_pred").distinct().first()[0] == "und"


def test_toxic_words_are_learned(spark):
    """The insults are made up."""
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(900):
        text = sentences(rng, LANGUAGES["aa"], 40).split()
        toxic = i % 5 == 0
        for _ in range(4 * toxic):
            text[rng.randrange(40)] = rng.choice(["gromph", "snarvle", "blikzor" + rng.choice("abcdef")])
        rows.append((i, " ".join(text), 1))
        labels.append((i, int(toxic)))
    df = spark.createDataFrame(rows, "doc_id long, text string, row int")
    known = spark.createDataFrame(labels + [(None, 1), (5000, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(df.where("doc_id < 600"), known)
    odd = spark.createDataFrame([(None, None, None), (-1, "", 1), (-1, "", 1), (-2, "ka " * 30_000, 1)], df.schema)
    scored = toxicity.score_toxicity(df.where("doc_id >= 600").union(odd), model)
    got = [(r["doc_id"], r["toxicity"]) for r in scored.collect()]
    assert scored.columns == ["doc_id", "text", "row", "toxicity"] and len(got) == 304
    assert np.mean([(s >= 0.5) == (d is not None and d >= 0 and d % 5 == 0) for d, s in got]) > 0.98
    assert toxicity.train_toxicity(df, known.limit(0)) is None
    assert toxicity.score_toxicity(df, None).agg(F.max("toxicity")).first()[0] == 0


def test_isotonic_steps_rise():
    steps, chance = toxicity.isotonic(np.array([1.0, 2, 3, 4, 5]), np.array([0.0, 1, 0, 1, 1]))
    assert steps.tolist() == [1.0, 2.5, 4.5] and chance.tolist() == [0.0, 0.5, 1.0]


def test_article_text(spark):
    def page(body, menu="<nav><ul><li><a href=/>Home</a></ul></nav>"):
        return f"<!DOCTYPE html><html><head><title>T</title></head><body>{menu}<div class='side bar sidebar'>Links</div>{body}<footer>&copy;</footer>"

    rows = [(i, f"https://News.example/{i}", page(f"<div class=story><h1>Title {i}</h1><p>One &amp; <b>two</b>\n three<p>Four"
                                                  "<script>'</p>'</script><div class='comments'><p>Nice!</div></div>")) for i in range(6)]
    rows += [(10, None, None), (11, "", ""), (12, "nonsense", "plain &lt; text"), (13, "https://one.example/", page("<p>Only</p>")),
             (14, "https://news.example/x", page("<p hidden>No</p><form>Name</form><p>Other")), (None, "https://news.example/y", "<p>" + "é " * 30_000)]
    df = spark.createDataFrame([(*r, "t", 1) for r in rows], "page_id long, url string, html string, text string, host int")
    got = html_extract.extract_text(df)
    assert got.columns == ["page_id", "url", "host", "text"]
    texts = {r["page_id"]: r["text"] for r in got.collect()}
    assert texts == {i: f"Title {i}\nOne & two three\nFour" for i in range(6)} | {
        10: "", 11: "", 12: "plain < text", 13: "Only", 14: "Other", None: ("é " * 30_000).strip()}
    assert html_extract.extract_text(df.limit(0)).count() == 0


def test_only_repeated_text_is_dropped_from_articles(spark):
    def page(i, parts, name="post"):
        return f"<body><article id='{name}-{'abcdefghij'[i]}'><h1>Title {i}</h1><p>Lead {i}</p>{''.join(parts)}<p>Coda</p></article>"

    notice, entry = "<div class=x7><p>All rights reserved</p></div>", "<div class=entry><p>{}</p></div>"
    rows = [(i, "https://a.example/", page(i, [notice, entry.format(f"Text {i} " * 200)])) for i in range(8)]
    # Copies of one page do not make its text a template, nor do elements that change places.
    rows += [(10 + i, "https://b.example/", page(0, [notice])) for i in range(6)]
    moved = ["<div class=x8>One</div>", "<div class=x9>Two</div>"]
    rows += [(20 + i, "https://c.example/", page(i, moved[::1 if i < 5 else -1])) for i in range(6)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {r["page_id"]: r["text"].split("\n") for r in html_extract.extract_text(df).collect()}
    for i in range(8):
        assert texts[i] == [f"Title {i}", f"Lead {i}", ("Text %d " % i * 200).strip(), "Coda"]
    assert texts[10] == ["Title 0", "Lead 0", "All rights reserved", "Coda"]
    assert texts[20] == ["Title 0", "Lead 0", "Coda"] and texts[25] == ["Title 5", "Lead 5", "Two", "One", "Coda"]
    # Names that only one page has are not gathered for the host.
    templates = html_extract.host_templates(df.select(F.lit("a").alias("host"), "html").where("page_id < 8")).collect()
    assert sum(len(group["tokens"]) for group in templates[0]["template"]) <= 4


def test_only_whole_names_mark_boilerplate():
    page = ("<body class='has-sidebar menu' style='display: none'><article id=social-history class=comments><p title='the hidden valley'>One"
            "<p data-role=menu class='share-price'>Two<div class='x share'>No</div><p aria-hidden=false>Three<p aria-hidden='true'>No")
    assert [text for _, text in html_extract.read_page(page).blocks] == ["One", "Two", "Three"]


@pytest.mark.parametrize("page,text", [
    ("<body><form action=/><h1>Title</h1><p>One</p><p>Two</p></form>", "Title\nOne\nTwo"),
    ("<body><form><p>Only this</p></form>", "Only this"),
    ("<a href=#c>Skip</a><div id=search><article><p>First part</p><p>Second part</p></article><form><p>Find</p></form></div>",
     "Skip\nFirst part\nSecond part"),
    ("<article><p>Text of it</p></article><form><p>Subscribe to this</p><select><option>Day</select></form>", "Text of it"),
    ("<p>Text</p><ol class=comment-list><li><article><p>Nice</p><p>Indeed, very nice</p></article></ol><div class=ad-slot>Buy</div>"
     "<section class='x related-posts'><p>More</p></section><div class=site-footer>End</div><div class=has-comments>Coda</div>",
     "Text\nCoda"),
])
def test_wrapped_articles_and_parts_of_names(page, text):
    assert html_extract.article_text(page, None) == text


@pytest.mark.parametrize("part", ["<div>x", "<div><b>x</i>", "<center><p>x"])
def test_time_and_memory_follow_the_number_of_open_elements(part):
    page = html_extract.read_page(part * 20_000)
    assert len(page.blocks) == 20_000 and len(page.parents) == len(page.tokens) <= 20_001
