"""Extract the main text of web pages, without what the pages of a host repeat.

Markup tokens are elements, named by the tags around them and their own class
and id. Tokens whose occurrence vectors agree (they occur equally often in every
page of the host) form an equivalence class. Classes that occur in enough
different pages are the host's template, on every page where their elements stand
in the usual order; they nest as their elements do. An element of the template
whose text never changes is boilerplate. All other running text is the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordmill.llm.common import small_side, stored, text_chunks
from recordmill.tables import read_table

TEMPLATE_SHARE = 0.5  # of a host's pages that a template token occurs in
TEMPLATE_PAGES = 3  # with different texts; fewer do not tell a template from copies of a page
BROADCAST_HOSTS = 1_000_000
BROADCAST_TOKENS = 10_000_000  # of all templates together, about 100 MB
LARGEST = (1 << 61) - 1  # of the fingerprints of texts

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|textarea|title)\b(?:.*?</\1\s*>|.*\Z)|<[!?][^>]*>"
    r"|<(/?)([a-z][^\s/>]*)([^>\"']*+(?:\"[^\"]*\"[^>\"']*+|'[^']*'[^>\"']*+)*+|[^>]*)>", re.I | re.S)
ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that end when the next of their kind, or their parent, begins or ends.
REPEATED = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("html body div section article main aside nav ul ol dl table td th form blockquote".split())
BOILERPLATE_TAGS = frozenset("head nav footer aside form button select menu dialog header".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget "
    "complementary contentinfo alert".split())
# These also count as parts of a name, as in comment-list or ad-slot, but not in has-comments.
BOILERPLATE_PARTS = frozenset("ad ads advert advertisement comment comments footer related sponsored".split())
NAME_PARTS = re.compile("(?!(?:has|no|with)[-_])[a-z]+(?:[-_]+[a-z0-9]+)+")
# Some sites put the article itself into elements of these kinds.
WRAPPERS = frozenset("form search toolbar widget".split())
# Elements that hold the article, whatever they are called.
MAIN_TAGS = frozenset("html body main article".split())
# Parts of this kind may hold the article's own headings.
HEADERS = frozenset(["header", "masthead"])


class Page(NamedTuple):
    """A page's elements in order (element 0 is the page itself), and its text blocks with their innermost element."""

    tokens: list[int]
    parents: list[int]
    blocks: list[tuple[int, str]]


def _boilerplate(name: str, attributes: str) -> tuple[bool, bool, bool, str]:
    """Whether an element is not running text, whether it may wrap the article or is a header, and its class and id names."""
    names, words, hidden = [], [], False
    if attributes:
        for key, *values in ATTRIBUTE.findall(attributes):
            key, value = key.lower(), "".join(values).lower()
            if key in ("class", "id", "role"):
                names += value.split()
                words += (re.sub(r"\d+", "", value) if key == "id" else value).split()  # ids often hold a page's number
            elif key == "hidden" or key == "aria-hidden" and value.strip() == "true":
                hidden = True
            elif key == "style":
                hidden |= "display:none" in "".join(value.split())
    hidden &= name not in ("html", "body")  # scripts show these once the page is loaded
    hits = set()
    if names and name not in MAIN_TAGS:
        hits.update(BOILERPLATE_WORDS.intersection(names))
        for full in names:
            if NAME_PARTS.fullmatch(full):
                hits.update(BOILERPLATE_PARTS.intersection(re.split("[-_]+", full)))
    header = name == "header" or bool(hits) and hits <= HEADERS
    if name in BOILERPLATE_TAGS:
        hits.add(name)
    wrapper = bool(hits) and hits <= WRAPPERS and name not in INLINE
    return hidden or bool(hits), wrapper and not hidden, header and not hidden, ".".join(sorted(words))


@lru_cache(1 << 16)
def _token(around: int, name: str, words: str) -> tuple[int, int]:
    """The fingerprint of an element's tags from the root down, and that of the element itself."""
    tags = xxhash.xxh64_intdigest(f"{around}>{name}") >> 1
    return tags, xxhash.xxh64_intdigest(f"{tags}.{words}") >> 1


def read_page(page: str) -> Page:
    """A page's elements and text blocks.

    Elements that are left open end with the element around them. Menus,
    adverts and other parts that hold no running text have elements but no
    blocks. So do forms and the like, unless they hold the article: more text
    than the rest of the page, in several paragraphs or with nothing else beside it.
    """
    tokens, parents = [0], [-1]
    blocks: list[tuple[int, str]] = []
    # Open elements: name, element, tags, kind of text (0 running, 1 none, 2 headings only), inside an article, wrapper.
    stack: list[tuple[str, int, int, int, bool, int]] = [("", 0, 0, 0, False, 0)]
    still_open: Counter[str] = Counter()
    # Wrapper 0 is the page. Each has the wrapper around it and its number of paragraphs.
    around, paragraphs = [0], [0]
    wrapped: list[int] = []  # the wrapper of each block
    parts: list[str] = []
    heading, at = False, 0

    def end_block() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                blocks.append((stack[-1][1], text))
                wrapped.append(stack[-1][5])
            parts.clear()

    def close(ends: set[str] | frozenset[str], scopes: frozenset[str]) -> None:
        """End the innermost open element with one of these names, and all inside it, unless a scope is nearer."""
        if any(still_open[name] for name in ends):
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in ends:
                    still_open.subtract(opened[0] for opened in stack[i:])
                    del stack[i:]
                    break
                if stack[i][0] in scopes:
                    break

    for found in MARKUP.finditer(page):
        if found.start() > at and (not stack[-1][3] or stack[-1][3] == 2 and heading):
            parts.append(page[at:found.start()])
        at = found.end()
        if not found[3]:
            continue
        name = found[3].lower()
        if name in VOID:
            if name == "hr":
                end_block()
            else:
                parts.append("\n" if name == "br" else "")
            continue
        if name not in INLINE:
            end_block()
        if name in HEADINGS:
            heading = not found[2]
        if found[2]:
            close({name}, frozenset())
            continue
        if name not in INLINE:
            close(REPEATED.get(name, {"p"}), SCOPES)
        _, element, tags, kind, article, wrapper = stack[-1]
        no_text, wraps, header, words = _boilerplate(name, found[4])
        if wraps and not kind:
            around.append(wrapper)
            paragraphs.append(0)
            wrapper = len(around) - 1
        elif no_text and kind != 1:
            kind = 2 if header and article else 1
        if name == "p" and not kind:
            paragraphs[wrapper] += 1
        if name not in INLINE and (name != "p" or words):
            tags, token = _token(tags, name, words)
            tokens.append(token)
            parents.append(element)
            element = len(tokens) - 1
        stack.append((name, element, tags, kind, article or name in ("article", "main"), wrapper))
        still_open[name] += 1
    if not stack[-1][3]:
        parts.append(page[at:])
    end_block()
    if len(around) > 1:
        kept = _article_wrappers(around, paragraphs, wrapped, [len(text) for _, text in blocks])
        blocks = [block for block, wrapper in zip(blocks, wrapped) if kept[wrapper]]
    return Page(tokens, parents, blocks)


def _article_wrappers(around: list[int], paragraphs: list[int], wrapped: list[int], sizes: list[int]) -> list[bool]:
    """Whether each wrapper holds the article, given the wrapper and size of every block."""
    inside, paragraphs = [0] * len(around), list(paragraphs)
    for wrapper, size in zip(wrapped, sizes):
        inside[wrapper] += size
    for wrapper in range(len(around) - 1, 0, -1):
        inside[around[wrapper]] += inside[wrapper]
        paragraphs[around[wrapper]] += paragraphs[wrapper]
    kept = [True]
    for wrapper in range(1, len(around)):
        rest = inside[0] - inside[wrapper]
        kept.append(kept[around[wrapper]] and inside[wrapper] > rest
                    and (paragraphs[wrapper] > 1 or paragraphs[wrapper] == 1 and not rest))
    return kept


def _host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))


def host_templates(pages: DataFrame) -> DataFrame:
    """Per host (columns ``host``, ``html``) the ``template``: its classes of tokens in page order, and which repeat their text.

    A host whose pages repeat no text has no row. Only counts and fingerprints of
    tokens are shuffled, summed per task first, so a host may have any share of
    the pages. What is gathered per host are tokens that a good part of its
    pages have, which are no more than a few pages' worth.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, int], list[int]] = {}
        for batch in text_chunks(batches, "html"):
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                tokens, parents, blocks = read_page(page or "")
                marks = [0] * len(tokens)  # the sum of the fingerprints of an element's blocks
                for element, text in blocks:
                    marks[element] += xxhash.xxh64_intdigest(text)
                for element in range(len(tokens) - 1, 0, -1):
                    marks[parents[element]] += marks[element]
                own: dict[int, list[int]] = {}  # token 0 is the page itself
                for place, (token, mark) in enumerate(zip(tokens, marks)):
                    entry = own.setdefault(token, [0, place, 0])
                    entry[0] += 1
                    entry[2] = (entry[2] + mark) % LARGEST
                different = 1 << own[0][2] % 63
                mark = xxhash.xxh64_intdigest(page or "")
                for token, (times, place, text) in own.items():
                    vector = xxhash.xxh32_intdigest(f"{mark}:{times}")
                    row = sums.setdefault((host, token), [0, 0, 0, 0, text, text, 0])
                    row[:] = [row[0] + 1, row[1] + times, row[2] + vector, row[3] | different, min(row[4], text),
                              max(row[5], text), row[6] + place]
            if len(sums) > 200_000:
                yield rows(sums)
                sums = {}
        if sums:
            yield rows(sums)

    names = ["host", "token", "pages", "times", "vector", "different", "first_text", "last_text", "places"]

    def rows(sums: dict) -> pa.RecordBatch:
        columns = list(zip(*[(*key, *values) for key, values in sums.items()]))
        return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if n == "host" else pa.int64())
                                           for n, c in zip(names, columns)], names)

    counted = pages.mapInArrow(count, "host string, " + ", ".join(f"{n} long" for n in names[1:]))
    tokens = stored(counted.groupBy("host", "token").agg(
        F.sum("pages").alias("pages"), F.sum("times").alias("times"), F.sum("vector").alias("vector"),
        F.bit_count(F.bit_or("different")).alias("different"), F.min("first_text").alias("first_text"),
        F.max("last_text").alias("last_text"), F.sum("places").alias("places"))
        .where(F.col("different") >= TEMPLATE_PAGES), "page-tokens")
    hosts = tokens.where(F.col("token") == 0).select("host", F.col("pages").alias("host_pages"))
    repeats = (F.col("first_text") == F.col("last_text")) & (F.col("first_text") != 0)
    classes = (tokens.where(F.col("token") != 0).join(small_side(hosts, BROADCAST_HOSTS), "host")
               .where(F.col("pages") >= TEMPLATE_SHARE * F.col("host_pages"))
               .groupBy("host", "pages", "times", "vector")
               .agg(F.array_sort(F.collect_list(F.struct((F.col("places") / F.col("pages")).alias("place"), "token",
                                                         repeats.alias("repeats")))).alias("members"))
               .where(F.exists("members", lambda m: m["repeats"])))
    return classes.groupBy("host").agg(F.collect_list(F.struct(
        F.col("members.token").alias("tokens"), F.col("members.repeats").alias("repeats"))).alias("template"))


def article_text(page: str, template: list[dict] | None) -> str:
    """The page's running text without the elements that repeat their text on the host's pages."""
    tokens, parents, blocks = read_page(page)
    repeated: set[int] = set()
    if template:
        places: dict[int, int] = {}
        for place, token in enumerate(tokens):
            places.setdefault(token, place)
        for group in template:
            found = [places.get(token, -1) for token in group["tokens"]]
            if found[0] >= 0 and found == sorted(found):
                repeated.update(token for token, same in zip(group["tokens"], group["repeats"]) if same)
    dropped = [False] * len(tokens)
    for element in range(1, len(tokens)):
        dropped[element] = dropped[parents[element]] or tokens[element] in repeated
    return "\n".join(text for element, text in blocks if not dropped[element])


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` to rows with ``url`` and ``html``: the article's blocks in page order, one per line.

    White space inside a block becomes one space and character references are
    decoded. Null, empty and text-free pages give an empty string. Pages
    without a usable url share one nameless host. All rows and the other
    columns stay.
    """
    rest = [c for c in pages.columns if c not in ("html", "text")]
    hosted = pages.select(F.struct(*rest).alias("row"), _host(F.col("url")).alias("host"), F.col("html").cast("string"))
    templates = stored(host_templates(hosted.select("host", "html")), "page-templates")
    sizes = F.aggregate("template", F.lit(0), lambda n, group: n + F.size(group["tokens"]))
    if (templates.agg(F.sum(sizes)).first()[0] or 0) <= BROADCAST_TOKENS:
        templates = F.broadcast(templates)
    schema = hosted.select("row").schema.add("text", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "html"):
            texts = [article_text(page or "", template)
                     for page, template in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    joined = hosted.join(templates, "host", "left").select("row", "html", "template")
    return joined.mapInArrow(run, schema).select("row.*", "text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
