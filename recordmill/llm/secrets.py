"""Find credentials in texts: fixed key formats, and random-looking strings by sliding-window entropy.

A candidate string is cut into overlapping windows. The Shannon entropy of each
window follows from character counts that are updated by one character in and
one out. Every character class has its own limit, since a random hex string has
less entropy per character than a random base64 string. A candidate may join
several strings, as paths do: credentials of a fixed format and known harmless
parts are cut out of it, and what is left is judged on its own.

Texts are searched in pieces that no match can run across, so that the time
grows with the length of a text, however many matches it has.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordmill.tables import read_table

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
MIN_ASSIGNED_CHARS = 6
# Lower-case strings one of which every match of ``ASSIGN`` contains; far cheaper to look for.
ASSIGN_NAMES = ["password", "passwd", "secret", "token", "apikey", "api_key"]
KINDS = ["assign", "access", "hex", "entropy"]  # in the order in which equal starts are listed

WINDOW = 20
CANDIDATE = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"  # also covers every hex key
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# Character class, the pattern of its candidates, and the least bits per character of a suspicious window.
CLASSES = [("hex", "^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+$", 3.0),
           ("mixed", "^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z]).+$", 3.8),
           ("one case", "^(?=.*[0-9])(?=.*[A-Za-z]).+$", 3.7)]
# Harmless parts of candidates: runs of letters and digits with one of these words, and UUIDs.
ALLOWED_WORDS = "(?i:example|placeholder|changeme|abcdefghij|0123456789)"
ALLOWED_RUN = f"(?<![A-Za-z0-9])[A-Za-z0-9]*?{ALLOWED_WORDS}[A-Za-z0-9]*+"
UUID = "(?<![0-9A-Za-z])[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}(?![0-9A-Za-z])"
# At least 2,000 characters, up to one that no match contains or to a space between two strings.
PIECE = r"""(?s).{2000}.*?(?:[^A-Za-z0-9+/_.=\-"':\x20]|(?<=[^:=\x20])\x20(?=[^:=\x20])|\z)|.+"""
SPANS = "array<struct<start:int,order:int,end:int>>"


def _located(text: Column, matches: Column, kind: str) -> Column:
    """Spans of successive matches, by code points.

    No pattern depends on what surrounds a match, except that runs of characters
    are matched whole. So the next match starts where its string first occurs
    after the end of the match before it.
    """
    start = F.struct(F.lit(1).alias("next"), F.array().cast(SPANS).alias("spans"))

    def place(acc: Column, match: Column) -> Column:
        at = F.call_function("locate", match, text, acc["next"])
        end = at + F.length(match)
        span = F.struct((at - 1).alias("start"), F.lit(KINDS.index(kind)).alias("order"), (end - 1).alias("end"))
        return F.struct(end.alias("next"), F.array_append(acc["spans"], span).alias("spans"))

    return F.aggregate(matches, start, place, lambda acc: acc["spans"])


def _blanked(text: Column, spans: Column) -> Column:
    """The text with a space for every character of the spans, which are sorted by start and may overlap."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def blank(acc: Column, s: Column) -> Column:
        first, end = F.greatest(acc["at"], s["start"]), F.greatest(acc["at"], s["end"])
        return F.struct(end.alias("at"), F.concat(acc["parts"], F.array(
            F.substring(text, acc["at"] + 1, first - acc["at"]), F.repeat(F.lit(" "), end - first))).alias("parts"))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, blank, lambda acc: F.concat(
        F.array_join(acc["parts"], ""), F.substring(text, acc["at"] + 1, F.length(text))))).otherwise(text)


def random_window(candidate: Column, limit: Column, window: int = WINDOW) -> Column:
    """First and last character of the windows with at least ``limit`` bits per character.

    Null if there are none, or if ``limit`` is null.
    """
    term = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)])
    codes = F.transform(F.split(candidate, ""), lambda c: F.call_function("instr", F.lit(ALPHABET), c))
    state = F.struct(codes.alias("codes"), F.array_repeat(F.lit(0), len(ALPHABET) + 1).alias("counts"),
                     F.lit(0.0).alias("sum"), limit.alias("limit"), F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"))

    def slide(s: Column, i: Column) -> Column:
        came, left = F.get(s["codes"], i), F.when(i >= window, F.get(s["codes"], i - window)).otherwise(F.lit(-1))
        n_in, n_out = F.get(s["counts"], came), F.get(s["counts"], left)
        # The sum of n * log2(n) changes only for the character that comes and the one that leaves.
        total = F.when(came == left, s["sum"]).otherwise(
            s["sum"] + F.get(term, n_in + 1) - F.get(term, n_in)
            + F.when(left >= 0, F.get(term, n_out - 1) - F.get(term, n_out)).otherwise(0.0))
        counts = F.transform(s["counts"], lambda n, k: n + (k == came).cast("int") - (k == left).cast("int"))
        high = (i >= window - 1) & (math.log2(window) - total / window >= s["limit"])
        return F.struct(s["codes"].alias("codes"), counts.alias("counts"), total.alias("sum"), s["limit"].alias("limit"),
                        F.when(high & s["first"].isNull(), i - (window - 1)).otherwise(s["first"]).alias("first"),
                        F.when(high, i).otherwise(s["last"]).alias("last"))

    steps = F.when(limit.isNotNull(), F.sequence(F.lit(0), F.length(candidate) - 1))
    return F.aggregate(steps, state, slide,
                       lambda s: F.when(s["first"].isNotNull(),
                                        F.struct(s["first"].alias("first"), s["last"].alias("last"))))


def _limit(candidate: Column) -> Column:
    """The entropy limit of the candidate's character class; null for plain words and numbers."""
    limit = F.lit(None).cast("double")
    for _, pattern, bits in reversed(CLASSES):
        limit = F.when(candidate.rlike(pattern), F.lit(bits)).otherwise(limit)
    return limit


def _matches(text: Column, pattern: str, possible: Column | None = None) -> Column:
    """All matches, if ``possible``; it is a test that costs less than the search."""
    found, none = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.array().cast("array<string>")
    return F.coalesce(found, none) if possible is None else F.when(possible, found).otherwise(none)


def _searched(text: Column) -> Column:
    """The pieces of a text, each with its ``text`` and its ``spans``, by start and then kind, counted from its own start."""
    def fixed_formats(piece: Column) -> Column:
        lowered, named = F.lower(piece), F.lit(False)
        for name in ASSIGN_NAMES:
            named = named | F.contains(lowered, F.lit(name))
        return F.struct(piece.alias("text"), _matches(piece, CANDIDATE).alias("candidates"),
                        _matches(piece, ASSIGN, named).alias("assign"),
                        _matches(piece, ACCESS, F.contains(piece, F.lit("AKIA"))).alias("access"))

    def base(p: Column) -> Column:
        # A match with a short value is no secret, but the text it covers is not searched again.
        assigned = F.filter(_located(p["text"], p["assign"], "assign"), lambda s, i: F.length(
            F.regexp_extract(F.get(p["assign"], i), ASSIGN, 2)) >= MIN_ASSIGNED_CHARS)
        hexes = _matches(p["text"], HEX, F.exists(p["candidates"], lambda c: c.rlike(HEX)))
        spans = F.concat(assigned, _located(p["text"], p["access"], "access"), _located(p["text"], hexes, "hex"))
        # Only pieces with a candidate that may be random are cut and searched once more.
        return F.struct(p["text"].alias("text"), F.array_sort(spans).alias("spans"),
                        F.exists(p["candidates"], lambda c: _limit(c).isNotNull()).alias("random"))

    def without_base(p: Column) -> Column:
        rest = F.when(p["random"], F.regexp_replace(_blanked(p["text"], p["spans"]), F.lit(UUID), F.lit(" " * 36)))
        return F.struct(p["text"].alias("text"), p["spans"].alias("spans"), rest.alias("rest"))

    def without_allowed(p: Column) -> Column:
        allowed = _located(p["rest"], _matches(p["rest"], ALLOWED_RUN), "entropy")
        rest = F.when(p["rest"].rlike(ALLOWED_WORDS), _blanked(p["rest"], allowed)).otherwise(p["rest"])
        return F.struct(p["text"].alias("text"), p["spans"].alias("spans"), rest.alias("rest"))

    def with_random(p: Column) -> Column:
        def suspicious(span: Column) -> Column:
            string = F.substring(p["rest"], span["start"] + 1, span["end"] - span["start"])
            return F.transform(F.array(random_window(string, _limit(string))), lambda w: F.when(w.isNotNull(), F.struct(
                (span["start"] + w["first"]).alias("start"), span["order"].alias("order"),
                (span["start"] + w["last"] + 1).alias("end"))))

        places = _located(p["rest"], _matches(p["rest"], CANDIDATE), "entropy")
        more = F.filter(F.flatten(F.transform(places, suspicious)), lambda s: s.isNotNull())
        return F.struct(p["text"].alias("text"), F.when(p["rest"].isNotNull(), F.array_sort(F.concat(p["spans"], more)))
                        .otherwise(p["spans"]).alias("spans"))

    pieces = _matches(text, PIECE)
    for step in (fixed_formats, base, without_base, without_allowed, with_random):
        pieces = F.transform(pieces, step)
    return pieces


def find_secrets(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``, the array of spans (start, end, kind) found in each text, by start and then kind.

    Positions count code points and ``end`` is exclusive. Kinds: ``assign`` (a
    credential name with a value of six or more characters), ``access`` (access
    key ids), ``hex`` (24 or more hex digits) and ``entropy`` (random-looking
    strings that no other kind covers). Null and empty texts have no spans.
    Needs no column besides ``text``; all rows and columns stay.
    """
    # Other columns travel in one struct, so that their names cannot clash with those used here.
    pieces = df.select(F.struct(*[c for c in df.columns if c != "secrets"]).alias("row"), _searched(F.col(text)).alias("_pieces"))
    starts = F.aggregate("_pieces", F.array(F.lit(0)), lambda at, p: F.array_append(
        at, F.element_at(at, -1) + F.length(p["text"])))
    names = F.array(*[F.lit(k) for k in KINDS])
    spans = F.flatten(F.zip_with("_pieces", starts, lambda p, at: F.transform(
        F.coalesce(p["spans"], F.array().cast(SPANS)), lambda s: F.struct(
            (at + s["start"]).alias("start"), (at + s["end"]).alias("end"), F.get(names, s["order"]).alias("kind")))))
    return pieces.select("row.*", spans.alias("secrets"))


def redact_secrets(df: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace every secret in the texts by ``mark``; all rows and columns stay, and null texts stay null."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def clean(p: Column) -> Column:
        def cut(acc: Column, s: Column) -> Column:
            inside = s["start"] < acc["at"]  # overlaps the secret before it
            before = F.substring(p["text"], acc["at"] + 1, s["start"] - acc["at"])
            return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                            F.when(inside, acc["parts"]).otherwise(
                                F.concat(acc["parts"], F.array(before, F.lit(mark)))).alias("parts"))

        return F.when(F.size(p["spans"]) > 0, F.aggregate(p["spans"], start, cut, lambda acc: F.concat(
            F.array_join(acc["parts"], ""), F.substring(p["text"], acc["at"] + 1, F.length(p["text"]))))).otherwise(p["text"])

    cleaned = F.when(F.col(text).isNotNull(), F.array_join(F.transform(_searched(F.col(text)), clean), ""))
    return df.select(*[cleaned.alias(c) if c == text else F.col(c) for c in df.columns])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, positions and a digest of the secrets in every document."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "secrets")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["kind"] != "entropy")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, KINDS[:3]), F.sha2(F.encode(listed(base), "UTF-8"), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
