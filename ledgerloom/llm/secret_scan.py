"""Finding credentials in text: known formats, and strings that look random.

Known formats are regular expressions. Other secrets show by their letters:
two character Markov models, one of random strings and one of ordinary
identifiers, are compared by log-likelihood ratio.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
LONG_STRING = r"[A-Za-z0-9+/_=-]{20,}"
# Shorter than what is judged, so that an unknown secret doesn't count as ordinary.
IDENTIFIER = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{6,19}(?![A-Za-z0-9+/_=-])"
# Spans at one place are listed in this order.
KINDS = ["assign", "access", "hex", "random"]
CODES = 128
MOST = 2.0
# Spans of one text are handled in blocks of this many, so that the time grows with their number and not with its square.
BLOCK_SPANS = 128


def fit_random_strings(documents: DataFrame, sample: int = 4000) -> list[float]:
    """Log-likelihood ratio (random to ordinary) of each pair of ASCII characters.

    Up to ``sample`` documents, picked by a hash, give labelled samples:
    digests of their ids, in Base64, are random; the
    short identifiers in their texts outside known secrets are ordinary. Entry
    ``128 * a + b`` is for ``b`` after ``a``. Every pair counts once more than it
    was seen, and no ratio exceeds ``MOST``, so that one pair can't decide.
    """
    picked = documents.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    digests = F.split(F.base64(F.unhex(F.sha2(F.col("doc_id").cast("string"), 512))), r"\s+")
    ordinary = F.regexp_replace(F.regexp_replace("text", ASSIGNED, " "), f"{ACCESS_KEY}|{HEX}", " ")
    labelled = rows.select(F.lit(True).alias("random"), F.explode(digests).alias("string")).unionByName(
        rows.select(F.lit(False).alias("random"), F.explode(F.regexp_extract_all(ordinary, F.lit(IDENTIFIER), F.lit(0))).alias("string")))
    codes = F.transform(F.split("string", ""), lambda c: F.ascii(c))
    pairs = labelled.where("string is not null").select("random", codes.alias("codes")).select("random", F.explode(F.arrays_zip(
        F.slice("codes", 1, F.size("codes") - 1).alias("a"), F.slice("codes", 2, F.size("codes") - 1).alias("b"))).alias("pair"))
    seen = {(r.random, r.a, r.b): r.n for r in pairs.groupBy("random", "pair.a", "pair.b").agg(F.count("*").alias("n")).collect()}

    after = Counter()
    for (random, a, _), n in seen.items():
        after[random, a] += n

    def log_share(random: bool, a: int, b: int) -> float:
        return math.log((seen.get((random, a, b), 0) + 1) / (after[random, a] + CODES))

    return [max(-MOST, min(MOST, log_share(True, a, b) - log_share(False, a, b))) for a in range(CODES) for b in range(CODES)]


def find_secrets(documents: DataFrame, ratios: list[float], threshold: float = 12.0) -> DataFrame:
    """The places of secrets in every text.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.
    Returns a row per input row: ``doc_id`` and ``spans``, an array of (start,
    kind, end) in code points, the end not included, by start and then by
    kind. Kinds number ``KINDS``: a value of six characters or more assigned to
    a name like ``token``; an access key; 24 or more hexadecimal digits; and
    strings of 20 or more characters, apart from the former, whose
    log-likelihood ratio reaches ``threshold``. A null or empty text has none.
    Very long texts with tens of thousands of secrets take seconds.
    """
    text = F.coalesce("text", F.lit(""))
    known = F.concat(
        F.filter(_matches(text, ASSIGNED, 0, group=2), lambda m: m["length"] >= 6), _matches(text, ACCESS_KEY, 1), _matches(text, HEX, 2))
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")

    def looks_random(match: Column) -> Column:
        codes = F.transform(F.split(match["string"], ""), lambda c: F.ascii(c))
        score = F.aggregate(codes, F.struct(F.lit(0.0).alias("sum"), F.lit(-1).alias("last")), lambda s, c: F.struct(
            (s["sum"] + F.when(s["last"] < 0, 0.0).otherwise(F.get(table, s["last"] * CODES + c))).alias("sum"), c.alias("last")))
        return score["sum"] >= threshold

    def overlap(a: Column, b: Column) -> Column:
        return (a["start"] < b["end"]) & (b["start"] < a["end"])

    blocks = F.transform(_blocks(F.col("known")), lambda spans: F.struct(
        F.array_min(spans["start"]).alias("start"), F.array_max(spans["end"]).alias("end"), spans.alias("spans")))
    apart = _with(blocks, lambda known: F.filter(_matches(text, LONG_STRING, 3), lambda m: ~F.exists(
        known, lambda block: overlap(block, m) & F.exists(block["spans"], lambda k: overlap(k, m)))))
    rows = documents.select(F.col("doc_id").cast("long"), "text", known.alias("known"))
    return rows.select("doc_id", F.transform(F.array_sort(F.concat("known", F.filter(apart, looks_random))), lambda m: F.struct(
        m["start"].alias("start"), m["kind"].alias("kind"), m["end"].alias("end"))).alias("spans"))


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it for every element of an array."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _blocks(values: Column) -> Column:
    """An array as an array of arrays of up to ``BLOCK_SPANS`` values."""
    return _with(values, lambda all_values: F.when(F.size(all_values) == 0, F.array()).otherwise(F.transform(
        F.sequence(F.lit(0), F.floor((F.size(all_values) - 1) / BLOCK_SPANS).cast("int")),
        lambda i: F.slice(all_values, i * BLOCK_SPANS + 1, F.lit(BLOCK_SPANS)))))


def _matches(text: Column, pattern: str, kind: int, group: int = 0) -> Column:
    """Leftmost matches that don't overlap. Each starts where the texts between
    matches and the matches before it end."""
    matches, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    none = F.array().cast("array<struct<start:int,kind:int,end:int,length:int,string:string>>")

    def place(begin: Column) -> Callable[[Column, Column], Column]:
        def add(done: Column, part: Column) -> Column:
            start = F.when(F.size(done) == 0, begin).otherwise(F.element_at(done, -1)["end"]) + part["between"]
            return F.concat(done, F.array(F.struct(
                start.alias("start"), F.lit(kind).alias("kind"), (start + F.length(part["match"])).alias("end"),
                F.length(part["value"]).alias("length"), part["match"].alias("string"))))
        return add

    def length(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda n, part: n + part["between"] + F.length(part["match"]))

    parts = F.arrays_zip(matches.alias("match"), F.transform(F.slice(between, 1, F.size(matches)), F.length).alias("between"), values.alias("value"))
    # Where each block starts: the last sum is that of the whole text and has no block.
    sums = lambda blocks: F.aggregate(blocks, F.array(F.lit(0)), lambda done, block: F.concat(done, F.array(F.element_at(done, -1) + length(block))))
    placed = _with(_blocks(parts), lambda blocks: F.flatten(F.zip_with(blocks, F.slice(sums(blocks), 1, F.size(blocks)), lambda block, begin: (
        F.aggregate(block, none, place(begin))))))
    return F.when(text.rlike(pattern), placed).otherwise(none)
