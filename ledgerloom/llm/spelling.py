"""Grouping words that differ by one letter under their most frequent form.

Of two words at most one edit apart, either the first or the second half of one
stands unchanged at the same end of the other. So every word is looked up twice:
its first half exactly, going on to the right with one error, and its second half
exactly, going on to the left with one error. An FM-index answers this with
intervals of suffix ranks, letter by letter and without comparing words. Both
halves start where a word starts or ends, so each direction needs an index of
that direction only. The vocabulary is sorted into ranges, once from the left and
once from the right, and each range has an index of its own.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import staged

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words in one index.
INDEX_WORDS = 1 << 14
FOUND = "word string, n_near long, form string, form_n long"


def letter_runs(text: Column) -> Column:
    """The maximal runs of Latin letters in a text, with A-Z in lower case. Null has none."""
    return F.coalesce(F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(LETTERS), F.lit(0)), F.array().cast("array<string>"))


def spelling_variants(occurrences: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """The form and root of every word, and how many near words it has.

    ``occurrences`` has a row with ``word`` for each time a word is used; other
    columns, nulls and words of fewer than ``shortest`` code points or ``least``
    uses are ignored. Words are near if one letter was inserted, deleted or
    replaced. A word's ``form`` is its near word with most uses (of equal ones
    the first in code-point order) if these are at least ``ratio`` times its
    own, else null. ``root`` follows the forms to the last. Returns a row per
    word: ``word``, ``form``, ``root``, ``n`` (uses), ``n_near`` and ``form_n``.
    ``ratio`` must be 2 or more, so that forms can't lead back.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more")
    words = staged(occurrences.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
                   .where(F.col("n") >= least), "vocabulary")
    near = near_words(words)
    known = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(
        -F.col("best.minus_n") >= ratio * F.col("n"), F.struct(F.col("best.form").alias("form"), (-F.col("best.minus_n")).alias("n"))).alias("to"))
    known = staged(known.select("word", F.col("to.form").alias("form"), "n", "n_near", F.col("to.n").alias("form_n")), "forms")
    return known.join(_roots(known), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(known: DataFrame) -> DataFrame:
    """The end of each word's chain of forms. Every step doubles the distance covered."""
    links = staged(known.where("form is not null").select("word", F.col("form").alias("root")), "links")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = staged(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "links")
        links = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return links


def near_words(words: DataFrame) -> DataFrame:
    """For each of the distinct ``words`` (``word``, ``n``) with near words: their
    number ``n_near``, and ``best``, the one with the largest ``n``."""
    count = math.ceil(words.count() / INDEX_WORDS)
    if not count:
        return words.sparkSession.createDataFrame([], "word string, n_near long, best struct<minus_n:long,form:string>")
    left, right = (_near(words, count, from_right) for from_right in (False, True))
    best = F.min(F.struct((-F.col("form_n")).alias("minus_n"), "form"))
    return left.unionByName(right).groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))


def _near(words: DataFrame, count: int, from_right: bool) -> DataFrame:
    """Near words that share the first half (``from_right``: the second half, but not the first)."""
    key = F.reverse("word") if from_right else F.col("word")
    ranges = staged(words.withColumn("key", key).repartitionByRange(count, "key").withColumn("range", F.spark_partition_id()), "word-ranges")
    # One row per range: a few bytes for every INDEX_WORDS words.
    bounds = ranges.groupBy("range").agg(F.min("key").alias("low"), F.max("key").alias("high")).orderBy("low").collect()
    numbers, lows, highs = zip(*bounds)

    @F.pandas_udf("array<int>")
    def ranges_with(keys: pd.Series) -> pd.Series:
        halves = [key[:_exact(len(key), from_right)] for key in keys]
        return pd.Series([list(numbers[bisect_left(highs, half):bisect_right(lows, half + "\U0010ffff")]) for half in halves])

    def search(indexed: pa.Table, asked: pa.Table) -> pa.Table:
        indexed, keys = indexed.to_pandas(), sorted(asked["key"].to_pylist())
        query, match = find_near(sorted(indexed["key"]), keys, [_exact(len(k), from_right) for k in keys])
        return _summary(indexed.sort_values("key", ignore_index=True), keys, query, match, from_right)

    asked = ranges.select("key", F.explode(ranges_with("key")).alias("range"))
    return ranges.groupBy("range").cogroup(asked.groupBy("range")).applyInArrow(search, FOUND)


def _exact(length: int, from_right: bool) -> int:
    return length - length // 2 if from_right else length // 2


def _summary(indexed: pd.DataFrame, keys: list[str], query: np.ndarray, match: np.ndarray, from_right: bool) -> pa.Table:
    """Number and best of the matches of each query."""
    words = [k[::-1] for k in keys] if from_right else keys
    if from_right:
        # Those that share the first half too were found from the left.
        forms = indexed["word"].tolist()
        new = [not forms[m].startswith(words[q][:len(words[q]) // 2]) for q, m in zip(query.tolist(), match.tolist())]
        query, match = query[new], match[new]
    place = np.empty(len(indexed), np.int64)
    ranked = indexed.assign(minus_n=-indexed["n"]).sort_values(["minus_n", "word"])
    place[ranked.index] = np.arange(len(ranked))
    best = np.full(len(keys), len(indexed))
    np.minimum.at(best, query, place[match])
    counts = np.bincount(query, minlength=len(keys))
    found = np.flatnonzero(counts)
    top = ranked.iloc[best[found]]
    return pa.table([pa.array([words[q] for q in found], pa.string()), pa.array(counts[found], pa.int64()),
                     pa.array(top["word"].tolist(), pa.string()), pa.array(top["n"].tolist(), pa.int64())], ["word", "n_near", "form", "form_n"])


class RankIndex:
    """FM-index of distinct words that are read from their start.

    It ranks all beginnings of the words by their letters from the last to the
    first. Those that end in the same letters have neighbouring ranks, an
    interval, and one search in ``follows`` tells where the interval goes when a
    letter is added. Letter 0 is the delimiter after each word.
    """

    def __init__(self, letters: np.ndarray, sizes: np.ndarray):
        """``letters``: those of all words (1 or more), one word after another."""
        n = len(letters) + len(sizes)
        start = np.cumsum(sizes + 1) - sizes - 1
        after = np.zeros(n, np.int64)
        inside = np.ones(n, bool)
        inside[start + sizes] = False
        after[inside] = letters
        depth = np.arange(n) - np.repeat(start, sizes + 1)
        rank = np.where(depth > 0, np.roll(after, 1), 0)
        span = 1
        while span <= sizes.max():
            # Doubling: ranks by the last ``span`` letters, then by those before them.
            before = np.where(depth >= span, rank[np.maximum(np.arange(n) - span, 0)], 0)
            rank = np.unique(rank * (int(rank.max()) + 1) + before, return_inverse=True)[1]
            span *= 2
        order = np.argsort(rank, kind="stable")
        self.n = n
        self.words = len(sizes)
        self.follows = np.sort(after[order] * n + np.arange(n))
        self.word = np.repeat(np.arange(len(sizes)), sizes + 1)[order[self.follows[:len(sizes)]]]

    def add(self, letter, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after one more letter; empty ones have ``low == high``."""
        return np.searchsorted(self.follows, letter * self.n + low), np.searchsorted(self.follows, letter * self.n + high)


def find_near(words: list[str], queries: list[str], exact: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """All (query number, word number) with one letter inserted, deleted or
    replaced after the first ``exact`` letters of the query. Words are distinct."""
    codes, sizes = _letters(words + queries)
    alphabet, codes = np.unique(codes, return_inverse=True)
    codes += 1
    split = int(sizes[:len(words)].sum())
    index = RankIndex(codes[:split], sizes[:len(words)])
    used = np.unique(codes[:split])
    pattern, size, exact = codes[split:], sizes[len(words):], np.asarray(exact)
    first = np.cumsum(size) - size
    known = set(words)
    own = np.fromiter((q in known for q in queries), np.int64, len(queries))

    # Queries read without an error so far, and searches (query, low, high) with one error, both after ``t`` letters.
    true = np.arange(len(queries))
    low, high = np.zeros(len(queries), np.int64), np.full(len(queries), index.words)
    wrong = [np.zeros((3, 0), np.int64)]
    found = []
    for t in range(int(size.max(initial=0)) + 1):
        following = []
        may = true[t >= exact[true]]
        ends = size[may] == t
        letter = np.where(ends, 0, pattern[np.minimum(first[may] + t, len(pattern) - 1)])
        for other in used:
            a, b = index.add(other, low[may], high[may])
            # A letter inserted before an equal one counts as inserted after it.
            hit = (b > a) & (letter != other)
            state = np.stack([may, a, b])
            wrong.append(state[:, hit])
            following.append(state[:, hit & ~ends])
        later = pattern[np.minimum(first[may] + t + 1, len(pattern) - 1)]
        last_of_run = (size[may] == t + 1) | (later != letter)
        left_out = may[~ends & last_of_run]
        following.append(np.stack([left_out, low[left_out], high[left_out]]))

        query, a, b = np.concatenate(wrong, axis=1)
        letter = np.where(size[query] == t, 0, pattern[np.minimum(first[query] + t, len(pattern) - 1)])
        a, b = index.add(letter, a, b)
        complete = (letter == 0) & (b > a)
        found.append(np.stack([query[complete], index.word[a[complete]]]))
        going = (letter > 0) & (b > a)
        wrong = [np.stack([query, a, b])[:, going], *following]

        true = true[size[true] > t]
        low[true], high[true] = index.add(pattern[first[true] + t], low[true], high[true])
        # Where only the query itself is left, no other word can follow.
        true = true[high[true] - low[true] > own[true]]
        if not len(true) and not any(w.shape[1] for w in wrong):
            break
    query, word = np.concatenate(found, axis=1)
    return query, word


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words, one after another, and their numbers."""
    return (np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64),
            np.fromiter(map(len, words), np.int64, len(words)))
