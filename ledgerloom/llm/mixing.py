"""Mixing sources to target weights in fixed-length blocks of words.

Each source's documents lie end to end and are cut into blocks. The mix has a
fixed number of slots per source. A permutation deals all slots to output
shards, so the sources of a shard are a multinomial draw that adds up to the
targets over all shards (drawn without replacement); a second permutation, one
per source, says which block a slot holds. Blocks and documents then meet by index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.maps import hashed

from .numbering import with_start
from .storage import staged

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"
BLOCK_WORDS = 128
SHARD_SLOTS = 8192
# Slot tickets of one source are looked up in runs of this length.
TICKET_RUN = 4096
ROUNDS = 6


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(rows: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """How many words the mix takes from each source of ``rows`` (``source``, ``size``).

    Sources in code-point order, null last, get the ``weights`` in turn and
    divide ``share`` times all words among them. A target stops at ``most``
    times its source's size, and the others share the excess by weight.
    """
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "number", F.row_number().over(by_name)).withColumn(
        "weight", F.element_at(F.lit(list(weights)), (F.col("number") - 1) % len(weights) + 1).cast("double")).withColumn(
        "limit", F.col("source_size") * most)
    # Words per unit of weight if exactly the sources before this one were at their limits; the greatest such level is the true one.
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    before, rest = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    targets = sources.withColumn("level", level).withColumn("target", F.least("limit", F.max("level").over(everything) * F.col("weight")))
    return targets.withColumn("blocks", blocks).withColumn("slots", F.when(F.col("source_size") > 0, F.round(
        blocks * F.col("target") / F.col("source_size"))).otherwise(0).cast("long")).withColumn(
        "base", F.coalesce(F.sum("slots").over(Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).select(
        "source", "number", "source_size", "target", "blocks", "slots", "base")


def draw_slots(targets: DataFrame) -> DataFrame:
    """The mix itself: which block (``number``, ``block``) each slot of each output shard holds."""
    total = targets.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    run = F.explode(F.sequence(F.floor(F.col("base") / TICKET_RUN), F.floor((F.col("base") + F.col("slots") - 1) / TICKET_RUN)))
    runs = targets.where("slots > 0").select("number", "blocks", "base", "slots", run.alias("run"))
    tickets = targets.sparkSession.range(total).select(
        F.floor(F.col("id") / SHARD_SLOTS).alias("shard"), (F.col("id") % SHARD_SLOTS).alias("slot"),
        _permuted(F.col("id"), F.lit(max(total, 1)), F.lit(total)).alias("ticket"))
    own = F.col("ticket") - F.col("base")
    return (tickets.withColumn("run", F.floor(F.col("ticket") / TICKET_RUN)).join(runs, "run")
            .where((own >= 0) & (own < F.col("slots")))
            .select("shard", "slot", "number", _permuted(own % F.col("blocks"), F.col("blocks"), F.col("number")).alias("block")))


def _permuted(index: Column, size: Column, seed: Column) -> Column:
    """A pseudorandom place in ``range(size)`` for each index, all different.

    A Feistel network permutes the places of the next larger square grid. An
    index that lands outside ``range(size)`` goes on until it is inside. At most
    as many steps are needed as places lie outside, about twice the square
    root of ``size``, and as few indexes need any.
    """
    side = (F.floor(F.sqrt(size.cast("double"))) + 1).cast("long")

    def step(place: Column) -> Column:
        start = F.struct(F.floor(place / side).cast("long").alias("left"), (place % side).alias("right"))
        ends = F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, lambda s, r: F.struct(
            s["right"].alias("left"), ((s["left"] + F.pmod(F.xxhash64(s["right"], seed, r), side)) % side).alias("right")))
        return F.aggregate(F.array(ends), F.lit(0).cast("long"), lambda _, e: e["left"] * side + e["right"])

    first = F.transform(F.array(index.cast("long")), step)
    return F.get(F.transform(first, lambda place: F.when(place < size, place).otherwise(F.aggregate(
        F.sequence(F.lit(1).cast("long"), side * side - size), place, lambda at, _: F.when(at < size, at).otherwise(step(at))))), F.lit(0))


def mix_sources(documents: DataFrame, size: Column | None = None, weights: tuple[int, ...] = (3, 1, 2),
                share: float = 1.5, most: float = 2.0) -> DataFrame:
    """What the mix takes from every document.

    ``documents`` has ``doc_id`` and ``source``, and ``text`` unless ``size``
    gives the number of words. Returns a row per input row: ``row`` (a struct of
    all input columns), ``size``, ``source_size``, ``target``, ``taken`` (words,
    repeats counted) and ``parts``, the taken stretches as (first word from 1,
    number of words, times). Reruns agree. No document is taken more than
    ``most`` times if that is a whole number. Null sources form one source; a
    null or empty text has size 0 and nothing is taken from it.
    """
    sized = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), "source",
                             (word_count() if size is None else size).alias("size"))
    sized = sized.withColumn("tie", hashed(sized, "row"))
    targets = source_targets(sized, weights, share, most)
    draws = draw_slots(targets).groupBy("number", "block").agg(F.count("*").alias("times"))
    named = targets.select(F.col("source").alias("name"), "number", "source_size", "target")
    placed = with_start(sized.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name", "source"),
                        "size", ["id", "tie"], within="number")
    end = F.col("start") + F.col("size")
    own = placed.where("size > 0").select("number", "start", end.alias("end"), F.explode(F.sequence(
        F.floor(F.col("start") / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS))).alias("block"))
    first, last = F.greatest("start", F.col("block") * BLOCK_WORDS), F.least("end", (F.col("block") + 1) * BLOCK_WORDS)
    parts = own.join(draws, ["number", "block"]).groupBy("number", "start").agg(
        F.sum((last - first) * F.col("times")).alias("taken"),
        F.array_sort(F.collect_list(F.struct((first - F.col("start") + 1).cast("int").alias("first"),
                                             (last - first).cast("int").alias("words"), "times"))).alias("parts"))
    nothing = F.col("size") == 0
    return placed.join(parts, ["number", "start"], "left").select(
        "row", "size", "source_size", "target", F.when(nothing, 0).otherwise(F.coalesce("taken", F.lit(0))).cast("long").alias("taken"),
        F.when(~nothing, F.col("parts")).alias("parts"))


def mixed_documents(documents: DataFrame, **settings) -> DataFrame:
    """The mix as documents: the input's columns, with the taken words as ``text``.

    A document that is taken once and whole comes through unchanged. Of others
    the first copy holds the words taken at least once, the second those taken
    at least twice, and so on; a document of which nothing is taken goes.
    """
    # Only sizes take part in the mixing; the texts then move once, to their shares.
    packed = documents.select(F.struct("*").alias("row"))
    packed = packed.withColumn("key", hashed(packed, "row"))
    sizes = staged(packed.select("key", "row.doc_id", "row.source", word_count("row.text").alias("words")), "word-counts")
    shares = mix_sources(sizes, F.col("words"), **settings).where("taken > 0").groupBy("row.key").agg(
        F.collect_list(F.struct("size", "parts")).alias("shares"))
    mixed = packed.join(shares, "key").dropDuplicates(["key"]).select("row", F.explode("shares").alias("share")).select(
        "row", "share.size", "share.parts").withColumn(
        "copy", F.explode(F.sequence(F.lit(1).cast("long"), F.array_max("parts.times"))))
    parts = F.filter("parts", lambda p: p["times"] >= F.col("copy"))
    words = F.split(F.regexp_replace("row.text", f"^{WHITE_SPACE}", ""), WHITE_SPACE)
    whole = F.aggregate(parts, F.lit(0), lambda n, p: n + p["words"]) == F.col("size")
    text = F.when(whole, F.col("row.text")).otherwise(F.array_join(F.flatten(
        F.transform(parts, lambda p: F.slice(words, p["first"], p["words"]))), " "))
    return mixed.withColumn("row", F.col("row").withField("text", text)).select("row.*").select(documents.columns)
