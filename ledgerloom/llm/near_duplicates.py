"""Near-duplicate documents: MinHash bands, odd sketches, exact confirmation.

1. Every document becomes the set of its distinct word shingles. Two digests
   of each set are kept: band keys (hashes of a few MinHash samples each) and
   an odd sketch, the samples folded into a bitmap of parities. The number of
   bits in which two odd sketches differ tells how many samples differ, most
   precisely for very similar sets. A second bitmap folds the shingles
   themselves; for short texts that is sharper still. Documents with equal
   sets are one set from here on.
2. Under each band key, every set is compared with one central set only.
   Pairs whose sketches are close enough are confirmed on the full texts, and
   confirmed links make groups. Thousands of near copies thus cost a few
   comparisons per copy, not one per pair.
3. Links can still be missing between sets that share a band key but not a
   group. Those pairs, and no others, are compared by sketch inside the join
   and confirmed in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .hashing import U64, byte_table, find_words, mix, shingle_sets, text_slices
from .storage import staged

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 40, 5
SAMPLES = BANDS * BAND_ROWS
SKETCH_BITS, FOLDED_BITS = 512, 1024
# Room for chance in the bitmaps; with five, they lose far fewer pairs than the bands do.
DEVIATIONS = 5


def near_duplicate_components(documents: DataFrame, percent: int = 75) -> DataFrame:
    """The component of near duplicates that each document belongs to.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Two
    documents are linked when 100 * intersection >= ``percent`` * union for
    their sets of five-word shingles (words end at ASCII white space, A-Z are
    lower-cased, a text with fewer words is one shingle). A pair at exactly
    75 % fails to become a candidate with probability (1 - 0.75**5)**40, about
    0.00002; more similar pairs less often.

    Returns a row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest ``doc_id`` reachable, its own included) and ``kept``, true
    where that is the document itself; then ``text_hash`` (``xxhash64`` of the
    text) and ``group`` (a number per component, null for empty sets), which
    tell rows apart that repeat a ``doc_id``. A text that is null or has no words
    has an empty set and is linked with nothing. Rows that repeat a
    ``doc_id`` are judged each by its own text. A row without ``doc_id`` is
    linked with nothing, has no component and is kept.
    """
    signatures = staged(documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
                        .mapInArrow(_signatures, "doc_id long, text_hash long, n_shingles long, set_hash long, "
                                                 "bands array<long>, sketch array<long>, folded array<long>"), "signatures")
    linkable = signatures.where("n_shingles > 0 and doc_id is not null")
    digests = staged(linkable.dropDuplicates(["set_hash"]), "shingle-sets")
    keys = digests.select("set_hash", F.explode("bands").alias("band"))
    several = keys.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = staged(_with_centres(staged(keys.join(several, "band"), "shared-bands")), "centred-bands")
    texts = staged(_texts_of(documents, digests.join(shared.select("set_hash").distinct(), "set_hash")), "texts")

    stars = shared.where("set_hash <> centre").select(F.col("set_hash").alias("a"), F.col("centre").alias("b")).distinct()
    small = digests.select("set_hash", "n_shingles", "sketch", "folded")
    close = (stars.join(_named(small, "a"), "a").join(_named(small, "b"), "b")
             .where(_may_link(percent)).select("a", "b"))
    groups = staged(connected_components(_confirmed(close, texts, percent)), "groups")
    rest = staged(_confirmed(_pairs_between_groups(shared, groups, digests, percent), texts, percent), "links")
    if not rest.isEmpty():
        groups = connected_components(rest.unionByName(_as_edges(groups)))
    return _per_document(signatures, linkable, groups)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = byte_table(fold_case=True)
    draws = mix(np.arange(1, 2 * SAMPLES + 1, dtype=U64))
    factors, shifts = (draws[:SAMPLES] | U64(1)).astype(np.uint32), draws[SAMPLES:].astype(np.uint32)
    for batch in batches:
        for lo, hi, data, offsets in text_slices(batch.column("text")):
            shingles, pointers = shingle_sets(find_words(data, offsets, table), SHINGLE_WORDS)
            counts = np.diff(pointers)
            full = counts > 0
            starts = pointers[:-1][full]
            samples = np.empty((SAMPLES, len(starts)), np.uint32)
            set_hash, row = np.zeros(hi - lo, U64), np.repeat(np.arange(len(starts)), counts[full])
            if len(starts):
                short, scratch = (shingles >> U64(32)).astype(np.uint32), np.empty(len(shingles), np.uint32)
                for k in range(SAMPLES):
                    np.multiply(short, factors[k], out=scratch)
                    np.add(scratch, shifts[k], out=scratch)
                    np.minimum.reduceat(scratch, starts, out=samples[k])
                set_hash[full] = mix(np.add.reduceat(mix(shingles), starts) + counts[full].astype(U64))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id")[lo:hi], batch.column("text_hash")[lo:hi], pa.array(counts, pa.int64()),
                pa.array(set_hash.view(np.int64)), _lists(_band_keys(samples), full), _lists(_odd_sketches(samples), full),
                _lists(_parities(row, mix(~shingles), len(starts), FOLDED_BITS), full),
            ], ["doc_id", "text_hash", "n_shingles", "set_hash", "bands", "sketch", "folded"])


def _band_keys(samples: np.ndarray) -> np.ndarray:
    """One key per document and band; the band's number is part of the key."""
    rows = samples.reshape(BANDS, BAND_ROWS, -1).astype(U64)
    keys = np.repeat(np.arange(1, BANDS + 1, dtype=U64)[:, None], rows.shape[2], axis=1)
    for k in range(BAND_ROWS):
        keys = mix(keys + rows[:, k])
    return keys.T


def _odd_sketches(samples: np.ndarray) -> np.ndarray:
    """A bitmap per document in which every sample flips one bit."""
    number = np.arange(SAMPLES, dtype=U64)[:, None] << U64(32)
    n = samples.shape[1]
    row = np.broadcast_to(np.arange(n), samples.shape).ravel()
    return _parities(row, mix(samples.astype(U64) + number).ravel(), n, SKETCH_BITS)


def _parities(row: np.ndarray, values: np.ndarray, n: int, bits: int) -> np.ndarray:
    """``n`` bitmaps; each value flips one bit of its row's."""
    flips = np.bincount(row * bits + (values % U64(bits)).astype(np.int64), minlength=n * bits)
    return np.packbits((flips & 1).astype(np.uint8)).view(U64).reshape(n, bits // 64)


def _lists(rows: np.ndarray, full: np.ndarray) -> pa.Array:
    """Rows of 64-bit values as lists; documents without shingles get none."""
    ends = np.cumsum(full * rows.shape[1])
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()),
                                    pa.array(np.ascontiguousarray(rows).ravel().view(np.int64)))


def _named(digests: DataFrame, side: str) -> DataFrame:
    """The digests with ``side`` as key and prefix of the other columns."""
    return digests.select(F.col("set_hash").alias(side),
                          *[F.col(c).alias(f"{side}_{c}") for c in digests.columns if c != "set_hash"])


def _may_link(percent: int) -> Column:
    """Whether two sets can be similar enough by size and by their bitmaps.

    For a pair at the threshold, each sample differs with chance ``1 - share``
    and then flips two bits of the sketch; each shingle of only one set flips
    one bit of the folded bitmap.
    """
    share = percent / 100
    one, two = (F.lit((share + (1 - share) * (1 - n / SKETCH_BITS) ** 2) ** SAMPLES) for n in (2, 4))
    smaller, larger = F.least("a_n_shingles", "b_n_shingles"), F.greatest("a_n_shingles", "b_n_shingles")
    apart = (smaller + larger) * (1 - share) / (1 + share)
    folded_one, folded_two = (F.pow(F.lit(1 - n / FOLDED_BITS), apart) for n in (2, 4))
    return ((smaller * 100 >= larger * percent)
            & (_difference("sketch", SKETCH_BITS) <= _most_differing(SKETCH_BITS, one, two))
            & (_difference("folded", FOLDED_BITS) <= _most_differing(FOLDED_BITS, folded_one, folded_two)))


def _most_differing(bits: int, one: Column, two: Column) -> Column:
    """How many bits may differ: the mean and ``DEVIATIONS`` standard deviations.

    ``one`` is the chance that a bit is equal less the chance that it differs;
    ``two`` is the same for the parity of two bits.
    """
    variance = bits / 4 * (1 - one * one) + bits * (bits - 1) / 4 * (two - one * one)
    return bits / 2 * (1 - one) + DEVIATIONS * F.sqrt(F.greatest(variance, F.lit(0.0))) + 1


def _difference(bitmap: str, bits: int) -> Column:
    return sum((F.bit_count(F.col(f"a_{bitmap}")[i].bitwiseXOR(F.col(f"b_{bitmap}")[i])) for i in range(bits // 64)), F.lit(0))


def _texts_of(documents: DataFrame, digests: DataFrame) -> DataFrame:
    """(set_hash, text) for one document of each set."""
    wanted = digests.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "set_hash")
    rows = documents.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash"), "text")
    return rows.join(wanted, ["id", "hash"]).select("set_hash", "text")


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets whose full texts are similar enough."""
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = byte_table(fold_case=True)

        def sets(texts: pa.Array) -> Iterator[np.ndarray]:
            for _, _, data, offsets in text_slices(texts):
                shingles, pointers = shingle_sets(find_words(data, offsets, table), SHINGLE_WORDS)
                yield from np.split(shingles, pointers[1:-1])

        for batch in batches:
            linked = []
            for a, b in zip(sets(batch.column("a_text")), sets(batch.column("b_text"))):
                both = len(a) + len(b) - len(np.union1d(a, b))
                linked.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    full = pairs.join(_named(texts, "a"), "a").join(_named(texts, "b"), "b")
    return full.select("a", "b", "a_text", "b_text").mapInArrow(similar, "a long, b long")


def _with_centres(shared: DataFrame) -> DataFrame:
    """Add to every (band, set) the set that meets the most others over all
    bands. Near copies differ least from what they were made of, so it tends to
    be the one that most of them are linked with."""
    met = shared.groupBy("set_hash").agg(F.sum("n").alias("met"))
    ranked = shared.join(met, "set_hash")
    centres = ranked.groupBy("band").agg(F.max(F.struct("met", "set_hash"))["set_hash"].alias("centre"))
    return ranked.join(centres, "band").select("band", "set_hash", "centre")


def _as_edges(groups: DataFrame) -> DataFrame:
    return groups.select(F.col("node").alias("a"), F.col("component").alias("b"))


def _mixed_bands(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """Sets with their group, for band keys that more than one group has."""
    labelled = shared.join(groups.withColumnRenamed("node", "set_hash"), "set_hash", "left").select(
        "band", "set_hash", "centre", F.coalesce("component", "set_hash").alias("component"))
    mixed = labelled.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return labelled.join(mixed.select("band"), "band")


def _pairs_between_groups(shared: DataFrame, groups: DataFrame, digests: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a band key, lie in different groups, were not compared
    yet and may be similar enough. Each pair comes once, under the first band
    key that it shares."""
    members = staged(_mixed_bands(shared, groups).where("set_hash <> centre").drop("centre")
                     .join(digests.select("set_hash", "n_shingles", "sketch", "folded", "bands"), "set_hash"), "mixed-bands")
    a = members.select("band", F.col("set_hash").alias("a"), *[F.col(c).alias(f"a_{c}") for c in members.columns[2:]])
    b = members.select("band", F.col("set_hash").alias("b"), *[F.col(c).alias(f"b_{c}") for c in members.columns[2:]])
    same = F.zip_with("a_bands", "b_bands", lambda x, y: x == y)
    first = F.element_at("a_bands", F.array_position(same, F.lit(True)).cast("int"))
    return a.join(b, "band").where((F.col("a") < F.col("b")) & (F.col("a_component") != F.col("b_component"))
                                   & _may_link(percent) & (first == F.col("band"))).select("a", "b")


def _per_document(signatures: DataFrame, linkable: DataFrame, groups: DataFrame) -> DataFrame:
    sets = linkable.groupBy("set_hash").agg(F.min("doc_id").alias("least_id")).join(
        groups.withColumnRenamed("node", "set_hash"), "set_hash", "left").select(
        "set_hash", "least_id", F.coalesce("component", "set_hash").alias("component"))
    names = sets.groupBy("component").agg(F.min("least_id").alias("component_id"))
    rows = signatures.select("doc_id", "n_shingles", "text_hash", F.when(
        (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("set_hash")).alias("set_hash"))
    named = rows.join(sets.join(names, "component").select("set_hash", "component_id", F.col("component").alias("group")), "set_hash", "left")
    component = F.coalesce("component_id", "doc_id")
    return named.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"), "text_hash", "group")
