"""Writing pages as WARC archives and reading WARC archives of any size.

Archives are written and read as text with a separator of our choice, so they
live in any store that Spark reads, and a large archive is split over tasks.
A task sees the magic ``WARC/1.`` but can't know whether it opens a record or
lies inside a payload. So every candidate only notes where its record would
end. Within each block of a file, candidates are followed to where their chain
leaves the block. Pointer jumping over those exits, starting from the file's
first byte, tells where the real chain enters every block, and so which
candidates it reaches. No step holds more than one block of a file at a time.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import staged

MAGIC, END = "WARC/1.", "\r\n\r\n"
PAGE_URN = "urn:page:"
# Stretch of a file, in bytes, within which pieces are matched with the records that hold them.
STRETCH = 1 << 20
_CANDIDATE = ("file string, block long, at long, bytes long, next long, type string, record_id string, refers_to string, "
              "target_uri string, declared_digest string, payload_bytes long, payload_digest string")
_FIELDS = {"type": "warc-type", "record_id": "warc-record-id", "refers_to": "warc-refers-to", "target_uri": "warc-target-uri"}


def write_archives(pages: DataFrame, path: str, revisit_from: int = 1000) -> None:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``).

    Of pages with equal payloads of at least ``revisit_from`` bytes, that with
    the largest ``page_id`` is stored and the others refer to it. A null
    payload is empty, a null URL is left out, line breaks in a URL become
    spaces, and a page without id gets an empty one. Rows that repeat the
    largest id are all stored.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("string").alias("id"), F.col("page_id").cast("long").alias("number"),
                        F.regexp_replace("url", r"[\r\n]+", " ").alias("url"), payload.alias("payload"),
                        F.octet_length(payload).alias("length"), F.sha1(payload.cast("binary")).alias("digest"))
    stored = staged(rows.where(F.col("length") >= revisit_from).groupBy("digest").agg(
        F.max("number").alias("stored"), F.count("*").alias("n")).where("n > 1 and stored is not null").drop("n"), "stored-payloads")
    revisit = F.col("stored").isNotNull() & ~F.col("stored").eqNullSafe(F.col("number"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("length").cast("string"), F.lit(END))
    body = F.when(revisit, "").otherwise(F.col("payload"))
    record = F.concat(
        F.lit(f"{MAGIC}1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        _header("WARC-Record-ID", F.concat(F.lit(f"<{PAGE_URN}"), F.coalesce("id", F.lit("")), F.lit(">"))),
        _header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(_header("WARC-Target-URI", F.col("url")), F.lit("")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(
            _header("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            _header("WARC-Refers-To", F.concat(F.lit(f"<{PAGE_URN}"), F.col("stored").cast("string"), F.lit(">"))))).otherwise(""),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", (F.octet_length(http) + F.octet_length(body)).cast("string")), F.lit(END), http, body)
    rows.join(stored, "digest", "left").select(record).write.option("lineSep", END).text(path)


def _header(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"\r\n{name}: "), value)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all uncompressed WARC files under ``path``.

    Returns ``type``, ``record_id``, ``refers_to``, ``target_uri``,
    ``payload_bytes``, ``payload_digest`` (hexadecimal SHA-1) and ``intact``
    (false when the stored payload differs from its declared digest, null when
    none was declared). The payload is what follows the HTTP headers of a
    response, or the whole block of other records; a revisit has the size and
    digest that it declares. Bytes after the first place where a file's chain
    of records breaks are ignored, and so is an empty file.
    """
    pieces = _pieces(spark, path)
    found = _placed(staged(pieces.mapInArrow(_candidates, _CANDIDATE), "candidates"))
    chained = staged(found.join(_reachable(found), ["file", "start"]), "records")
    # A longer record than its own piece holds the magic in its payload.
    split = chained.where(F.col("next") > F.col("bytes") + len(MAGIC))
    if not split.isEmpty():
        chained = _with_whole_payloads(chained, split, found, pieces)
    return chained.select("type", "record_id", "refers_to", "target_uri", "payload_bytes", "payload_digest",
                          (F.col("payload_digest") == F.col("declared_digest")).alias("intact"))


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The files cut at every magic, in file order within a partition."""
    return spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary").alias("piece"))


def _located(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Batches with the distance of every piece from the first of its block."""
    last, end = None, 0
    for batch in batches:
        places = []
        lengths = pc.binary_length(batch.column("piece")).to_pylist()
        for *place, length in zip(batch.column("file").to_pylist(), batch.column("block").to_pylist(), lengths):
            at = end if place == last else 0
            last, end = place, at + length + len(MAGIC)
            places.append(at)
        yield batch, places


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, places in _located(batches):
        rows = [{"at": at, **_parsed(memoryview(piece.as_buffer()))} for at, piece in zip(places, batch.column("piece"))]
        columns = [pa.array([row.get(name) for row in rows], pa.int64() if kind == "long" else pa.string())
                   for name, kind in (c.split() for c in _CANDIDATE.split(", ")[2:])]
        yield pa.RecordBatch.from_arrays([batch.column("file"), batch.column("block"), *columns],
                                         [c.split()[0] for c in _CANDIDATE.split(", ")])


def _parsed(piece: memoryview) -> dict:
    """What a record that starts with this piece would be. ``next`` is the
    distance from its magic to the next record's, or -1 if this is no record."""
    head = re.match(rb"\d\r\n(.*?)\r\n\r\n", piece, re.S)
    fields = dict(re.findall(r"^([^:\r\n]+):[ \t]*([^\r\n]*)", head[1].decode("utf-8", "replace"), re.M)) if head else {}
    fields = {k.lower(): v for k, v in fields.items()}
    if not fields.get("content-length", "").isdecimal():
        return {"bytes": len(piece), "next": -1}
    end = head.end() + int(fields["content-length"])
    out = {"bytes": len(piece), "next": len(MAGIC) + end + len(END), **{k: fields.get(v) for k, v in _FIELDS.items()},
           "declared_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None}
    if end <= len(piece):
        out |= _payload(piece[head.end():end], out["type"], out["declared_digest"])
    return out


def _payload(block: memoryview, kind: str | None, declared: str | None) -> dict:
    http = re.match(rb"HTTP/.*?\r\n\r\n", block, re.S) if kind in ("response", "revisit") else None
    if kind == "revisit":
        length = re.search(rb"\ncontent-length:\s*(\d+)", http[0], re.I) if http else None
        return {"payload_bytes": int(length[1]) if length else None, "payload_digest": declared}
    body = block[http.end():] if http else block
    return {"payload_bytes": len(body), "payload_digest": hashlib.sha1(body).hexdigest()}


def _placed(found: DataFrame) -> DataFrame:
    """Add where in its file each candidate starts, and where the next record
    would (``target``, null if that lies beyond the end of the file)."""
    blocks = found.groupBy("file", "block").agg(F.sum(F.col("bytes") + len(MAGIC)).alias("size"))
    in_file = Window.partitionBy("file")
    before = in_file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # The first piece of a file lies before its first magic.
    blocks = blocks.select("file", "block", (F.coalesce(F.sum("size").over(before), F.lit(0)) - len(MAGIC)).alias("block_start"),
                           (F.sum("size").over(in_file) - len(MAGIC)).alias("end"))
    placed = found.join(blocks, ["file", "block"]).withColumn("start", F.col("block_start") + F.col("at"))
    target = F.col("start") + F.col("next")
    return placed.withColumn("target", F.when((F.col("next") > 0) & (target <= F.col("end")), target)).drop("block_start", "end")


def _reachable(found: DataFrame) -> DataFrame:
    """(file, start) of the candidates that the chain from a file's start reaches."""
    links = staged(found.where("start >= 0 and target is not null").select("file", "block", "start", "target"), "links")
    exits = links.groupBy("file", "block").applyInPandas(_exits, "file string, start long, exit long")
    entered = links.select("file", F.col("start").alias("exit"))
    jumps = staged(exits.join(entered, ["file", "exit"], "left_semi").select("file", "start", "exit"), "jumps")
    entries = links.where("start = 0").select("file", "start")
    while not jumps.isEmpty():
        entries = staged(entries.unionByName(entries.join(jumps, ["file", "start"]).select("file", F.col("exit").alias("start"))), "entries")
        onward = jumps.select("file", F.col("start").alias("exit"), F.col("exit").alias("onward"))
        jumps = staged(jumps.join(onward, ["file", "exit"]).select("file", "start", F.col("onward").alias("exit")), "jumps")
    entries = entries.join(links, ["file", "start"]).select("file", "block", F.col("start").alias("entry"))
    return links.join(entries, ["file", "block"]).groupBy("file", "block").applyInPandas(_chain, "file string, start long")


def _exits(links: pd.DataFrame) -> pd.DataFrame:
    """Where the chain from each candidate of a block first leaves its candidates."""
    exits: dict[int, int] = {}
    for start, target in links[["start", "target"]].sort_values("start", ascending=False).itertuples(index=False):
        exits[start] = exits.get(target, target)
    return pd.DataFrame({"file": links["file"].iloc[0], "start": list(exits), "exit": list(exits.values())})


def _chain(links: pd.DataFrame) -> pd.DataFrame:
    """The candidates of a block from the chain's entry on."""
    follow, at, reached = dict(zip(links["start"], links["target"])), links["entry"].iloc[0], []
    while at in follow:
        reached.append(at)
        at = follow[at]
    return pd.DataFrame({"file": links["file"].iloc[0], "start": reached})


def _with_whole_payloads(records: DataFrame, split: DataFrame, found: DataFrame, pieces: DataFrame) -> DataFrame:
    """Put together the payloads of the ``split`` records, which hold the magic itself."""
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, places in _located(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.int64())], [*batch.schema.names, "at"])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_parsed(memoryview(MAGIC.encode().join(parts.as_py()))) for parts in batch.column("parts")]
            yield pa.RecordBatch.from_arrays([
                batch.column("file"), batch.column("start"), pa.array([r.get("payload_bytes") for r in rows], pa.int64()),
                pa.array([r.get("payload_digest") for r in rows], pa.string())], ["file", "start", "n", "digest"])

    stretch = F.lit(STRETCH)
    wanted = split.select("file", "start", "target", F.explode(F.sequence(
        F.floor(F.col("start") / stretch), F.floor((F.col("target") - 1) / stretch))).alias("stretch"))
    own = found.where("start >= 0").select("file", "block", "at", F.col("start").alias("place"), F.floor(F.col("start") / stretch).alias("stretch"))
    inside = own.join(wanted, ["file", "stretch"]).where("place >= start and place < target").select("file", "block", "at", "start", "place")
    parts = (inside.join(pieces.mapInArrow(locate, "file string, block long, piece binary, at long"), ["file", "block", "at"])
             .groupBy("file", "start").agg(F.array_sort(F.collect_list(F.struct("place", "piece")))["piece"].alias("parts")))
    whole = parts.mapInArrow(parse, "file string, start long, n long, digest string")
    return records.join(whole, ["file", "start"], "left").withColumns({
        "payload_bytes": F.coalesce("n", "payload_bytes"), "payload_digest": F.coalesce("digest", "payload_digest")})
