"""Web pages as WARC archives, written and read by many tasks at once.

Reading splits archives anywhere. Each task cuts its part at the line that
begins a record and reports every such place as a candidate, with the place
where its header says the next record begins. A payload may hold that line too,
even whole records, so a candidate counts only if the chain of records from the
start of the file leads to it. Stretches in which each record leads to the next
candidate are taken as one step; what remains is followed by pointer jumping,
which doubles the distance with each round.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyband.llm.staging import Stage, same

MAGIC = b"WARC/1.0\r\n"
_BREAK = "\r\n\r\n"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_FIELDS = "page_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long"


def _base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base32: each five hex digits give four characters."""
    digits = F.sha1(data)
    groups = [F.conv(F.substring(digits, i, 5), 16, 10).cast("int") for i in range(1, 41, 5)]
    return F.concat(*(F.substring(F.lit(_BASE32), F.shiftright(g, s).bitwiseAND(F.lit(31)) + 1, F.lit(1))
                      for g in groups for s in (15, 10, 5, 0)))


def write_archives(pages: DataFrame, folder: str, stage: Stage) -> None:
    """Write one WARC record for each row of ``pages`` (``page_id``, ``url``, ``html``) to files in ``folder``.

    The payload is the html in UTF-8, empty if null. Of pages with equal
    payloads the one with the largest ``page_id`` is stored whole, as a
    response; the others become revisits that refer to it and have no payload.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), _base32_sha1(html.cast("binary")).alias("digest"))
    digests = stage(pages.select("page_id", "digest"), "digests")
    latest = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"),
                                           F.count_if(F.col("page_id").isNull()).alias("unnamed")) \
        .where("refers_to <> least OR (refers_to IS NOT NULL AND unnamed > 0)").select("digest", "refers_to")
    revisits = stage(digests.join(latest, "digest").where("page_id IS NULL OR page_id <> refers_to").distinct()
                     .withColumnsRenamed({"page_id": "_id", "digest": "_digest"}), "revisits")
    joined = pages.join(revisits, same(F.col("page_id"), F.col("_id")) & (F.col("digest") == F.col("_digest")), "left")

    first = F.col("refers_to").isNull()
    uri = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit(_BREAK))
    block = F.concat(http, F.when(first, F.col("html")).otherwise(""))
    record = F.concat(
        F.lit(MAGIC.decode() + "WARC-Type: "), F.when(first, "response").otherwise("revisit"),
        F.lit("\r\nWARC-Record-ID: "), uri("page_id"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20]", "%20")), F.lit("")),
        F.lit("\r\nWARC-Date: 1970-01-01T00:00:00Z\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(first, "").otherwise(F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
            uri("refers_to"))),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit(_BREAK), block)
    joined.select(record.alias("value")).write.option("lineSep", _BREAK).text(folder)


def parse_record(data: bytes) -> tuple[int, dict] | None:
    """Length of a record after its first line, and its fields; None if its header doesn't parse.

    Of a record that isn't all there, the fields lack the payload's digest.
    """
    head, found, _ = data.partition(_BREAK.encode())
    fields = {k.strip().lower(): v.strip() for k, c, v in (x.partition(":") for x in head.decode(errors="replace").split("\r\n")) if c}
    size = fields.get("content-length", "")
    if not found or not (size.isascii() and size.isdigit()):
        return None
    begin, size = len(head) + 4, int(size)
    http, _, payload = data[begin:begin + size].partition(_BREAK.encode())
    kind = fields.get("warc-type")
    ref = lambda name: fields[name].removeprefix("<urn:page:").removesuffix(">") or None if name in fields else None
    out = {"page_id": ref("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": kind,
           "refers_to": ref("warc-refers-to"), "payload_digest": None, "payload_bytes": None}
    if len(data) >= begin + size:
        if kind == "revisit":
            length = next((x[15:] for x in http.decode(errors="replace").split("\r\n") if x.lower().startswith("content-length:")), "0")
            out |= {"payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:"), "payload_bytes": int(length)}
        else:
            out |= {"payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(), "payload_bytes": len(payload)}
    return begin + size + 4, out


def _pieces(spark: SparkSession, folder: str, read, schema: str) -> DataFrame:
    """What ``read`` makes of each piece between record lines, with file, split, and offset and size in the split."""

    def go(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, offset = None, 0
        for batch in batches:
            rows = []
            for value, file, split in zip(*(c.to_pylist() for c in batch.columns)):
                if (file, split) != own:
                    own, offset = (file, split), 0
                rows.append({"file": file, "split": split, "offset": offset, "size": len(value) + len(MAGIC)} | read(value))
                offset += len(value) + len(MAGIC)
            yield pa.RecordBatch.from_pylist(rows, pa_schema)

    full = f"file string, split long, offset long, size long, {schema}"
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    pa_schema = pa.schema([(n, kinds[k]) for n, k in (x.split() for x in full.split(", "))])
    return spark.read.option("lineSep", MAGIC.decode()).text(folder) \
        .select(F.col("value").cast("binary"), F.col("_metadata.file_path"), F.col("_metadata.file_block_start")) \
        .mapInArrow(go, full)


def _reached(candidates: DataFrame, stage: Stage) -> DataFrame:
    """The candidates that the chain of records from the start of their file leads to."""
    along = Window.partitionBy("file").orderBy("start")
    rows = candidates.withColumns({"after": F.lead("start").over(along), "before": F.lag("next").over(along)})
    targets = rows.where("next <> after").select("file", F.col("next").alias("start")).distinct().withColumn("target", F.lit(True))
    begins = F.coalesce(F.col("before") != F.col("start"), F.lit(True)) | F.col("target").isNotNull()
    rows = stage(rows.join(targets, ["file", "start"], "left").withColumn("step", F.sum(begins.cast("int")).over(along)), "steps")
    steps = rows.groupBy("file", "step").agg(F.min("start").alias("head"), F.max_by("next", "start").alias("next"))
    heads = steps.select("file", F.col("head").alias("next"))
    jumps = stage(steps.select("file", "head", "next").join(heads, ["file", "next"]).select("file", "head", "next"), "jumps-0")
    reached = steps.where("head = 0").select("file", "head")
    turn = 0
    while not jumps.isEmpty():
        turn += 1
        further = reached.join(jumps, ["file", "head"]).select("file", F.col("next").alias("head"))
        reached = stage(reached.unionByName(further).distinct(), f"reached-{turn}")
        second = jumps.select("file", F.col("head").alias("next"), F.col("next").alias("last"))
        jumps = stage(jumps.join(second, ["file", "next"]).select("file", "head", F.col("last").alias("next")), f"jumps-{turn}")
    kept = steps.join(reached, ["file", "head"], "left_semi").select("file", "step")
    return rows.join(kept, ["file", "step"], "left_semi").select(*candidates.columns)


def read_archives(spark: SparkSession, folder: str, stage: Stage) -> DataFrame:
    """The records of all WARC files in ``folder``: type, page, url, and digest and size of the full payload.

    Digests of responses are computed from what the archive holds, and those of
    revisits are the ones they state.
    """
    def read(value: bytes) -> dict:
        found = parse_record(value)
        return {"length": None} if found is None else {"length": found[0]} | found[1]

    found = stage(_pieces(spark, folder, read, f"length long, {_FIELDS}"), "candidates")
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    bases = stage(found.groupBy("file", "split").agg(F.sum("size").alias("all"))
                  .select("file", "split", F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("base")), "bases")
    start = (F.col("base") + F.col("offset") - len(MAGIC)).alias("start")
    placed = found.join(bases, ["file", "split"]).select("*", start).where("start >= 0") \
        .withColumn("next", F.col("start") + len(MAGIC) + F.col("length"))
    records = stage(_reached(placed.select("file", "start", "next", *(x.split()[0] for x in _FIELDS.split(", "))), stage), "records")

    cut = records.where("payload_digest IS NULL AND next IS NOT NULL")
    if cut.isEmpty():
        return records.select(*(x.split()[0] for x in _FIELDS.split(", ")))
    last = Window.partitionBy("file").orderBy("start")
    inside = placed.select("file", "start").join(
        cut.select("file", "start", F.struct("start", "next").alias("own")), ["file", "start"], "left") \
        .withColumn("own", F.last("own", ignorenulls=True).over(last)).where(F.col("start") < F.col("own.next")) \
        .select("file", "start", F.col("own.start").alias("record"))
    pieces = _pieces(spark, folder, lambda value: {"value": value}, "value binary").join(bases, ["file", "split"]) \
        .select("file", start, "value").join(stage(inside, "inside"), ["file", "start"])

    def mend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            whole = [parse_record(MAGIC.join(p["value"] for p in parts)) for parts in batch["parts"]]
            yield pd.DataFrame([w[1] for w in whole], columns=[x.split()[0] for x in _FIELDS.split(", ")])

    mended = pieces.groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct("start", "value"))).alias("parts")) \
        .select("parts").mapInPandas(mend, _FIELDS)
    return records.where("payload_digest IS NOT NULL").select(*mended.columns).unionByName(mended)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` as WARC archives and return what reading them back gives for each row.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` (null for responses) and ``url``. Rows repeated under one
    ``page_id`` each have a record of the same kind; a row without a
    ``page_id`` is a revisit if a page with one has its payload. Other columns
    are ignored. An empty table gives no rows.
    """
    stage = Stage(pages.sparkSession, "archives")
    folder = f"{stage.folder}/warc"
    write_archives(pages, folder, stage)
    kind = pages.schema["page_id"].dataType
    return read_archives(pages.sparkSession, folder, stage).select(
        F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind), "url")
