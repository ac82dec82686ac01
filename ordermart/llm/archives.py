"""Web archives: WARC records of pages, and one index of all captures.

Every task writes one archive. Reading back parses each archive as a stream of
bytes and leaves a run of index entries in key order. The runs are dealt over
key ranges, and each range merges its runs with a tree of losers, which gives
the history of every address in global order.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.session import shared_scratch_dir
from ordermart.sources.sinks import materialize

END = "\r\n\r\n"  # ends the headers of a record, and the record itself
GAP = END.encode()
ENTRY = pa.schema([(name, pa.string()) for name in (
    "url_key", "captured_at", "url", "id", "record_type", "payload_digest", "refers_to", "archive")]
    + [("payload_bytes", pa.int64()), ("offset", pa.int64())])
ENTRY_DDL = ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'string'}" for f in ENTRY)


def write_archives(pages: DataFrame, folder: str, captured_at: Column | None = None, id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html", min_bytes: int = 100) -> None:
    """Write one record per page to new gzipped archives in ``folder``.

    Of equal payloads of at least ``min_bytes`` bytes, that with the smallest id
    is stored as a response; the others are revisits that name it and carry the
    HTTP headers only. A null payload is empty. White space in an address is
    percent-encoded; a null address is left out. Pages count as captured at
    the time of writing unless ``captured_at`` says otherwise.
    """
    payload = F.coalesce(F.col(html_col), F.lit(""))
    url = F.col(url_col).cast("string")
    for char in " \t\r\n":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    time = F.to_utc_timestamp(F.current_timestamp() if captured_at is None else captured_at, F.current_timezone())
    rows = pages.select(F.col(id_col).alias("id"), url.alias("url"), payload.alias("payload"), time.alias("time"),
                        F.sha2(payload.cast("binary"), 256).alias("digest"), F.octet_length(payload).alias("size"))
    copied = (rows.where(F.col("size") >= min_bytes).groupBy("digest")
              .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.join(materialize(copied, "copied-payloads"), "digest", "left")

    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))

    def header(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value)

    headers = F.concat_ws(  # leaves out headers without a value
        "\r\n", F.lit("WARC/1.1"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("id").cast("string"), F.lit(">"))),
        header("WARC-Date", F.date_format("time", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", F.col("url")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        header("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">")))),
        header("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        header("Content-Length", F.octet_length("block").cast("string")))
    (rows.withColumn("block", block).select(F.concat(headers, F.lit(END), "block").alias("value"))
     .write.option("lineSep", END).option("compression", "gzip").text(folder))


def parse_archive(pieces: Iterable[bytes]) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, headers and block of each record of an archive, read in pieces that blank lines part."""
    buffer, offset, need = bytearray(), 0, 1
    for piece in pieces:
        buffer += piece + GAP
        while len(buffer) >= need:
            if need == 1:
                blank = len(buffer) - len(buffer.lstrip(b"\r\n"))
                del buffer[:blank]
                offset += blank
                start = buffer.find(GAP) + len(GAP)
                if not buffer:
                    break
                lines = buffer[:start].decode("utf-8").strip().split("\r\n")
                headers = dict(line.split(": ", 1) for line in lines[1:])
                need = start + int(headers["Content-Length"])
            else:
                yield offset, headers, bytes(buffer[start:need])
                del buffer[:need]
                offset, need = offset + need, 1
    if need > 1:
        raise ValueError(f"the record at offset {offset} is cut off")


def url_key(url: str) -> str:
    """Key that sorts the pages of a site together: parts of the host reversed, then the path."""
    address = url.lower().partition("://")[2] or url.lower()
    host, _, path = address.partition("/")
    return ",".join(reversed(host.rpartition("@")[2].split("."))) + ")/" + path


def _entry(archive: str, offset: int, headers: dict[str, str], block: bytes) -> dict:
    http, _, payload = block.partition(GAP)
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    if headers["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"{archive}: the payload at offset {offset} differs from its digest")
    url = headers.get("WARC-Target-URI")
    named = {key: headers[name][len("<urn:page:"):-1] if name in headers else None
             for key, name in (("id", "WARC-Record-ID"), ("refers_to", "WARC-Refers-To"))}
    return {"url_key": url_key(url or ""), "captured_at": headers["WARC-Date"], "url": url, **named,
            "record_type": headers["WARC-Type"], "payload_digest": digest, "archive": archive, "offset": offset,
            "payload_bytes": int(http.rpartition(b"Content-Length: ")[2])}


def _index_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One sorted run of index entries for each archive."""
    pieces = ((name.as_py(), piece.as_py()) for batch in batches for name, piece in zip(*batch.columns))
    for archive, rows in groupby(pieces, itemgetter(0)):
        run = [_entry(archive, *record) for record in parse_archive(piece for _, piece in rows)]
        run.sort(key=lambda e: (e["url_key"], e["captured_at"], e["archive"], e["offset"]))
        yield pa.RecordBatch.from_pylist(run, schema=ENTRY)


def merge_runs(runs: list[list]) -> Iterator:
    """All items of sorted runs in order. Each inner node of the tree keeps the loser of its match."""
    rest = [iter(run) for run in runs]
    heads = [next(run, None) for run in rest]
    k = len(runs)

    def match(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; a run that is used up loses."""
        wins = heads[b] is None or (heads[a] is not None and heads[a] <= heads[b])
        return (a, b) if wins else (b, a)

    winners, losers = [0] * k + list(range(k)), [0] * k
    for node in range(k - 1, 0, -1):
        winners[node], losers[node] = match(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if k else 0
    while k and heads[best] is not None:
        yield heads[best]
        heads[best] = next(rest[best], None)
        node = (best + k) // 2
        while node:
            best, losers[node] = match(best, losers[node])
            node //= 2


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs that one range of keys received; a run ends where the keys go back."""
    entries = pa.Table.from_batches(list(batches), ENTRY)
    keys = list(zip(*(entries.column(c).to_pylist() for c in ("url_key", "captured_at", "archive", "offset")),
                    range(len(entries))))
    starts = [i for i in range(len(keys)) if not i or keys[i] < keys[i - 1]]
    runs = [keys[a:b] for a, b in zip(starts, [*starts[1:], len(keys)])]
    yield from entries.take(pa.array([key[-1] for key in merge_runs(runs)], pa.int64())).to_batches()


def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index of all archives in ``folder``, in order of address and time over all partitions.

    One row per record: where it lies, its address, type, and the digest and
    size of its full payload, also for revisits. Raises an error where a record is cut off
    or a payload differs from its digest.
    """
    archives = (spark.read.option("lineSep", END).text(folder)
                .select(F.col("_metadata.file_name").alias("archive"), F.col("value").cast("binary")))
    runs = materialize(archives.mapInArrow(_index_runs, ENTRY_DDL), "index-runs")
    return (runs.repartitionByRange("url_key", "captured_at", "archive", "offset")
            .mapInArrow(_merge_range, ENTRY_DDL))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and list what each record holds."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    archives = f"{shared_scratch_dir(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(pages, archives)
    id_type = pages.schema["page_id"].dataType
    return capture_index(spark, archives).select(
        F.col("id").cast(id_type).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"), "url", "captured_at", "archive", "offset")
