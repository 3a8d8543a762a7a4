"""Web archives without repeated payloads.

Pages become records of WARC files. Where several pages have the same payload,
one record keeps it and the others refer to that record. Only headers are
shuffled to find them: a digest, a size and an id per page. Payloads of 100 TB
then pass through memory once, on their way into the files.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import posixpath
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farewise.llm.storage import bound_batches, materialise
from farewise.session import new_work_dir
from farewise.sources.tables import read_table

RESPONSE, REVISIT = "response", "revisit"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: A new file is begun when one has this many bytes.
FILE_BYTES = 1 << 30
_HEADERS = "id long, url string, payload_digest string, payload_bytes long"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base 32, as archive headers state it."""
    digits = F.sha1(payload)  # 40 hexadecimal digits: 8 groups of 5, each 4 digits in base 32
    groups = [F.lpad(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def revisits(headers: DataFrame, least_bytes: int = 0) -> DataFrame:
    """(id, payload_digest, refers_to, refers_to_url) of the records whose payload another record keeps.

    ``headers`` has id, url, payload_digest and payload_bytes. Of records with
    equal digests, that with the largest id keeps the payload. Payloads below
    ``least_bytes`` are always kept. Counts are combined before the shuffle, and
    the join splits a digest that very many records share.
    """
    known = headers.where(F.col("id").isNotNull() & (F.col("payload_bytes") >= least_bytes))
    kept = materialise(known.groupBy("payload_digest").agg(F.max("id").alias("refers_to"), F.min("id").alias("_least"))
                       .where("_least < refers_to").drop("_least"), "kept-payloads")
    found = known.join(kept, "payload_digest").select("id", "refers_to", "payload_digest")
    urls = known.select(F.col("id").alias("refers_to"), F.col("url").alias("refers_to_url")).join(
        kept.select("refers_to"), "refers_to", "left_semi").groupBy("refers_to").agg(F.max("refers_to_url").alias("refers_to_url"))
    return found.where("id < refers_to").distinct().join(materialise(urls, "kept-urls"), "refers_to", "left").select(
        "id", "payload_digest", "refers_to", "refers_to_url")


def _record(headers: list[tuple[str, str | None]], block: bytes) -> bytes:
    clean = "".join(f"{k}: {''.join(c for c in v if c >= ' ')}\r\n" for k, v in headers if v is not None)
    return b"WARC/1.1\r\n" + clean.encode() + b"Content-Length: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n"


def _name(record_id: int | None) -> str | None:
    return None if record_id is None else f"<urn:record:{record_id}>"


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if ":" in folder else (fs.LocalFileSystem(), folder)


def write_archives(pages: DataFrame, folder: str, date: datetime, id_col: str = "page_id",
                   payload_col: str = "html", least_bytes: int = 0) -> DataFrame:
    """Write all pages into compressed WARC files in ``folder`` and return (file, records).

    The returned table is the list of valid files. A task that runs twice
    leaves files that no list names, so lost executors cost no record and
    repeat none. Null payloads count as empty, and rows without an id always
    keep their payload. Rows that repeat an id are each written; they share one
    type if their payloads are equal. ``folder`` must be shared by all executors.
    """
    spark = pages.sparkSession
    bound_batches(spark)
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"payload_digest": payload_digest(F.col("payload")), "payload_bytes": F.length("payload").cast("long")})
    headers = materialise(rows.drop("payload"), "page-headers")
    referring = materialise(revisits(headers, least_bytes), "revisits")
    stamp = date.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        out, name, written, records = None, "", 0, 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    name, written, records = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(posixpath.join(root, name), compression=None)
                revisit = row["refers_to"] is not None
                http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
                        % row["payload_bytes"])
                data = gzip.compress(_record([
                    ("WARC-Type", REVISIT if revisit else RESPONSE),
                    ("WARC-Record-ID", _name(row["id"]) or f"<urn:uuid:{uuid.uuid4()}>"),
                    ("WARC-Date", stamp), ("WARC-Target-URI", row["url"]),
                    ("WARC-Payload-Digest", f"sha1:{row['payload_digest']}"),
                    ("WARC-Profile", PROFILE if revisit else None), ("WARC-Refers-To", _name(row["refers_to"])),
                    ("WARC-Refers-To-Target-URI", row["refers_to_url"]),
                    ("WARC-Refers-To-Date", stamp if revisit else None),
                    ("Content-Type", f"application/http; msgtype={RESPONSE}"),
                ], http if revisit else http + row["payload"]), 4, mtime=0)
                out.write(data)
                written, records = written + len(data), records + 1
                if written >= FILE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"file": [name], "records": [records]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "records": [records]})

    whole = rows.join(referring, ["id", "payload_digest"], "left")
    return materialise(whole.mapInArrow(run, "file string, records long"), "archive-files")


def _headers(lines: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while (line := lines.readline()) not in (b"\r\n", b""):
        key, _, value = line.decode("utf-8", "replace").partition(":")
        found[key.strip().lower()] = value.strip()
    return found


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """One row per record: id, url, record_type, refers_to, payload_digest, payload_bytes, payload.

    ``files`` has the column ``file``. Of responses, size and digest are those of
    the payload as read; revisits state them in their headers and have a null
    payload. A response whose payload differs from its header stops the job.
    """
    def number(name: str | None) -> int | None:
        return int(name[len("<urn:record:"):-1]) if name and name.startswith("<urn:record:") else None

    def rows(name: str, store: fs.FileSystem, root: str) -> Iterator[dict]:
        with store.open_input_stream(posixpath.join(root, name), compression=None) as raw, \
                gzip.GzipFile(fileobj=io.BufferedReader(raw, 1 << 20)) as lines:
            while line := lines.readline():
                if line == b"\r\n":
                    continue
                warc = _headers(lines)
                block = io.BytesIO(lines.read(int(warc["content-length"])))
                block.readline()
                http = _headers(block)
                row = {"id": number(warc["warc-record-id"]), "url": warc.get("warc-target-uri"),
                       "record_type": warc["warc-type"], "refers_to": number(warc.get("warc-refers-to")),
                       "payload_digest": warc["warc-payload-digest"].removeprefix("sha1:"),
                       "payload_bytes": int(http["content-length"]), "payload": None}
                if row["record_type"] == RESPONSE:
                    payload = block.read()
                    if (_digest(payload), len(payload)) != (row["payload_digest"], row["payload_bytes"]):
                        raise ValueError(f"{name}: damaged payload of {warc['warc-record-id']}")
                    row["payload"] = payload
                yield row

    schema = pa.schema([("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                held, size = [], 0
                for row in rows(name, store, root):
                    held.append(row)
                    size += row["payload_bytes"] + 200
                    if size > 1 << 23:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    names = files.select("file")
    return names.repartition(max(1, names.count())).mapInArrow(
        run, "id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary")


def archived_pages_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages without repeated payloads, and list what the archives hold."""
    folder = new_work_dir(spark, "archives")
    files = write_archives(read_table(spark, sf_dir, "pages"), folder, datetime.now(UTC))
    return read_archives(files, folder).select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest",
                                               "record_type", "refers_to")
