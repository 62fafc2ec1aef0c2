"""Web pages written to WARC archives and read back, a chunk at a time.

Payloads travel as rows of a record id, a chunk number and at most ``CHUNK_BYTES``
bytes, so neither the writer nor the reader ever holds a whole record. Both carry a
running SHA-1 from chunk to chunk: the writer checks it against the digest in the
record's header, the reader reports it with every chunk, so the last chunk of a record
has the digest of the full payload.

Records with the same payload are stored once: one is the ``response``, the others are
``revisit`` records that name it. Archives are compressed record by record, as WARC
readers expect, and lie in a folder that all executors share.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwatch.llm.common import map_arrow, new_folder, pick, read

CHUNK_BYTES = 256 << 10
ARCHIVE_BYTES = 1 << 30
MIN_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNK_SCHEMA = (
    "record_id string, chunk_no int, data binary, record_type string, target_uri string, refers_to string, "
    "payload_bytes long, payload_digest string, running_digest string, is_last boolean"
)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a Spark path."""
    uri = re.sub(r"^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def with_originals(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Add payload size and digest, and ``refers_to`` for pages whose payload another page stores.

    Among pages with equal payloads of at least ``min_bytes`` the largest id stores it.
    Only digests are grouped; a digest that many pages share is counted before the shuffle.
    """
    sized = pages.select("*", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"))
    repeated = (
        sized.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest")
        .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    )
    other = (F.col("payload_bytes") >= min_bytes) & ~F.col("page_id").eqNullSafe(F.col("original"))
    return sized.join(repeated, "payload_digest", "left").withColumn("refers_to", F.when(other, F.col("original"))).drop("original")


def chunked(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per chunk of each payload, in order; revisits and empty payloads have one empty chunk."""
    stored = F.when(F.col("refers_to").isNull(), F.col("payload_bytes")).otherwise(0)
    last = F.greatest(F.ceil(stored / chunk_bytes).cast("int") - 1, F.lit(0))
    return pages.withColumns({"last": last, "stored": stored}).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("chunk_no")
    ).select(
        F.col("page_id").cast("string").alias("record_id"), "chunk_no",
        F.when(F.col("stored") > 0, F.expr(f"substring(payload, chunk_no * {chunk_bytes} + 1, {chunk_bytes})"))
        .otherwise(F.lit(b"")).alias("data"),
        "url", F.col("refers_to").cast("string").alias("refers_to"), "payload_bytes", "payload_digest",
        (F.col("chunk_no") == F.col("last")).alias("is_last"),
    )


def header(row: dict) -> bytes:
    """WARC header of a record; control characters and spaces in the address are escaped."""
    uri = re.sub(r"[\x00-\x20\x7f-\xa0  ]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), row["url"] or "")
    revisit = row["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if row['record_id'] is None else row['record_id']}>",
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
        "Payload-Length": str(row["payload_bytes"]),
        "Content-Length": "0" if revisit else str(row["payload_bytes"]),
        "Content-Type": "text/html; charset=utf-8",
    }
    if revisit:
        fields |= {"WARC-Refers-To": f"<urn:page:{row['refers_to']}>", "WARC-Profile": REVISIT_PROFILE}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v) + "\r\n").encode()


def write_archives(chunks: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write chunk rows as archives in ``folder`` and return the list of archives.

    Each task writes files with names of their own and starts a new one beyond
    ``archive_bytes``. The list holds the files of the tasks that succeeded, so the
    leavings of a lost executor are never read. It is stored beside the archives.
    """
    def write(batches):
        store, path = open_folder(folder)
        store.create_dir(path, recursive=True)
        out, listed, press, digest = None, [], None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["chunk_no"] == 0:
                    if out is None or out.tell() >= archive_bytes:
                        if out is not None:
                            out.close()
                        listed.append([f"{path}/{uuid.uuid4().hex}.warc.gz", 0])
                        out = store.open_output_stream(listed[-1][0], compression=None)
                    press, digest = zlib.compressobj(3, wbits=31), hashlib.sha1()
                    out.write(press.compress(header(row)))
                    listed[-1][1] += 1
                digest.update(row["data"])
                out.write(press.compress(row["data"]))
                if row["is_last"]:
                    if row["refers_to"] is None and digest.hexdigest() != row["payload_digest"]:
                        raise ValueError(f"record {row['record_id']} does not match its digest")
                    out.write(press.compress(b"\r\n\r\n") + press.flush())
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays(
            [pa.array([f.rpartition("/")[2] for f, _ in listed], pa.string()), pa.array([n for _, n in listed], pa.int64())],
            ["archive", "records"],
        )

    map_arrow(chunks, write, "archive string, records long").write.parquet(f"{folder}/list")
    return chunks.sparkSession.read.parquet(f"{folder}/list")


class ArchiveStream:
    """Plain bytes of an archive whose records are compressed one by one."""

    def __init__(self, file, block: int = 64 << 10):
        self.file, self.block, self.unpress, self.ready = file, block, zlib.decompressobj(31), b""

    def fill(self) -> bool:
        """Decompress a little more; false at the end of the archive."""
        if self.unpress.eof:
            rest = self.unpress.unused_data
            self.unpress = zlib.decompressobj(31)
        else:
            rest = self.unpress.unconsumed_tail
        rest = rest or self.file.read(self.block)
        plain = self.unpress.decompress(rest, 4 * self.block)
        self.ready += plain
        return bool(rest or plain)

    def read(self, n: int) -> bytes:
        while len(self.ready) < n:
            if not self.fill():
                raise EOFError("an archive ends within a record")
        out, self.ready = self.ready[:n], self.ready[n:]
        return out

    def header(self) -> dict[str, str] | None:
        """The next record's fields, or None at the end."""
        while (end := self.ready.find(b"\r\n\r\n")) < 0:
            if not self.fill():
                if self.ready:
                    raise EOFError("an archive ends within a header")
                return None
        lines = self.read(end + 4).decode().split("\r\n")
        return dict(line.split(": ", 1) for line in lines[1:] if line)


def records(stream: ArchiveStream, chunk_bytes: int):
    """Chunk rows of every record, with the digest of the payload so far."""
    while fields := stream.header():
        length, digest, number = int(fields["Content-Length"]), hashlib.sha1(), 0
        named = {k: fields[k].removeprefix("<urn:page:").removesuffix(">") or None for k in ("WARC-Record-ID", "WARC-Refers-To") if k in fields}
        revisit = fields["WARC-Type"] == "revisit"
        while True:
            data = stream.read(min(chunk_bytes, length))
            length -= len(data)
            digest.update(data)
            last = not length
            yield (
                named["WARC-Record-ID"], number, data, fields["WARC-Type"], fields.get("WARC-Target-URI"), named.get("WARC-Refers-To"),
                int(fields["Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else digest.hexdigest() if last else None,
                digest.hexdigest(), last,
            )
            number += 1
            if last:
                break
        stream.read(4)


def read_archives(archives: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read listed archives as chunk rows (see ``CHUNK_SCHEMA``), one archive per task at a time.

    ``payload_digest`` is set on a record's last chunk: computed from the payload read,
    or for a revisit taken from its header.
    """
    types = [pa.string(), pa.int32(), pa.binary(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.bool_()]
    names = [c.strip().split(" ")[0] for c in CHUNK_SCHEMA.split(",")]

    def batch_of(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    def stream(batches):
        store, path = open_folder(folder)
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                with store.open_input_stream(f"{path}/{archive}", compression=None) as file:
                    rows, held = [], 0
                    for row in records(ArchiveStream(file), chunk_bytes):
                        rows.append(row)
                        held += len(row[2])
                        if held >= 16 * chunk_bytes or len(rows) >= 4096:
                            yield batch_of(rows)
                            rows, held = [], 0
                    if rows:
                        yield batch_of(rows)

    return map_arrow(archives.select("archive").repartition(max(1, archives.count())), stream, CHUNK_SCHEMA)


def archive_pages(pages: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write pages (``page_id``, ``url``, ``html``) to WARC archives and return their list.

    A null html is an empty payload and a null url leaves the address out. Rows that
    repeat a page id each get a record; a page without an id gets a record without one,
    and stores a payload only if no page with an id has the same.
    """
    rows = pick(pages, "page_id", "url", "html").select(
        "page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    )
    return write_archives(chunked(with_originals(rows, min_revisit_bytes), chunk_bytes), folder)


def archive_round_trip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and report each record as read back from the archives."""
    pages, folder = read(spark, tables_dir, "pages"), new_folder(spark, "warc")
    page_id = pages.schema["page_id"].dataType
    return read_archives(archive_pages(pages, folder), folder).where("is_last").select(
        F.col("record_id").cast(page_id).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(page_id).alias("refers_to"),
    )
