"""Web archives: WARC files written and read back sequentially by Spark tasks.

Each record is a gzip member of its own, so archives can be concatenated and read from any
record on. Equal payloads are stored once: one page holds the response, the others are
revisit records that name it. The reader decompresses member by member in small chunks,
takes exactly the bytes that a record's Content-Length states and verifies its digests.

A task writes its archive under a temporary name and renames it when it is complete, so a
task that runs again replaces its own file and readers never see half of one.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menuflow.session import checkpoint_root

# Payloads below this many bytes are always stored in full.
REVISIT_BYTES = 1000
CHUNK = 1 << 20
LINE = b"\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = pa.schema(
    [
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.string()),
        ("target_uri", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)
RECORD_DDL = (
    "record_id string, record_type string, refers_to string, target_uri string, "
    "payload_bytes bigint, payload_digest string, payload binary"
)


def digest_text(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _headers(fields: dict[str, object], first: str) -> bytes:
    lines = [first, *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return LINE.join(line.encode() for line in lines) + 2 * LINE


def record_bytes(record: dict, date: str) -> bytes:
    """One record as a gzip member.

    ``record`` has record_id, record_type, refers_to, target_uri, payload, payload_bytes and
    payload_digest (hexadecimal SHA-1); a revisit keeps the HTTP header of the full payload.
    """
    revisit = record["record_type"] == "revisit"
    http = _headers({"Content-Type": "text/html; charset=utf-8", "Content-Length": record["payload_bytes"]}, "HTTP/1.1 200 OK")
    block = http if revisit else http + record["payload"]
    uri = record["target_uri"]
    fields = {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": f"<{record['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if uri is None else quote(uri, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(record["payload_digest"])).decode(),
        "WARC-Block-Digest": digest_text(block),
        "WARC-Refers-To": f"<{record['refers_to']}>" if revisit else None,
        "WARC-Profile": PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    packer = zlib.compressobj(wbits=31)
    return packer.compress(_headers(fields, "WARC/1.1") + block + 2 * LINE) + packer.flush()


class MemberReader:
    """Reads gzip members one after the other from a stream, decompressing only what is asked for."""

    def __init__(self, read: Callable[[int], bytes]) -> None:
        self._read, self._packed, self._plain = read, b"", bytearray()
        self._member = None

    def next_member(self) -> bool:
        """Go to the next member; False at the end of the archive."""
        self._packed = self._packed or self._read(CHUNK)
        self._member, self._plain = zlib.decompressobj(wbits=31), bytearray()
        return bool(self._packed)

    def _more(self) -> bool:
        if self._member.eof:
            return False
        packed = self._packed or self._read(CHUNK)
        if not packed:
            raise ValueError("the archive ends within a record")
        self._plain += self._member.decompress(packed, CHUNK)
        self._packed = self._member.unused_data if self._member.eof else self._member.unconsumed_tail
        return True

    def until(self, mark: bytes) -> bytes:
        """Everything up to ``mark``, which is consumed as well."""
        start = 0
        while (at := self._plain.find(mark, start)) < 0:
            start = max(0, len(self._plain) - len(mark))
            if not self._more():
                raise ValueError("a record's header does not end")
        out = bytes(self._plain[:at])
        del self._plain[: at + len(mark)]
        return out

    def exactly(self, size: int) -> bytes:
        while len(self._plain) < size:
            if not self._more():
                raise ValueError("a record is shorter than its Content-Length")
        out = bytes(self._plain[:size])
        del self._plain[:size]
        return out

    def close_member(self) -> None:
        while self._more():
            pass
        if self._plain != 2 * LINE:
            raise ValueError("a record is longer than its Content-Length")


def _fields(header: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in header.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, value in pairs}


def read_records(read: Callable[[int], bytes]) -> Iterator[dict]:
    """All records of one archive, in order. Raises ValueError where framing or a digest is wrong."""
    reader = MemberReader(read)
    while reader.next_member():
        fields = _fields(reader.until(2 * LINE))
        block = reader.exactly(int(fields["content-length"]))
        reader.close_member()
        if digest_text(block) != fields["warc-block-digest"]:
            raise ValueError(f"wrong block digest in {fields['warc-record-id']}")
        http, _, payload = block.partition(2 * LINE)
        stated, revisit = fields["warc-payload-digest"], fields["warc-type"] == "revisit"
        if not revisit and digest_text(payload) != stated:
            raise ValueError(f"wrong payload digest in {fields['warc-record-id']}")
        yield {
            "record_id": fields["warc-record-id"].strip("<>"),
            "record_type": fields["warc-type"],
            "refers_to": fields["warc-refers-to"].strip("<>") if revisit else None,
            "target_uri": fields.get("warc-target-uri"),
            "payload_bytes": int(_fields(http)["content-length"]),
            "payload_digest": base64.b32decode(stated.removeprefix("sha1:")).hex(),
            "payload": None if revisit else payload,
        }


def with_record_types(pages: DataFrame, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """(record_id, record_type, refers_to, target_uri, payload, payload_bytes, payload_digest) of each page.

    ``pages`` has page_id, url and html; a null html is an empty payload. Of equal payloads
    the one with the largest page_id is the response. Only payloads that occur more than
    once are joined, by digest.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", F.col("url").alias("target_uri"), payload.alias("payload"))
    rows = rows.withColumn("payload_bytes", F.octet_length("payload").cast("long")).withColumn("payload_digest", F.sha1("payload"))
    large = rows.where(F.col("payload_bytes") >= revisit_bytes)
    repeated = large.groupBy("payload_digest").agg(F.max("page_id").alias("response"), F.count("*").alias("copies"))
    joined = rows.join(repeated.where("copies > 1").drop("copies"), "payload_digest", "left")
    revisit = F.col("response").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("response"))
    return joined.select(
        F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.concat(F.lit("urn:page:"), F.col("response"))).alias("refers_to"),
        "target_uri",
        F.when(~revisit, F.col("payload")).alias("payload"),
        "payload_bytes",
        "payload_digest",
    )


def write_archives(records: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write one archive per partition into ``folder``; returns (path, records) of each archive.

    ``folder`` is a path or URI on storage that all executors share.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        store, root = FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        task, count = TaskContext.get(), 0
        path = f"{root}/part-{task.partitionId():05d}.warc.gz"
        unfinished = f"{path}.{task.taskAttemptId()}"
        with store.open_output_stream(unfinished, compression=None) as out:
            for batch in batches:
                for start in range(0, len(batch), 64):
                    for record in batch.slice(start, 64).to_pylist():
                        out.write(record_bytes(record, date))
                        count += 1
        store.move(unfinished, path)
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([count], pa.int64())], names=["path", "records"])

    checkpoint_root(records.sparkSession)
    return records.mapInArrow(write, "path string, records long").checkpoint()


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Every record of the archives whose ``path`` is listed, read one archive after the other in each task."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        store, _ = FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with store.open_input_stream(path, compression=None) as stream:
                    rows, size = [], 0
                    for record in read_records(stream.read):
                        rows.append(record)
                        size += len(record["payload"] or b"") + 200
                        if size > 4 * CHUNK:
                            yield pa.RecordBatch.from_pylist(rows, RECORDS)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, RECORDS)

    return archives.select("path").mapInArrow(read, RECORD_DDL)


def new_archive_folder(root: str) -> str:
    """A URI for a new folder of archives under ``root``, a path or URI on shared storage."""
    return f"{root if '://' in root or root.startswith('file:') else 'file://' + root}/warc-{uuid.uuid4().hex[:12]}"
