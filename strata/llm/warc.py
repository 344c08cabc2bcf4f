"""Web archives: writing, and turning whole-file gzip into one member per record.

An archive compressed as a single gzip stream can only be read from its start.
The normaliser inflates such a stream once, writes every record as a gzip
member of its own, and notes where each one lies in an index beside the file.
With it any record can be read alone. Only one record is held in memory.

Files carry a name of their own for each attempt at a task, and only files of
attempts that ended well are named in the result. A repeated task thus never
mixes with a broken one.
"""

from __future__ import annotations

import base64
import json
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import new_folder, small_side, stored

_CHUNK = 1 << 20
_GZIP = 31
_LEVEL = 5
_DATE = "2025-01-01T00:00:00Z"


def _open_out(folder: str, name: str):
    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    return files.open_output_stream(f"{path}/{name}", compression=None)


def record_header(page_id: int, url: str | None, digest: str, refers_to: int | None, length: int) -> bytes:
    """Header lines of a response, or of a revisit that refers to an equal payload."""
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {_DATE}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + "".join(c if c.isprintable() and c != " " else "%%%02X" % ord(c) for c in url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: text/html", f"Content-Length: {length}"]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write each partition as one archive in a single gzip stream; returns their paths.

    ``pages`` has page_id, url, payload (binary), sha1 (hex) and refers_to, which is
    null for responses. Revisits carry no payload.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, out, squeeze = f"{uuid.uuid4().hex}.warc.gz", None, zlib.compressobj(_LEVEL, wbits=_GZIP)
        for batch in batches:
            for page_id, url, payload, sha1, refers_to in zip(*(batch.column(c) for c in _PAGE)):
                out = out or _open_out(folder, name)
                body = payload.as_py() if refers_to.as_py() is None else b""
                digest = base64.b32encode(bytes.fromhex(sha1.as_py())).decode()
                head = record_header(page_id.as_py(), url.as_py(), digest, refers_to.as_py(), len(body))
                for part in (head, body, b"\r\n\r\n"):
                    out.write(squeeze.compress(part))
        if out:
            out.write(squeeze.flush())
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}"}])

    return pages.select(*_PAGE).mapInArrow(write, "path string")


_PAGE = ["page_id", "url", "payload", "sha1", "refers_to"]


def _inflated(path: str) -> Iterator[bytes]:
    """The content of a gzip file of one or more members, in pieces."""
    files, inner = fs.FileSystem.from_uri(path)
    with files.open_input_stream(inner, compression=None) as source:
        inflate = zlib.decompressobj(_GZIP)
        while data := source.read(_CHUNK):
            while data:
                if inflate.eof:
                    inflate = zlib.decompressobj(_GZIP)
                yield inflate.decompress(data, _CHUNK)
                while inflate.unconsumed_tail:
                    yield inflate.decompress(inflate.unconsumed_tail, _CHUNK)
                data = inflate.unused_data
        yield inflate.flush()
        if not inflate.eof:
            raise ValueError(f"{path} ends within a gzip stream")


def records(parts: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Split the content of an archive into (header fields, header bytes, body)."""
    held = bytearray()

    def at_least(n: int) -> bool:
        while len(held) < n:
            part = next(parts, None)
            if part is None:
                return False
            held.extend(part)
        return True

    while at_least(1):
        seen = 0
        while (end := held.find(b"\r\n\r\n", max(0, seen - 3))) < 0:
            seen = len(held)
            if not at_least(seen + 1):
                raise ValueError("an archive ends within a record's header")
        head = bytes(held[:end + 4])
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if line)
        size = int(fields["Content-Length"])
        if not at_least(end + 8 + size):
            raise ValueError("an archive ends within a record")
        yield fields, head, bytes(held[end + 4:end + 4 + size])
        del held[:end + 8 + size]


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives with one gzip member per record, and index them.

    ``archives`` has a column ``path``. Beside each new file lies its index
    (``.idx``), one JSON line per record. Returns the same entries as rows:
    path, offset and length of the member, and record_id.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column("path").to_pylist():
                name, at, entries = f"{uuid.uuid4().hex}.warc.gz", 0, []
                with _open_out(folder, name) as out, _open_out(folder, name + ".idx") as index:
                    for fields, head, body in records(_inflated(source)):
                        squeeze = zlib.compressobj(_LEVEL, wbits=_GZIP)
                        member = squeeze.compress(head) + squeeze.compress(body + b"\r\n\r\n") + squeeze.flush()
                        out.write(member)
                        entries.append({"path": f"{folder}/{name}", "offset": at, "length": len(member),
                                        "record_id": fields["WARC-Record-ID"]})
                        at += len(member)
                        index.write(json.dumps(entries[-1] | {"path": name}).encode() + b"\n")
                        if len(entries) == 4096:
                            yield pa.RecordBatch.from_pylist(entries, _INDEX)
                            entries = []
                if entries:
                    yield pa.RecordBatch.from_pylist(entries, _INDEX)

    return archives.mapInArrow(rewrite, "path string, offset long, length long, record_id string")


_INDEX = pa.schema([("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("record_id", pa.string())])


def read_records(index: DataFrame) -> DataFrame:
    """Read records through index entries: page_id, type, refers_to, digest and payload."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, source = None, None
        for batch in batches:
            rows, held = [], 0
            for path, offset, length in zip(*(batch.column(c).to_pylist() for c in ("path", "offset", "length"))):
                if path != opened:
                    files, inner = fs.FileSystem.from_uri(path)
                    opened, source = path, files.open_input_file(inner)
                source.seek(offset)
                (fields, _, body), = records(iter([zlib.decompress(source.read(length), wbits=_GZIP)]))
                refers = fields.get("WARC-Refers-To")
                rows.append({"page_id": int(fields["WARC-Record-ID"][10:-1]), "record_type": fields["WARC-Type"],
                             "refers_to": int(refers[10:-1]) if refers else None,
                             "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "payload": body})
                held += len(body)
                if held > 16 * _CHUNK:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _RECORD)

    return index.select("path", "offset", "length").mapInArrow(
        read, "page_id long, record_type string, refers_to long, payload_digest string, payload binary")


def with_payload_size(described: DataFrame) -> DataFrame:
    """Give revisits, which hold no payload, the ``payload_bytes`` of the record they refer to."""
    described = stored(described, "records")
    full = described.where("refers_to is null").join(
        described.select(F.col("refers_to").alias("page_id")).distinct(), "page_id", "left_semi")
    sizes = small_side(stored(full.select(F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("full")), "sizes"))
    return described.join(sizes, "refers_to", "left").select(
        "page_id", F.coalesce("full", "payload_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")


_RECORD = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                     ("payload_digest", pa.string()), ("payload", pa.binary())])


def archive_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write pages to archives, normalise those, and return the index of the records.

    ``pages`` has page_id, url and html; a null html is an empty payload and a
    null url leaves its header out. Of equal payloads of at least
    ``least_bytes``, the one with the largest page_id is stored and the others
    refer to it. An empty table gives an empty index.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    repeated = (rows.select("page_id", F.sha1("payload").alias("sha1"), F.length("payload").alias("size"))
                .where(F.col("size") >= least_bytes).groupBy("sha1")
                .agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n"))
    marked = (rows.withColumn("sha1", F.sha1("payload"))
              .join(small_side(stored(repeated, "repeated")), "sha1", "left")
              .withColumn("refers_to", F.when(F.col("stored") != F.col("page_id"), F.col("stored"))))
    written = stored(write_archives(marked, new_folder(spark, "archives")), "archive-list")
    files = written.repartition(max(1, written.count()))
    return stored(normalise_archives(files, new_folder(spark, "archives")), "archive-index")
