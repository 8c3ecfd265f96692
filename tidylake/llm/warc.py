"""Web archives of zstd frames: one frame per record after a leading dictionary.

The archive starts with a skippable frame that holds the dictionary of all other
frames. Pages with the same large payload are stored once; the others are revisit
records that refer to it. The reader loads the dictionary, decodes one frame per
record, and checks each record's headers, length and digest.
"""

from __future__ import annotations

import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidylake.llm.common import join_path, store_of, stored
from tidylake.llm.words import small_batches, utf8
from tidylake.session import new_run_dir

#: Smaller payloads are always stored in full.
REVISIT_BYTES = 1000
#: Bytes of an archive's dictionary, and of the first payloads that it is trained on.
DICTIONARY_BYTES, SAMPLE_BYTES = 64 << 10, 4 << 20

_DICTIONARY_FRAME = 0x184D2A5D
_DATE = "1970-01-01T00:00:00Z"  # a fixed date keeps archives of the same pages equal
_RECORD = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": _DATE,
        "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]):
    """A dictionary trained on the samples, or their start where they are too few to train on."""
    import zstandard

    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        raw = b"".join(samples)[:DICTIONARY_BYTES].ljust(8, b" ")
        return zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _write(batches: Iterator, folder: str) -> Iterator:
    import pyarrow as pa
    import zstandard

    name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.zst"
    store, root = store_of(folder)
    records, compressor, waiting, size = 0, None, [], 0
    with store.open_output_stream(join_path(root, name)) as out:

        def begin():
            trained = _dictionary([r for r in waiting])
            data = trained.as_bytes()
            out.write(struct.pack("<II", _DICTIONARY_FRAME, len(data)) + data)
            made = zstandard.ZstdCompressor(level=3, dict_data=trained, write_checksum=True)
            out.write(b"".join(map(made.compress, waiting)))
            waiting.clear()
            return made

        for batch in small_batches(batches, 200):
            for page_id, url, html, digest, refers_to in zip(*(batch[c].to_pylist() for c in ("page_id", "url")), utf8(batch["html"]),
                                                             *(batch[c].to_pylist() for c in ("digest", "refers_to"))):
                record = _record(page_id, url, html or b"", digest, refers_to)
                records += 1
                if compressor:
                    out.write(compressor.compress(record))
                else:
                    waiting.append(record)
                    size += len(record)
                    if size >= SAMPLE_BYTES:
                        compressor = begin()
        if waiting:
            begin()
    yield pa.RecordBatch.from_pydict({"path": [join_path(folder, name)], "records": pa.array([records], pa.int64())})


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Write one record per page into archives in ``folder``, a new folder of the shared store.

    ``pages`` has ``page_id``, ``url`` and ``html``; null html is an empty payload.
    Of pages with equal payloads of at least ``revisit_bytes``, the one with the
    largest id is stored in full (rows that repeat that id too), the others refer to
    it; pages without an id are always stored in full. Returns ``path`` and
    ``records`` of each archive; an empty table may give none or empty ones.
    """
    from tidylake import fs

    fs.mkdirs(pages.sparkSession, folder)
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    full = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", F.sha1(payload).alias("digest"), F.length(payload).alias("size"))
    kept = (full.where(F.col("size") >= revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("kept_id"), F.count(F.lit(1)).alias("n"))
            .where("n > 1").select("digest", "kept_id"))
    marked = full.join(stored(kept, "warc/kept"), "digest", "left").withColumn("refers_to", F.when(F.col("kept_id") != F.col("page_id"), F.col("kept_id")))
    return stored(marked.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(lambda b: _write(b, folder), "path string, records long"), "warc/files")


def _frames(source) -> Iterator[bytes]:
    """The archive's frames after its dictionary, decoded one by one."""
    import zstandard

    head = source.read(8)
    if not head:
        return
    magic, size = struct.unpack("<II", head)
    if magic != _DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary frame")
    data = source.read(size)
    trained = data[:4] == b"\x37\xa4\x30\xec"
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(
        data, dict_type=zstandard.DICT_TYPE_FULLDICT if trained else zstandard.DICT_TYPE_RAWCONTENT))
    rest = b""
    while rest or (rest := source.read(1 << 18)):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not rest and not (rest := source.read(1 << 18)):
                raise ValueError("the last frame is cut off")
            parts.append(frame.decompress(rest))
            rest = frame.unused_data if frame.eof else b""
        yield b"".join(parts)


def _headers(stream: io.BytesIO, first: bytes) -> dict[str, str]:
    if not stream.readline().startswith(first):
        raise ValueError(f"a record does not start with {first.decode()}")
    lines = iter(lambda: stream.readline().strip(), b"")
    return {k.strip().lower(): v.strip() for k, _, v in (line.decode().partition(":") for line in lines)}


def _page(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").rpartition(":")[2]
    return int(number) if number else None


def parse_record(record: bytes) -> dict:
    """One record's fields; raises ValueError where headers, lengths or digest are wrong."""
    stream = io.BytesIO(record)
    head = _headers(stream, b"WARC/1.")
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - head.keys()
    if missing:
        raise ValueError(f"a record lacks {', '.join(sorted(missing))}")
    block = stream.read(int(head["content-length"]))
    if len(block) != int(head["content-length"]) or stream.read() != b"\r\n\r\n":
        raise ValueError(f"{head['warc-record-id']}: the record's length is wrong")
    inner = io.BytesIO(block)
    size, payload = int(_headers(inner, b"HTTP/")["content-length"]), inner.read()
    digest = head["warc-payload-digest"].removeprefix("sha1:")
    if head["warc-type"] == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"{head['warc-record-id']}: the payload does not match its digest or length")
    return {"page_id": _page(head["warc-record-id"]), "url": head.get("warc-target-uri"), "record_type": head["warc-type"], "payload_bytes": size,
            "payload_digest": digest, "refers_to": _page(head.get("warc-refers-to")), "payload": payload if head["warc-type"] == "response" else None}


def _read(batches: Iterator, schema) -> Iterator:
    import pyarrow as pa

    for batch in batches:
        for path in batch["path"].to_pylist():
            store, root = store_of(path)
            with store.open_input_stream(root) as source:
                rows, size = [], 0
                for record in map(parse_record, _frames(source)):
                    rows.append(record)
                    size += len(record["payload"] or b"")
                    if size > 4_000_000 or len(rows) == 2000:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)


def read_archives(files: DataFrame) -> DataFrame:
    """Records of the archives whose ``path`` the table lists, one task per archive.

    Returns ``page_id``, ``url``, ``record_type``, ``payload_bytes`` and
    ``payload_digest`` (of the full payload), ``refers_to`` and ``payload`` (null for revisits).
    """
    n, schema = max(1, files.count()), to_arrow_schema(StructType.fromDDL(_RECORD))
    return files.select("path").repartition(n).mapInArrow(lambda b: _read(b, schema), _RECORD)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of all pages, written to archives and read back."""
    pages = spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet")
    records = read_archives(write_archives(pages, new_run_dir(spark, "warc/data")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
