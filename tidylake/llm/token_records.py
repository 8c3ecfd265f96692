"""Token ids in files of length-delimited records, with an offset index beside each.

A record is its payload's length (8 bytes), the length's masked checksum, the
payload and the payload's masked checksum, as common training readers expect. The
payload is one document: its id, whether it has one, how many token ids follow, and
these in 2 bytes each, or in 4 where one needs more. The index holds each record's byte offset, for reads in shuffled order.

Each task writes one file under a name of its own and reports it in its output row,
so a task that runs again after a lost executor leaves at most an unlisted file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidylake.llm.checksums import crc32c, masked
from tidylake.llm.common import join_path, store_of, stored
from tidylake.llm.tokens import default_tokenizer, encoder
from tidylake.session import new_run_dir

END_ID = 2
_HEAD = np.dtype([("length", "<u8"), ("check", "<u4")])
_DOC = np.dtype([("doc_id", "<i8"), ("known", "<u2"), ("width", "<u2"), ("tokens", "<u4")])
_SHARD = "shard int, path string, records long, tokens long"
_RECORDS = "doc_id long, start long, ids binary"


def pack_document(doc_id: int | None, ids: np.ndarray) -> bytes:
    """A document's payload, filled up to a multiple of 4 bytes."""
    width = 2 if ids.max(initial=0) < 1 << 16 else 4
    head = np.array((doc_id or 0, doc_id is not None, width, len(ids)), dtype=_DOC)
    body = ids.astype(f"<u{width}").tobytes()
    return head.tobytes() + body + b"\0" * (-len(body) % 4)


def unpack_document(payload: bytes) -> tuple[int | None, np.ndarray]:
    """The document id and the token ids of a payload."""
    head = np.frombuffer(payload, dtype=_DOC, count=1)[0]
    ids = np.frombuffer(payload, dtype=f"<u{head['width']}", count=head["tokens"], offset=_DOC.itemsize)
    return int(head["doc_id"]) if head["known"] else None, ids.astype("<u4")


def _lines(payloads: list[bytes]) -> list[bytes]:
    head = np.zeros(len(payloads), dtype=_HEAD)
    head["length"] = [len(p) for p in payloads]
    head["check"] = masked(crc32c([h.tobytes() for h in head["length"]]))
    checks = masked(crc32c(payloads)).astype("<u4")
    return [h.tobytes() + p + c.tobytes() for h, p, c in zip(head, payloads, checks)]


def _write(batches: Iterator, folder: str, tokenizer: str, end_id: int) -> Iterator:
    import pyarrow as pa

    shard = TaskContext.get().partitionId()
    name = f"part-{shard:05d}-{uuid.uuid4().hex}.records"
    store, root = store_of(folder)
    encode, end = encoder(tokenizer), end_id.to_bytes(4, "little")
    offsets, at, tokens = [], 0, 0
    with store.open_output_stream(join_path(root, name)) as out:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                payloads = []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    ids = np.frombuffer(encode(text) + end, dtype="<u4")
                    tokens += len(ids)
                    payloads.append(pack_document(doc_id, ids))
                lines = _lines(payloads)
                for line in lines:
                    offsets.append(at)
                    at += len(line)
                out.write(b"".join(lines))
    with store.open_output_stream(join_path(root, name + ".index")) as out:
        out.write(np.array(offsets, dtype="<u8").tobytes())
    yield pa.RecordBatch.from_pylist([{"shard": shard, "path": join_path(folder, name), "records": len(offsets), "tokens": tokens}],
                                     schema=pa.schema([("shard", pa.int32()), ("path", pa.string()), ("records", pa.int64()), ("tokens", pa.int64())]))


def write_records(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Write the token ids of every document, each followed by ``end_id``, in
    ascending order of ``doc_id`` (nulls first; ties in order of the text).

    ``folder`` is a new folder of the shared store. Returns one row per file, in the
    order of the documents: ``shard``, ``path``, ``records`` and ``tokens``. Null text
    counts as empty. Other columns are ignored; an empty table gives empty files.
    """
    from tidylake import fs

    spark, tokenizer = docs.sparkSession, tokenizer or default_tokenizer()
    fs.mkdirs(spark, folder)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id", "text"))
    return stored(ordered.mapInArrow(lambda b: _write(b, folder, tokenizer, end_id), _SHARD), "token-records/files")


def _checked(payloads: list[bytes], checks: list[bytes], path: str) -> None:
    if (masked(crc32c(payloads)) != np.frombuffer(b"".join(checks), dtype="<u4")).any():
        raise ValueError(f"{path}: a checksum does not match its record")


def read_file(path: str, seed: int | None = None, most_bytes: int = 4_000_000) -> Iterator[list[bytes]]:
    """Payloads of one file in lists of about ``most_bytes``, lengths and checksums verified.

    With a ``seed`` the records come in shuffled order, through the offset index.
    """
    store, root = store_of(path)
    order = None
    if seed is not None:
        with store.open_input_stream(root + ".index") as f:
            order = np.random.default_rng(seed).permutation(np.frombuffer(f.read(), dtype="<u8"))
    with store.open_input_file(root) if seed is not None else store.open_input_stream(root, buffer_size=1 << 20) as f:
        heads, payloads, checks, size = [], [], [], 0
        for offset in iter(int, 1) if order is None else order.tolist():
            if order is not None:
                f.seek(offset)
            head = f.read(_HEAD.itemsize)
            if order is None and not head:
                break
            length = int.from_bytes(head[:8], "little")
            body = f.read(length + 4)
            if len(head) < _HEAD.itemsize or len(body) < length + 4:
                raise ValueError(f"{path}: the last record is cut off")
            heads.append(head), payloads.append(body[:-4]), checks.append(body[-4:])
            size += length
            if size >= most_bytes:
                _checked([h[:8] for h in heads], [h[8:] for h in heads], path), _checked(payloads, checks, path)
                yield payloads
                heads, payloads, checks, size = [], [], [], 0
        if payloads:
            _checked([h[:8] for h in heads], [h[8:] for h in heads], path), _checked(payloads, checks, path)
            yield payloads


def _read(batches: Iterator) -> Iterator:
    import pyarrow as pa

    for batch in batches:
        for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
            for payloads in read_file(path):
                docs, ids = zip(*map(unpack_document, payloads))
                ends = start + np.cumsum([len(x) for x in ids])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs, pa.int64()), pa.array(np.concatenate(([start], ends[:-1]))), pa.array([x.tobytes() for x in ids], pa.binary())],
                    ["doc_id", "start", "ids"])
                start = int(ends[-1])


def read_records(files: DataFrame) -> DataFrame:
    """Read back the files that ``write_records`` lists: ``doc_id``, ``start`` (ids of
    all documents before it) and ``ids`` (32-bit little-endian), one task per file.

    The driver adds up one row per file, never one per document.
    """
    spark, start, rows = files.sparkSession, 0, []
    for f in files.orderBy("shard").toLocalIterator():
        rows.append((f.path, start))
        start += f.tokens
    if not rows:
        return spark.createDataFrame([], _RECORDS)
    listed = spark.createDataFrame(spark.sparkContext.parallelize(rows, len(rows)), "path string, start long")
    return listed.mapInArrow(_read, _RECORDS)


def token_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place and checksum in the token files written from all documents."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    records = read_records(write_records(docs, new_run_dir(spark, "token-records/data")))
    return records.select("doc_id", "start", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
