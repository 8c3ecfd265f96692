"""Packing token sequences into fixed windows with best-fit decreasing.

Documents longer than a window are first cut into full windows. The remaining pieces
are dealt out evenly over partitions; each partition takes its pieces from the
longest to the shortest and puts each into the open window with the least room that
still holds it. A segment tree indexed by remaining room finds that window, so a
partition holds the tree and the open windows' numbers, never the tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidylake.llm.tokens import default_tokenizer, encoder

WINDOW = 2048
END_ID = 1
#: Documents packed together; enough that few windows stay partly filled.
DOCS_PER_PARTITION = 4_000

_PIECE = "doc_id {}, start long, length long, doc_tokens long, ids binary"


class OpenWindows:
    """Open windows by remaining room, in a segment tree of their counts."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def _count(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += by
            node >>= 1

    def put(self, room: int, window: int) -> None:
        if room:
            self.windows[room].append(window)
            self._count(room, 1)

    def tightest(self, length: int) -> tuple[int, int] | None:
        """Take the window with the least room of at least ``length``: (window, room)."""
        counts, node = self.counts, length + self.leaves
        if not counts[node]:
            while node > 1 and (node & 1 or not counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.windows[room].pop(), room


def _cut(batches: Iterator, tokenizer: str, window: int, end_id: int) -> Iterator:
    import pyarrow as pa

    encode, end = encoder(tokenizer), end_id.to_bytes(4, "little")
    for batch in batches:
        for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
            doc, start, length, total, ids = [], [], [], [], []
            for i, text in enumerate(part["text"].to_pylist()):
                tokens = encode(text) + end
                n = len(tokens) // 4
                for at in range(0, n, window):
                    piece = tokens[4 * at:4 * (at + window)]
                    doc.append(i), start.append(at), length.append(len(piece) // 4), total.append(n), ids.append(piece)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].take(pa.array(doc, pa.int32())), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                 pa.array(total, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "start", "length", "doc_tokens", "ids"])


def _best_fit(batches: Iterator, window: int) -> Iterator:
    import pyarrow as pa

    first = TaskContext.get().partitionId() << 32
    opened, n = OpenWindows(window), 0
    for batch in batches:
        sequence, offset = [], []
        for length in batch["length"].to_pylist():
            found = opened.tightest(length)
            if found is None:
                found, n = (n, window), n + 1
            at, room = found
            sequence.append(first + at), offset.append(window - room)
            opened.put(room - length, at)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())],
                                         [*batch.schema.names, "sequence_id", "offset"])


def pack(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Pack the tokens of every document, each followed by ``end_id``.

    Returns one row per piece: ``doc_id``, ``start`` (the document's tokens before
    it), ``length``, ``doc_tokens``, ``ids`` (32-bit little-endian), ``sequence_id``
    and ``offset`` (its place there). Null text counts as empty and gives the end id
    alone; rows that repeat an id are packed as documents of their own; a null id
    stays null. An empty table gives no rows. Other columns are ignored.
    """
    tokenizer = tokenizer or default_tokenizer()
    schema = _PIECE.format(docs.schema["doc_id"].dataType.simpleString())
    parts = max(1, docs.count() // DOCS_PER_PARTITION)
    pieces = docs.select("doc_id", "text").mapInArrow(lambda b: _cut(b, tokenizer, window, end_id), schema)
    dealt = (pieces.repartition(parts, "doc_id", "start")
             .sortWithinPartitions(F.desc("length"), "doc_id", "start", "ids"))
    return dealt.mapInArrow(lambda b: _best_fit(b, window), schema + ", sequence_id long, offset long")


def sequences(pieces: DataFrame, window: int = WINDOW, pad_id: int = 0) -> DataFrame:
    """The packed training rows: ``sequence_id``, ``n_tokens`` and ``ids``.

    A sequence is padded with ``pad_id`` to the window, unless its length is a power
    of two, which batches take as it is.
    """
    ordered = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    joined = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), ordered.alias("parts"))
    text = F.array_join(F.col("parts.ids"), "")
    pad = F.repeat(F.lit(pad_id.to_bytes(4, "little").hex().upper()), (F.lit(window) - F.col("n_tokens")).cast("int"))
    whole = F.bit_count("n_tokens") == 1
    return joined.select("sequence_id", "n_tokens", F.unhex(F.when(whole, text).otherwise(F.concat(text, pad))).alias("ids"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with its checksum."""
    return _report(pack(spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")))


def _report(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
