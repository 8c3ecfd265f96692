"""Removal of long strings that repeat anywhere in the corpus, by sorted suffixes.

Sorting the suffixes of a whole corpus is only needed around strings that may repeat.
In every window of ``LENGTH`` bytes the substring of ``CORE`` bytes with the smallest
hash is its anchor, so equal windows have equal anchors in the same place. Anchors
that occur once are dropped; the others become pieces: the anchor with as many bytes
on either side as any window around it has.

Pieces with the same anchor are lined up and their suffixes are sorted column by
column from the right: each round inserts one symbol per piece, updates the order of
the collection's suffixes (its Burrows-Wheeler transform, one column at a time) and
the common prefixes of neighbours. The columns lie in a temporary file and are read
one after the other. A window repeats where a suffix shares ``LENGTH`` bytes with a
neighbour.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidylake.llm.common import stored
from tidylake.llm.hashing import substring_hashes
from tidylake.llm.words import small_batches, utf8

LENGTH, CORE = 200, 100
SIDE = LENGTH - CORE  # bytes of a piece on either side of its anchor
#: Most anchors (4 bytes each) and most removed runs (40 bytes each) that a join broadcasts.
BROADCAST_POSITIONS, BROADCAST_RUNS = 8_000_000, 1_000_000
#: Pieces that are sorted together, unless one anchor has more.
SORTED_PIECES = 50_000

_NONE = 255  # fills pieces beyond a text's ends; no UTF-8 text has this byte


def _least(values: np.ndarray, width: int, pick=np.minimum, fill=None) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, values[-1] if fill is None else fill, dtype=values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = pick.accumulate(blocks, axis=1).ravel()
    behind = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(behind[:n], ahead[width - 1:width - 1 + n])


def anchors(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all windows of the texts: (text, position, hash)."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none
    hashes = substring_hashes(data, slice(0, len(data) - CORE + 1), slice(CORE, len(data) + 1)) | np.uint64(1)
    least = _least(hashes, SIDE + 1)  # one for each window
    at = np.arange(len(least))
    text = np.searchsorted(ends, at, side="right")
    least[at + LENGTH > ends[text]] = 0  # windows that reach into the next text
    around = np.concatenate((np.zeros(SIDE, np.uint64), least, np.zeros(SIDE, np.uint64)))
    found = np.flatnonzero(_least(around, SIDE + 1, np.maximum, 0) == hashes)
    text = np.searchsorted(ends, found, side="right")
    return text, found - (ends - sizes)[text], hashes[found].view(np.int64)


def _anchor_rows(batches: Iterator) -> Iterator:
    import pyarrow as pa

    for batch in small_batches(batches, 200):
        text, at, key = anchors([t or b"" for t in utf8(batch["text"])])
        yield pa.RecordBatch.from_arrays([pa.array(key), batch["row"].take(pa.array(text)), pa.array(at.astype(np.int32))], ["key", "row", "at"])


def _pieces(batches: Iterator) -> Iterator:
    """Pieces of a batch's texts; equal ones are one row with all their places."""
    import pyarrow as pa
    from xxhash import xxh3_128_digest

    fill = bytes([_NONE]) * SIDE
    for batch in small_batches(batches):
        places: dict[tuple[bytes, bytes], list[int]] = {}
        for row, text, positions in zip(batch["row"].to_pylist(), utf8(batch["text"]), batch["positions"].to_pylist()):
            text = fill + text + fill
            for at in positions:
                piece = text[at:at + 2 * SIDE + CORE]
                core = xxh3_128_digest(piece[SIDE:SIDE + CORE])
                places.setdefault((core, piece[:SIDE] + piece[-SIDE:]), []).extend((row, at))
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in places], pa.binary()), pa.array([k[1] for k in places], pa.binary()),
                                          pa.array([np.array(p, dtype="<i8").tobytes() for p in places.values()], pa.binary())], ["core", "sides", "places"])


def repeated_windows(groups: np.ndarray, sides: list[bytes]) -> np.ndarray:
    """Whether each window of each piece is also in another piece of its group.

    ``groups`` is sorted and numbers the pieces' anchors; ``sides`` holds each piece's
    bytes before and after its anchor. The result has a row per piece and a column per
    window, from the one that ends with the anchor to the one that starts with it.
    """
    n = len(sides)
    order, common = np.arange(n), np.zeros(n + 1, dtype=np.int32)
    repeated = np.zeros((n, SIDE + 1), dtype=bool)
    with tempfile.TemporaryFile() as columns:
        symbols = np.frombuffer(b"".join(sides), dtype=np.uint8).reshape(n, 2 * SIDE)
        columns.write(np.ascontiguousarray(symbols.T[::-1]).tobytes())
        del symbols
        columns.seek(0)
        fresh = np.concatenate(([True], groups[1:] != groups[:-1]))

        def mark(window: int) -> None:
            equal = common[:n] >= LENGTH
            repeated[order, window] = equal | np.append(equal[1:], False)

        for column in range(2 * SIDE - 1, -1, -1):
            if column == SIDE - 1:  # the anchors: equal within a group
                common[:n] = np.where(fresh, 0, common[:n] + CORE)
                mark(SIDE)
            symbol = np.frombuffer(columns.read(n), dtype=np.uint8)[order]
            by_symbol = np.argsort(symbol, kind="stable")
            # Two neighbours with the same symbol share what all suffixes between them shared, and the symbol.
            bounds = np.stack((by_symbol[:-1], by_symbol[1:]), axis=1) + 1
            group = groups[order[by_symbol]]
            same = (symbol[by_symbol[1:]] == symbol[by_symbol[:-1]]) & (group[1:] == group[:-1])
            shared = np.zeros(n, dtype=np.int32)
            if same.any():
                shared[1:][same] = np.minimum.reduceat(common, bounds[same].ravel())[::2] + 1
            by_group = np.argsort(group, kind="stable")
            order = order[by_symbol[by_group]]
            common[:n] = np.where(fresh, 0, shared[by_group])
            if column < SIDE:
                mark(column)
    return repeated


def _sorted_pieces(batches: Iterator) -> Iterator:
    """Lists of (core, sides, places) that hold whole groups."""
    waiting: list[tuple] = []
    for batch in small_batches(batches, 5000):
        rows = list(zip(*(batch[c].to_pylist() for c in ("core", "sides", "places"))))
        if len(waiting) >= SORTED_PIECES:
            cut = next((i for i, r in enumerate(rows) if r[0] != waiting[-1][0]), None)
            if cut is not None:
                yield waiting + rows[:cut]
                waiting, rows = [], rows[cut:]
        waiting += rows
    if waiting:
        yield waiting


def _repeats(batches: Iterator) -> Iterator:
    import pyarrow as pa

    for rows in _sorted_pieces(batches):
        cores, sides, places = zip(*rows)
        changes = np.array([a != b for a, b in zip(cores, (None, *cores))])
        groups = np.cumsum(changes) - 1
        repeated = repeated_windows(groups.astype(np.uint16 if groups[-1] < 1 << 16 else np.int64), list(sides))
        several = np.array([len(p) > 16 for p in places])
        repeated[several] = True
        raw = np.frombuffer(b"".join(sides), dtype=np.uint8).reshape(len(rows), 2 * SIDE) == _NONE
        before, after = raw[:, :SIDE].sum(axis=1), raw[:, SIDE:].sum(axis=1)
        window = np.arange(SIDE + 1)
        repeated &= (window >= before[:, None]) & (window <= SIDE - after[:, None])
        edges = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        piece, first = np.nonzero(edges == 1)
        last = np.nonzero(edges == -1)[1] - 1
        at = [np.frombuffer(places[p], dtype="<i8").reshape(-1, 2) for p in piece]
        if at:
            n = [len(a) for a in at]
            at = np.concatenate(at)
            start = at[:, 1] - SIDE
            yield pa.RecordBatch.from_arrays([pa.array(at[:, 0]), pa.array(start + np.repeat(first, n)), pa.array(start + np.repeat(last, n) + LENGTH)], ["row", "start", "end"])


def _merged(batches: Iterator) -> Iterator:
    """Repeated strings of each document as maximal runs."""
    import pyarrow as pa

    for batch in small_batches(batches):
        found = []
        for repeats in batch["repeats"].to_pylist():
            runs: list[dict] = []
            for r in sorted(repeats, key=lambda r: r["start"]):
                if runs and r["start"] <= runs[-1]["end"]:
                    runs[-1]["end"] = max(runs[-1]["end"], r["end"])
                else:
                    runs.append(r)
            found.append(runs)
        yield pa.RecordBatch.from_arrays([batch["row"], pa.array(found, batch["repeats"].type)], ["row", "spans"])


def _cut(batches: Iterator) -> Iterator:
    import pyarrow as pa

    for batch in small_batches(batches):
        kept, sizes, spans = [], [], [s or [] for s in batch["spans"].to_pylist()]
        for text, runs in zip(utf8(batch["text"]), spans):
            text = text or b""
            ends = [0, *(r["end"] for r in runs)]
            kept.append(b"".join(text[a:b] for a, b in zip(ends, [*(r["start"] for r in runs), len(text)])))
            sizes.append(len(text))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(spans, batch["spans"].type), pa.array(kept, pa.binary())],
                                         ["doc_id", "n_bytes", "spans", "kept"])


def _numbered(docs: DataFrame) -> DataFrame:
    """Documents with a number for each row of their files, the same in every scan."""
    located = docs.select("doc_id", "text", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("line"))
    files = located.select("file").distinct().orderBy("file").collect()  # one row per file
    numbers = docs.sparkSession.createDataFrame([(f.file, i << 36) for i, f in enumerate(files)], "file string, first long")
    return located.join(F.broadcast(numbers), "file").select("doc_id", "text", (F.col("first") + F.col("line")).alias("row"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte that a string of ``LENGTH`` bytes covers which also starts
    somewhere else in the corpus, in the same document or another.

    ``docs`` comes straight from Parquet files and has ``doc_id`` and ``text``. Returns
    ``doc_id``, ``n_bytes`` (of the UTF-8 text), ``spans`` (maximal removed runs, start
    and end bytes) and ``kept`` (the remaining bytes) of each row, repeated rows
    included. Null text counts as empty; texts shorter than ``LENGTH`` stay whole.
    Other columns are ignored.
    """
    docs = _numbered(docs)
    keyed = stored(docs.select("row", "text").mapInArrow(_anchor_rows, "key long, row long, at int"), "suffix-dedup/anchors")
    # Counted on the map side first, so that an anchor with very many places stays cheap.
    several = stored(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key"), "suffix-dedup/keys")
    # The repeated anchors grow with the corpus, so they are never broadcast.
    shared = stored(keyed.join(several.hint("merge"), "key", "left_semi").select("row", "at"), "suffix-dedup/shared")
    positions = shared.groupBy("row").agg(F.collect_list("at").alias("positions"))
    if shared.count() <= BROADCAST_POSITIONS:
        positions = F.broadcast(positions)
    pieces = docs.select("row", "text").join(positions, "row").mapInArrow(_pieces, "core binary, sides binary, places binary")
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repeats = pieces.repartition(n, "core").sortWithinPartitions("core").mapInArrow(_repeats, "row long, start long, end long")
    span = "spans array<struct<start: long, end: long>>"
    runs = stored(repeats.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("repeats")).mapInArrow(_merged, f"row long, {span}"), "suffix-dedup/runs")
    if (runs.agg(F.sum(F.size("spans"))).first()[0] or 0) <= BROADCAST_RUNS:
        runs = F.broadcast(runs)
    return docs.join(runs, "row", "left").mapInArrow(_cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, {span}, kept binary")


def repeat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document without the strings that repeat."""
    cut = remove_repeats(spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
