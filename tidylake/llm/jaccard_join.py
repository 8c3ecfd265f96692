"""Near duplicates by the Jaccard similarity of word shingles, with parity sketches.

Each distinct shingle flips one bit of a document's sketch. Two sketches differ in at
most as many bits as the shingle sets differ in shingles, and sets of known sizes that
are similar enough differ in few. So when the sketch is cut into more parts than that,
similar documents share whole parts (pigeonhole): within each band of set sizes,
documents are joined on equal parts, and the pairs found are verified on their shingles.

A part is kept as the XOR of its odd bits' hashes. Empty parts say nothing, and parts
that lie in a common passage are shared by very many documents; a band has spare parts,
so that both may be left out. A document with more empty parts than that is also joined
on its rarest shingles, of which similar sets must share some. So are very small sets.

A group of similar documents is never expanded into all its pairs: each part links its
documents to one of them, and other pairs are only compared where these links, once
verified, leave the part's documents in different components and their sketches are
close enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import blake2b

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidylake.llm.common import join_narrow, stored
from tidylake.llm.hashing import BASE, mix, substring_hashes
from tidylake.llm.words import small_batches, utf8
from tidylake.operators.graph import component_links

WORDS = 5
PERCENT = 80  # links need 100 * common shingles >= 80 * shingles of both
_SMALL = 40  # smaller sets are joined on their shingles
_LONG_WORD = 256  # bytes from which on words get a cryptographic hash
_SKETCH = 16  # numbers of 64 bits in a sketch that is compared bit by bit
_BITS = [f"bits_{i}" for i in range(_SKETCH)]
_BAND = 1.5  # largest size of a band by its smallest

_NORMAL = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))
_U = np.uint64


def shingle_sets(texts: list[bytes | None], words: int = WORDS) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``words`` words.

    Words stand between ASCII white space, A-Z in lower case. A text of fewer words is
    one shingle; one without words has none.
    """
    texts = [(t or b"").translate(_NORMAL) for t in texts]
    joined = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)
    inside = joined != 32
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    hashes = np.concatenate((substring_hashes(joined, starts, ends), np.zeros(words, np.uint64)))
    for i in np.flatnonzero(ends - starts >= _LONG_WORD):  # long words can be made that have equal polynomial hashes
        hashes[i] = int.from_bytes(blake2b(joined[starts[i]:ends[i]], digest_size=8).digest(), "little")
    scale = [_U(pow(BASE, 2 * k + 1, 1 << 64)) for k in range(words)]
    n = len(starts)
    shingles = mix(sum((hashes[k:n + k] * scale[k] for k in range(words)), np.zeros(n, np.uint64)))
    bounds = np.searchsorted(starts, np.cumsum([1, *(len(t) + 1 for t in texts)])).tolist()
    sets = []
    for a, b in zip(bounds, bounds[1:]):
        if b - a >= words or a == b:
            sets.append(np.unique(shingles[a:max(a, b - words + 1)]))
        else:
            sets.append(mix(sum((hashes[a + k:a + k + 1] * scale[k] for k in range(b - a)), np.zeros(1, np.uint64))))
    return sets


@cache
def _bands(percent: int) -> tuple[list[int], list[tuple[int, int]]]:
    """Smallest sizes of the bands from ``_SMALL`` on, and each band's parts and spare parts."""
    lows, parts = [_SMALL], []
    while lows[-1] < 1 << 40:
        low, high = lows[-1], int(lows[-1] * _BAND)
        most = 2 * high * (100 - percent) // (100 + percent)  # shingles in which similar sets of the band differ
        spare = 0
        for _ in range(5):
            n = most + 1 + spare
            empty = n * np.exp(-low * percent / 100 / n)
            spare = int(empty + empty ** 0.5) + 2 + most // 6
        parts.append((most + 1 + spare, spare))
        lows.append(high + 1)
    return lows, parts


@cache
def _edges(parts: int) -> np.ndarray:
    """The smallest hash of each part."""
    return (np.arange(parts, dtype=np.float64) * (2.0 ** 64 / parts)).astype(np.uint64)


def part_keys(shingles: np.ndarray, percent: int = PERCENT) -> list[tuple[np.ndarray, int, int]]:
    """Groups of keys: (keys, group, spare). Of two sets with a similarity of ``percent``
    hundredths or more, one group's keys share more than ``spare`` of either set, so
    that many keys of a set may be left out where both leave out by the same order."""
    n = len(shingles)
    if 100 * n < percent * (n + 1):
        return []  # so small that similar means equal
    lows, bands = _bands(percent)
    own = int(np.searchsorted(lows, n, side="right")) - 1
    by_shingle, groups = n < _SMALL, []
    for band in range(max(own, 0), len(bands)):
        if band > own and 100 * n < percent * lows[band]:
            break  # no similar set is in this band or a later one
        parts, spare = bands[band]
        at = np.searchsorted(shingles, _edges(parts))
        filled = np.flatnonzero(np.diff(at, append=n))
        odd = np.bitwise_xor.reduceat(mix(shingles), at[filled])
        spare -= parts - len(filled)
        by_shingle |= spare < 0
        groups.append((mix(odd + _U(band << 48) + filled.astype(np.uint64) * _U(BASE)), band + 1, max(0, spare)))
    if by_shingle:
        groups.append((shingles, 0, -(-percent * n // 100) - 1))
    return groups


def _sizes(batches: Iterator, words: int) -> Iterator:
    import pyarrow as pa

    for batch in small_batches(batches, 200):
        sets = shingle_sets(utf8(batch["text"]), words)
        marks = [[int(x) for x in (np.bitwise_xor.reduce(mix(s)), np.add.reduce(mix(s ^ _U(BASE))))] for s in sets]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                                          *(pa.array(np.array([m[i] for m in marks], dtype=np.uint64).view(np.int64)) for i in (0, 1))],
                                         ["doc_id", "n_shingles", "odd", "total"])


def _keys(batches: Iterator, words: int, percent: int) -> Iterator:
    import pyarrow as pa

    for batch in small_batches(batches, 200):
        out = [(i, *group) for i, s in enumerate(shingle_sets(utf8(batch["text"]), words)) for group in part_keys(s, percent)]
        if out:
            doc, keys, group, spare = zip(*out)
            sizes = [len(k) for k in keys]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).view(np.int64)), batch["doc_id"].take(pa.array(np.repeat(doc, sizes))),
                 pa.array(np.repeat(group, sizes).astype(np.int16)), pa.array(np.repeat(spare, sizes).astype(np.int32))], ["key", "doc_id", "part_group", "spare"])


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Bits that are set where an odd number of shingles falls, as 64-bit numbers."""
    odd = np.bincount((shingles % _U(64 * _SKETCH)).astype(np.int64), minlength=64 * _SKETCH) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sets(batches: Iterator, words: int) -> Iterator:
    import pyarrow as pa

    for batch in small_batches(batches, 200):
        sets = shingle_sets(utf8(batch["text"]), words)
        bits = np.stack([parity_sketch(s) for s in sets], axis=1)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([s.tobytes() for s in sets], pa.binary()), pa.array([len(s) for s in sets], pa.int64()),
                                          *map(pa.array, bits)], ["doc_id", "shingles", "n", *_BITS])


def _verified(batches: Iterator, percent: int) -> Iterator:
    import pyarrow as pa

    for batch in small_batches(batches):
        keep = []
        for a, b in zip(batch["a_shingles"].to_pylist(), batch["b_shingles"].to_pylist()):
            a, b = np.frombuffer(a, dtype=np.uint64), np.frombuffer(b, dtype=np.uint64)
            both = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * both >= percent * (len(a) + len(b) - both))
        yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``src``, ``dst``) that are similar enough."""
    a = sets.select(F.col("doc_id").alias("src"), F.col("shingles").alias("a_shingles"))
    b = sets.select(F.col("doc_id").alias("dst"), F.col("shingles").alias("b_shingles"))
    return pairs.join(a, "src").join(b, "dst").mapInArrow(lambda x: _verified(x, percent), "src long, dst long")


def rare_keys(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The keys (``key``, ``doc_id``) on which documents are joined.

    Keys that very many documents share come from common passages. Each document leaves
    out its most frequent ones, as many as its group can spare.
    """
    by_count = Window.partitionBy("doc_id", "part_group").orderBy(F.desc("n"), "key")
    keyed = docs.mapInArrow(lambda b: _keys(b, words, percent), "key long, doc_id long, part_group short, spare int")
    return (keyed.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("key"))).where("n > 1")
            .withColumn("place", F.row_number().over(by_count)).where("place > spare").select("key", "doc_id"))


def similar_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Groups of documents connected by similar shingle sets.

    Returns one row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest id reachable over links. Documents without words are linked with nothing.
    Rows that repeat an id count as one document with several texts; rows without an id
    are linked with nothing and have no component. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sizes = stored(docs.mapInArrow(lambda b: _sizes(b, words), "doc_id long, n_shingles long, odd long, total long"), "jaccard-join/sizes")

    # Documents with equal sets are linked to the first of them, which alone is compared with others.
    filled = sizes.where("n_shingles > 0 and doc_id is not null")
    first = filled.groupBy("n_shingles", "odd", "total").agg(F.min("doc_id").alias("dst"))
    copies = stored(filled.join(first, ["n_shingles", "odd", "total"]).where("doc_id != dst").select(F.col("doc_id").alias("src"), "dst").distinct(),
                    "jaccard-join/copies")
    several = sizes.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id")
    apart = stored(copies.select(F.col("src").alias("doc_id")).distinct().join(several, "doc_id", "left_anti"), "jaccard-join/apart")
    firsts = join_narrow(docs.where("doc_id is not null"), apart, "doc_id", "left_anti")

    by_key = Window.partitionBy("key")
    rare = rare_keys(firsts, words, percent)
    shared = stored(rare.withColumns({"low": F.min("doc_id").over(by_key), "high": F.max("doc_id").over(by_key)}).where("low < high"),
                    "jaccard-join/shared")
    wanted = stored(shared.select("doc_id").distinct(), "jaccard-join/wanted")
    sets = stored(join_narrow(firsts, wanted, "doc_id", "left_semi").mapInArrow(lambda b: _sets(b, words), ", ".join(["doc_id long, shingles binary, n long", *(f"{c} long" for c in _BITS)])),
                  "jaccard-join/sets")

    to_ends = (shared.select(F.explode(F.array("low", "high")).alias("dst"), F.col("doc_id").alias("src")).where("src != dst")
               .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    links = stored(_links(to_ends, sets, percent), "jaccard-join/links")
    groups = component_links(spark, links)
    member = (shared.select("key", "doc_id").join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
              .select("key", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    split = member.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    member = stored(member.join(split, "key").join(sets.drop("shingles"), "doc_id"), "jaccard-join/open")
    a, b = member.alias("a"), member.alias("b")
    apart = sum((F.bit_count(F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}"))) for c in _BITS), F.lit(0))
    across = (a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.component") < F.col("b.component"))
                     & (apart * (100 + percent) <= (F.col("a.n") + F.col("b.n")) * (100 - percent)))
              .select(F.greatest("a.doc_id", "b.doc_id").alias("src"), F.least("a.doc_id", "b.doc_id").alias("dst")).distinct()
              .join(to_ends, ["src", "dst"], "left_anti"))
    links = groups.toDF("src", "dst").unionByName(_links(across, sets, percent)).unionByName(copies)
    component = stored(component_links(spark, stored(links, "jaccard-join/all")), "jaccard-join/components")
    return (join_narrow(sizes, component.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def drop_similar(docs: DataFrame) -> DataFrame:
    """One document of each group of similar ones, the one with the smallest id, with
    all its columns. Rows without an id stay."""
    dropped = stored(similar_groups(docs).where("doc_id != component_id").select(F.col("doc_id").alias("_dropped")).distinct(), "jaccard-join/dropped")
    return join_narrow(docs, dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return similar_groups(spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet"))
