"""Near duplicates by SuperMinHash signatures of word shingles.

Every shingle of a document gives each slot of the signature a rank: a random
permutation sends it to one slot per level, and ranks of a lower level are smaller. A
slot keeps its smallest rank. As the slots of one shingle are dealt without repeats,
signatures vary less than those of independent hashes, and a document stops at the first
level that leaves no slot empty, which for long texts is the first one.

Two documents agree in a slot as often as their shingle sets overlap. Signatures are cut
into bands; documents with an equal band are compared on their full shingle sets.
Documents whose sets are equal count as one here, and a band's documents are first
compared with the most connected one of them and the first, so that a group of near
copies is not expanded into all its pairs. Links found by a task are reduced by a
union-find before the groups of all tasks are joined.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidylake.llm.common import join_narrow, stored, tables
from tidylake.llm.hashing import BASE, mix
from tidylake.llm.words import small_batches, utf8
from tidylake.operators.graph import component_links

WORDS = 3
PERCENT = 85  # links need 100 * common shingles >= 85 * shingles of both
BANDS, ROWS = 32, 5  # a pair at 85% shares no band once in 10**8
SLOTS = BANDS * ROWS
SPARE = 2  # crowded bands that a document leaves out of the first search; the second has them all
CROWD = 100  # documents that make a band crowded

_BITS = [f"bits_{i}" for i in range(16)]  # numbers of 64 bits
_SLICE = 1 << 20  # bytes of a text that are split into words at once
_SPACE = re.compile(rb"[ \t-\r]")
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_U = np.uint64


class _WordHashes(dict):
    """Hashes of words, kept for the short ones."""

    def __missing__(self, word: bytes) -> int:
        value = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        if len(word) <= 32:
            if len(self) >= 500_000:
                self.clear()
            self[word] = value
        return value


_hashes = _WordHashes()


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of each word, in order. Words stand between ASCII white space, A-Z in lower case."""
    found, at = [np.zeros(0, np.uint64)], 0
    while at < len(text):
        space = _SPACE.search(text, at + _SLICE)
        end = space.start() if space else len(text)
        words = text[at:end].lower().split()
        found.append(np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words)))
        at = end
    return np.concatenate(found)


def shingle_set(text: bytes | None, words: int = WORDS) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles of ``words`` words. A text of fewer
    words is one shingle; one without words, or null, has none."""
    hashes = word_hashes(text or b"")
    size = min(words, len(hashes))
    if not size:
        return hashes
    n = len(hashes) - size + 1
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total = mix(total * _U(BASE) + hashes[k:n + k])
    return np.unique(total)


def signatures(sets: list[np.ndarray], slots: int = SLOTS) -> np.ndarray:
    """The SuperMinHash signature of each set, one row each; all ones for an empty set."""
    least = np.full((len(sets), slots), _EMPTY)
    flat = least.reshape(-1)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shingles = np.concatenate([np.zeros(0, np.uint64), *sets])
    places = None
    for level in range(slots):
        draw = mix(shingles + _U((level + 1) * BASE & 0xFFFFFFFFFFFFFFFF))
        pick = level + ((draw & _U(0xFFFFFFFF)) * _U(slots - level) >> _U(32)).astype(np.int64)
        row = np.arange(len(shingles))
        slot = pick if places is None else places[row, pick]
        np.minimum.at(flat, owner * slots + slot, _U(level << 56) | (draw >> _U(8)))
        going = (least == _EMPTY).any(axis=1)[owner]
        if not going.any():
            break
        if places is None:
            places = np.tile(np.arange(slots, dtype=np.int64 if slots > 256 else np.uint8), (int(going.sum()), 1))
            owner, shingles, pick = owner[going], shingles[going], pick[going]
            places[np.arange(len(pick)), pick] = 0
        else:
            places[row, pick] = places[:, level]
            owner, shingles, places = owner[going], shingles[going], places[going]
    return least


def band_keys(found: np.ndarray) -> np.ndarray:
    """One key for each band of each signature."""
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(found), 1))
    for k in range(ROWS):
        keys = mix(keys * _U(BASE) + found[:, k::ROWS])
    return keys


def odd_bits(shingles: np.ndarray) -> np.ndarray:
    """Bits that are set where an odd number of shingles falls, as 64-bit numbers. Two sets
    differ in at least as many shingles as bits."""
    odd = np.bincount((shingles % _U(64 * len(_BITS))).astype(np.int64), minlength=64 * len(_BITS)) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sketches(batches: Iterator, words: int) -> Iterator:
    import pyarrow as pa

    for batch in small_batches(batches, 200):
        sets = [shingle_set(t, words) for t in utf8(batch["text"])]
        keys = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS),
                                        pa.array(band_keys(signatures(sets)).view(np.int64).reshape(-1)))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
             pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
             keys, *map(pa.array, np.stack([odd_bits(s) for s in sets], axis=1))],
            ["doc_id", "n_shingles", "digest", "keys", *_BITS])


def _full_sets(batches: Iterator, words: int) -> Iterator:
    """The shingles of texts whose set has the digest that is asked for."""
    import pyarrow as pa

    for batch in small_batches(batches, 200):
        sets = [shingle_set(t, words).tobytes() for t in utf8(batch["text"])]
        asked = [blake2b(s, digest_size=16).digest() == d for s, d in zip(sets, batch["digest"].to_pylist())]
        yield pa.RecordBatch.from_arrays([batch["set_no"], pa.array(sets, pa.binary())], ["set_no", "shingles"]).filter(pa.array(asked, pa.bool_()))


def _similar(batches: Iterator, percent: int) -> Iterator:
    import pyarrow as pa

    for batch in small_batches(batches):
        keep = []
        for a, b in zip(batch["a_shingles"].to_pylist(), batch["b_shingles"].to_pylist()):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            both = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * both >= percent * (len(a) + len(b) - both))
        yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))


def _forest(batches: Iterator, most: int = 1_000_000) -> Iterator:
    """Union-find over the links of one task: each member with the root of its group. After
    ``most`` members the groups so far are handed on, so that memory stays bounded."""
    import pyarrow as pa

    above: dict[int, int] = {}

    def root(x: int) -> int:
        while above.setdefault(x, x) != x:
            above[x] = x = above[above[x]]
        return x

    def groups():
        pairs = [(x, root(x)) for x in list(above)]
        above.clear()
        return pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["src", "dst"])

    for batch in batches:
        for a, b in zip(batch["src"].to_pylist(), batch["dst"].to_pylist()):
            a, b = sorted((root(a), root(b)))
            above[b] = a
        if len(above) >= most:
            yield groups()
    yield groups()


def _links(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs (``src``, ``dst``) that are similar enough, as few links as connect them."""
    a, b = (full.select(F.col("set_no").alias(end), F.col("shingles").alias(f"{name}_shingles")) for end, name in (("src", "a"), ("dst", "b")))
    similar = pairs.join(a, "src").join(b, "dst").mapInArrow(lambda x: _similar(x, percent), "src long, dst long")
    return similar.mapInArrow(_forest, "src long, dst long")


def near_duplicate_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Groups of documents connected by similar shingle sets.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id of the group) and
    ``kept`` (whether the document is that one) for every row. Rows are compared by text
    alone, so rows that repeat an id may lie in different groups, and a row without an id
    has that of its group, if any. A row without words is alone. Other columns are ignored.
    ``percent`` must be 85 or more, for which the bands are made.
    """
    if percent < PERCENT:
        raise ValueError(f"percent must be {PERCENT} or more")
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = ", ".join(["doc_id long, n_shingles long, digest binary, keys array<long>", *(f"{c} long" for c in _BITS)])
    rows = stored(docs.mapInArrow(lambda b: _sketches(b, words), schema), "minhash/rows")

    # Rows with equal sets are one set from here on, numbered once it is stored.
    same = rows.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("owner"), *(F.first(c).alias(c) for c in ["n_shingles", "keys", *_BITS]))
    sets = stored(same.withColumn("set_no", F.monotonically_increasing_id()), "minhash/sets")
    keyed = sets.select("set_no", F.explode("keys").alias("key"))
    shared = stored(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "minhash/shared")
    own = Window.partitionBy("set_no")
    member = stored(join_narrow(keyed, shared, "key", "inner")
                    .withColumns({"weight": F.sum("n").over(own), "place": F.row_number().over(own.orderBy(F.desc("n"), "key"))})
                    .select("set_no", "key", "weight", ((F.col("place") > SPARE) | (F.col("n") <= CROWD)).alias("early")), "minhash/members")
    early = member.where("early")
    ends = early.groupBy("key").agg(F.max_by("set_no", F.struct("weight", "set_no")).alias("hub"), F.min("set_no").alias("low"))
    to_ends = stored(early.join(ends, "key").select("set_no", F.explode(F.array("hub", "low")).alias("end")).where("set_no != end")
                     .select(F.greatest("set_no", "end").alias("src"), F.least("set_no", "end").alias("dst")).distinct(), "minhash/to-ends")
    wanted = member.select("set_no").distinct().join(sets.select("set_no", "owner", "digest"), "set_no")
    wanted = stored(wanted.select("set_no", "digest", F.col("owner").alias("doc_id")), "minhash/wanted")
    full = stored(join_narrow(docs, wanted, docs["doc_id"].eqNullSafe(wanted["doc_id"]), "inner").select("text", "set_no", "digest")
                  .mapInArrow(lambda b: _full_sets(b, words), "set_no long, shingles binary").dropDuplicates(["set_no"]), "minhash/full-sets")
    links = stored(_links(to_ends, full, percent), "minhash/links")

    # What is left: sets of one band that are not yet in one group. Most differ in too many bits.
    groups = component_links(spark, links).withColumnRenamed("id", "set_no")
    member = member.join(groups, "set_no", "left").select("key", "set_no", "early", F.coalesce("component", "set_no").alias("component"))
    split = member.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("early").alias("early"), F.min("component").alias("low"), F.max("component").alias("high"))
    left = stored(member.drop("early").join(split.where("(n > 2 or not early) and low < high").select("key"), "key").join(sets.select("set_no", "n_shingles", *_BITS), "set_no"), "minhash/open")
    a, b = left.alias("a"), left.alias("b")
    apart = sum((F.bit_count(F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}"))) for c in _BITS), F.lit(0))
    close = ((F.col("a.key") == F.col("b.key")) & (F.col("a.component") < F.col("b.component"))
             & (apart * (100 + percent) <= (F.col("a.n_shingles") + F.col("b.n_shingles")) * (100 - percent)))
    across = (a.join(b, close).select(F.greatest("a.set_no", "b.set_no").alias("src"), F.least("a.set_no", "b.set_no").alias("dst"))
              .distinct().join(to_ends, ["src", "dst"], "left_anti"))
    links = stored(links.unionByName(_links(across, full, percent)), "minhash/all-links")

    groups = component_links(spark, links).withColumnRenamed("id", "set_no")
    sets = sets.select("set_no", "digest", "owner").join(groups, "set_no", "left").withColumn("component", F.coalesce("component", "set_no"))
    least = sets.groupBy("component").agg(F.min("owner").alias("least"))
    named = stored(sets.join(least, "component").select("digest", "least"), "minhash/named")
    component = F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("least"))
    return (join_narrow(rows.select("doc_id", "n_shingles", "digest"), named, "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")))


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, and whether it stays."""
    return near_duplicate_groups(tables(spark, tables_dir, "documents"))
