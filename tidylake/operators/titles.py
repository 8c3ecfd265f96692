"""Works whose titles are equal, or nearly equal, after normalisation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidylake.functions.text import normalized_title
from tidylake.llm.hashing import BASE, mix
from tidylake.llm.words import small_batches
from tidylake.session import workspace

#: Most bytes of titles that are sent to every task that compares pairs.
BROADCAST_BYTES = 16 << 20

_BITS = [f"bits_{i}" for i in range(4)]  # numbers of 64 bits


def title_duplicates(current: DataFrame) -> DataFrame:
    """Works sharing a normalized title with at least one other work id.

    The normalized titles are checkpointed once (the normalisation runs in
    Python, once per work); group sizes then come from an aggregate on the
    normalized title joined back, so a title shared by very many works is
    counted on the map side, not gathered into one task.
    """
    workspace(current.sparkSession)
    titled = (current.select("work_id", normalized_title("title").alias("normalized_title"))
              .where(F.col("normalized_title").isNotNull() & (F.col("normalized_title") != "")
                     & F.col("work_id").isNotNull())
              .select("normalized_title", "work_id").distinct()
              .checkpoint())
    sizes = (titled.groupBy("normalized_title")
             .agg(F.count(F.lit(1)).alias("group_size"))
             .where(F.col("group_size") >= 2))
    return titled.join(sizes, "normalized_title").select(
        "normalized_title", "work_id", "group_size")


def _gram_sets(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct character ``size``-grams of each text (the whole text if
    shorter), one text after the other, and how many each has."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = np.array([len(t) for t in texts])
    counts = np.maximum(lengths - size + 1, 1)
    owner = np.repeat(np.arange(len(texts)), counts)
    at = np.arange(len(owner)) + np.repeat(np.cumsum(lengths) - lengths - np.cumsum(counts) + counts, counts)
    grams = np.zeros(len(owner), np.uint64)
    for k in range(size):
        inside = k < lengths[owner]
        grams = mix(grams * np.uint64(BASE) + np.where(inside, codes[np.minimum(at + k, len(codes) - 1)] + np.uint64(1), np.uint64(0)))
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.bincount(owner[new], minlength=len(texts))


def _sketches(batches: Iterator, bands: int, rows: int, size: int) -> Iterator:
    """Each title's number of grams, its parity bits and a key for each band of its min-hashes."""
    import pyarrow as pa

    for batch in batches:
        if not batch.num_rows:
            continue
        grams, counts = _gram_sets(batch["t"].to_pylist(), size)
        starts = np.cumsum(counts) - counts
        owner = np.repeat(np.arange(len(counts)), counts)
        keys = np.tile(np.arange(bands, dtype=np.uint64), (len(counts), 1))
        for i in range(bands * rows):
            least = np.minimum.reduceat(mix(grams + np.uint64((i + 1) * BASE & 0xFFFFFFFFFFFFFFFF)), starts)
            keys[:, i // rows] = mix(keys[:, i // rows] * np.uint64(BASE) + least)
        width = 64 * len(_BITS)
        odd = np.bincount(owner * width + (grams % np.uint64(width)).astype(np.int64), minlength=len(counts) * width) & 1
        bits = np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(len(counts), len(_BITS))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1, dtype=np.int32) * bands), pa.array(keys.view(np.int64).reshape(-1)))
        yield pa.RecordBatch.from_arrays([batch["no"], pa.array(counts.astype(np.int32)), lists, *(pa.array(b) for b in bits.T)],
                                         ["no", "n", "keys", *_BITS])


def _sets(batches: Iterator, size: int) -> Iterator:
    """The sorted gram hashes of each title."""
    import pyarrow as pa

    for batch in batches:
        sets = [_gram_sets([t], size)[0].tobytes() for t in batch["t"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["no"], pa.array(sets, pa.binary())], ["no", "grams"])


def _similarities(batches: Iterator) -> Iterator:
    """The exact Jaccard similarity of each pair of sets."""
    import pyarrow as pa

    for batch in small_batches(batches):
        found = []
        for a, b in zip(batch["grams_a"], batch["grams_b"]):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            both = len(np.intersect1d(a, b, assume_unique=True))
            found.append(both / (len(a) + len(b) - both))
        yield pa.RecordBatch.from_arrays([batch["no_a"], batch["no_b"], pa.array(found, pa.float64())], ["no_a", "no_b", "similarity"])


def near_duplicate_titles(current: DataFrame, threshold: float = 0.8, bands: int = 20,
                          rows: int = 6, size: int = 3) -> DataFrame:
    """Pairs of different normalized titles whose character-trigram Jaccard
    similarity is at least ``threshold``.

    Works sharing an identical normalized title are collapsed first (those are
    exact duplicates, reported separately), so each title is compared once.
    Candidates come from min-hash banding (locality-sensitive hashing): two
    titles become a candidate when all ``rows`` min-hashes of one band agree,
    and every candidate is then checked exactly, so no returned pair is below
    the threshold. With 20 bands of 6, a pair at similarity 0.8 is missed with
    probability below 0.3%.

    Only numbers are shuffled to find candidates: a title's number, its band key, the
    size of its set and bits that are set where an odd number of its grams falls. Two
    sets differ in at least as many grams as bits, so most titles that share a band but
    are not similar are left out where they meet, before anything is written for them.

    Each output row names the two titles, the smallest work id and the number of
    works for each, and the similarity.
    """
    workspace(current.sparkSession)
    titled = (current.select("work_id", normalized_title("title").alias("t"))
              .where(F.col("t").isNotNull() & (F.col("t") != "") & F.col("work_id").isNotNull()))
    per_title = (titled.groupBy("t").agg(F.min("work_id").alias("work_id"), F.count(F.lit(1)).alias("works"))
                 .withColumn("no", F.monotonically_increasing_id()).checkpoint())
    schema = ", ".join(["no long, n int, keys array<long>", *(f"{c} long" for c in _BITS)])
    keyed = (per_title.select("no", "t").mapInArrow(lambda b: _sketches(b, bands, rows, size), schema)
             .select("no", "n", *_BITS, F.explode("keys").alias("key")))
    a, b = keyed.alias("a"), keyed.alias("b")
    apart = sum((F.bit_count(F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}"))) for c in _BITS), F.lit(0))
    close = ((F.least("a.n", "b.n") >= F.greatest("a.n", "b.n") * threshold)
             & (apart * (1 + threshold) <= (F.col("a.n") + F.col("b.n")) * (1 - threshold) + 1e-6))
    cand = (a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.no") < F.col("b.no")) & close)
            .select(F.col("a.no").alias("no_a"), F.col("b.no").alias("no_b")).distinct().checkpoint())

    # Few titles may have very many partners: then the titles go to the pairs.
    ends = cand.select(F.col("no_a").alias("no")).unionByName(cand.select(F.col("no_b").alias("no"))).distinct()
    named = per_title.join(ends, "no", "left_semi").checkpoint()
    small = (named.agg(F.sum(F.octet_length("t"))).first()[0] or 0) <= BROADCAST_BYTES
    sets = named.select("no", "t").mapInArrow(lambda b: _sets(b, size), "no long, grams binary")

    def of_pair(pairs: DataFrame, titles: DataFrame) -> DataFrame:
        for x in "ab":
            side = titles.select(*[F.col(c).alias(f"{c}_{x}") for c in titles.columns])
            pairs = pairs.join(F.broadcast(side) if small else side, f"no_{x}")
        return pairs

    scored = of_pair(cand, sets).mapInArrow(_similarities, "no_a long, no_b long, similarity double")
    found = of_pair(scored.where(F.col("similarity") >= threshold), named.select("no", F.struct("t", "work_id", "works").alias("title")))
    a, b = F.least("title_a", "title_b"), F.greatest("title_a", "title_b")
    return found.select(a["work_id"].alias("work_a"), b["work_id"].alias("work_b"), a["t"].alias("title_a"), b["t"].alias("title_b"),
                        a["works"].alias("works_a"), b["works"].alias("works_b"), "similarity")
