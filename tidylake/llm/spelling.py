"""Groups spelling variants of words: for each rare word the frequent one that it is a
slip of, with one letter too many, too few or wrong.

Words are held in two tries, one read forwards and one backwards. A node is numbered by a
hash of its path, so that all tasks number alike. Cutting a word in two gives a pair of
nodes, for the letters before and after the cut; so does leaving out one letter. Two
words are near exactly if they meet in such a pair: both without a letter (one letter
replaced), or one of them without a letter and the other cut (one letter more). All words
of a pair are near each other and differ in that one letter, so there are never more of
them than letters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidylake.llm.common import stored
from tidylake.llm.hashing import BASE, mix
from tidylake.llm.words import small_batches, utf8

LEAST_LETTERS = 7
LEAST_COUNT = 2
RATIO = 10  # how many times more frequent a word must be than its slips

_WORD = re.compile("[a-zÀ-ÿ]+")
_HELD = 200_000  # different words that a task counts before it hands them on
_LETTERS = 1 << 18  # letters whose nodes are numbered at once
_CUT, _LEFT_OUT, _REPEATED = 0, 1, 2


def _counted(batches: Iterator, least_letters: int) -> Iterator:
    import pyarrow as pa

    def table():
        out = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
        counts.clear()
        return out

    counts: Counter = Counter()
    for batch in small_batches(batches):
        for text in utf8(batch["text"]):
            words = _WORD.findall((text or b"").lower().decode("utf-8", "replace"))
            counts.update(w for w in words if len(w) >= least_letters)
            if len(counts) >= _HELD:
                yield table()
    yield table()


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``word`` and ``n``, how often it occurs in ``text``: unbroken runs of A-Z, a-z and
    U+00C0 to U+00FF with at least ``least_letters`` letters, A-Z in lower case. Null has none."""
    return (docs.select("text").mapInArrow(lambda b: _counted(b, least_letters), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def trie_nodes(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For words of one length, given as rows of code points: the numbers of the nodes of
    their first 0, 1, ... letters, and of their letters from 0, 1, ... on."""
    def paths(rows):
        nodes = np.ones((rows.shape[0], rows.shape[1] + 1), np.uint64)
        for i in range(rows.shape[1]):
            nodes[:, i + 1] = mix(nodes[:, i] * np.uint64(BASE) + rows[:, i])
        return nodes

    return paths(letters), paths(letters[:, ::-1])[:, ::-1]


def _node_pairs(batches: Iterator) -> Iterator:
    import pyarrow as pa

    for batch in small_batches(batches, 20_000):
        ids = batch["word_id"].to_numpy()
        words = batch["word"].to_pylist()
        lengths = np.array([len(w) for w in words], np.int64)
        for length in np.unique(lengths).tolist():
            own = np.flatnonzero(lengths == length)
            step = max(1, _LETTERS // length)
            for at in range(0, len(own), step):
                some = own[at:at + step]
                letters = np.frombuffer("".join(words[i] for i in some).encode("utf-32-le"), "<u4").reshape(len(some), length).astype(np.uint64)
                ahead, behind = trie_nodes(letters)
                repeated = np.zeros(letters.shape, bool)
                repeated[:, 1:] = letters[:, 1:] == letters[:, :-1]
                head = np.concatenate((ahead, ahead[:, :-1]), axis=1)
                tail = np.concatenate((behind, behind[:, 1:]), axis=1)
                kind = np.concatenate((np.full(ahead.shape, _CUT), np.where(repeated, _REPEATED, _LEFT_OUT)), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(head.reshape(-1).view(np.int64)), pa.array(np.ascontiguousarray(tail).reshape(-1).view(np.int64)),
                     pa.array(np.repeat(ids[some], head.shape[1])), pa.array(kind.reshape(-1).astype(np.int8))],
                    ["prefix_node", "suffix_node", "word_id", "kind"])


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of the ids of words that differ by one letter, each once.

    ``words`` has ``word_id`` and ``word``, both unique."""
    pairs = words.select("word_id", "word").mapInArrow(_node_pairs, "prefix_node long, suffix_node long, word_id long, kind byte")
    met = (pairs.groupBy("prefix_node", "suffix_node").agg(F.collect_list(F.struct("word_id", "kind")).alias("met"))
           .where(F.size("met") > 1).select("met", F.explode("met").alias("x")).select("x", F.explode("met").alias("y"))
           .where("x.word_id < y.word_id"))
    # Of a run of equal letters only the first is left out against a cut word: each would give the same.
    met = met.where("x.kind * y.kind > 0 or x.kind + y.kind = 1").select(F.col("x.word_id").alias("a"), F.col("y.word_id").alias("b"))
    left, right = (words.select(F.col("word_id").alias(c), F.col("word").alias(f"{c}_word")) for c in "ab")
    return met.join(left, "a").join(right, "b").where(F.levenshtein("a_word", "b_word", 1) == 1).select("a", "b")


def _roots(links: DataFrame) -> DataFrame:
    """``word`` and the last word (``root``) that its links lead to. Every round doubles the
    steps taken, and each step multiplies the count, so there are few."""
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = stored(links.select("word", "root").join(ahead, "root", "left")
                       .select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling/roots")
        if links.where("moved").isEmpty():
            return links.drop("moved")


def spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, ratio: int = RATIO) -> DataFrame:
    """The words of ``text`` with their standard spellings.

    One row for each word of at least ``least_letters`` letters and ``least_count``
    occurrences: ``word``; ``form``, the most frequent word near it (of equally frequent
    ones the first in code-point order) if that is at least ``ratio`` times as frequent,
    else null; ``root``, where following forms ends; ``n`` occurrences; ``n_near`` near
    words; ``form_n``. Repeated rows count each time, other columns are ignored, and no
    documents give no words.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, else forms could lead in a circle")
    counted = word_counts(docs, least_letters).where(F.col("n") >= least_count)
    words = stored(counted.withColumn("word_id", F.monotonically_increasing_id()), "spelling/words")
    pairs = stored(near_words(words), "spelling/near")
    both = pairs.select(F.col("a").alias("word_id"), F.col("b").alias("near_id")).unionByName(
        pairs.select(F.col("b").alias("word_id"), F.col("a").alias("near_id")))
    other = words.select(F.col("word_id").alias("near_id"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = both.join(other, "near_id").groupBy("word_id").agg(
        F.count(F.lit(1)).alias("n_near"), F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near")).alias("best"))
    enough = F.col("best.near_n") >= ratio * F.col("n")
    formed = stored(words.join(best, "word_id", "left").select(
        "word", F.when(enough, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, F.col("best.near_n")).alias("form_n")), "spelling/forms")
    roots = _roots(formed.where("form is not null").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
