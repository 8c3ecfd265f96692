"""Toxicity scores from a factorization machine over hashed terms.

Terms are words and their beginnings (stems of inflected and compound words). The
terms whose presence says most about the label are kept; the machine learns a weight
for each and a vector for each, whose products weigh pairs of terms: a word that is
harmless alone may be an insult beside another.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidylake.llm.common import join_narrow, stored
from tidylake.llm.words import normal, small_batches, utf8

#: Most labelled documents that the machine is fitted on, chosen by a hash of their id.
SAMPLE_DOCS = 20_000
TERMS, FACTORS = 512, 4
REJECT = 0.7  # from this score on a document counts as toxic

_STEMS = range(4, 11)  # bytes of a stem
_REMEMBERED_WORDS = 300_000


def terms(word: bytes) -> set[int]:
    """Hashes of a word and its stems."""
    return {crc32(word[:n]) for n in _STEMS if n < len(word)} | {crc32(word + b" ")}


class TermIds(dict):
    """The chosen terms of each word, found when first asked for."""

    def __init__(self, chosen: dict[int, int] | None):
        super().__init__()
        self.chosen = chosen

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        found = terms(word)
        ids = tuple(found) if self.chosen is None else tuple(self.chosen[t] for t in self.chosen.keys() & found)
        if len(self) >= _REMEMBERED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def of(self, text: bytes | None) -> set[int]:
        return set().union(*map(self.__getitem__, set(normal(text).split())))


@dataclass
class FactorizationMachine:
    chosen: dict[int, int]
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, ids: set[int]) -> float:
        """The probability of the label for a document with these terms."""
        at = np.fromiter(ids, dtype=np.int64, count=len(ids))
        v = self.factors[at]
        z = self.bias + self.weights[at].sum() + 0.5 * ((v.sum(axis=0) ** 2).sum() - (v ** 2).sum())
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def fit_machine(x: np.ndarray, y: np.ndarray, factors: int = FACTORS, steps: int = 600, rate: float = 0.02,
                decay: float = 1e-4, seed: int = 7) -> tuple[float, np.ndarray, np.ndarray]:
    """Bias, weights and factors that fit labels ``y`` to rows of term presence ``x``, by
    Adam on the logistic loss in batches."""
    rng = np.random.default_rng(seed)
    rate_of_ones = min(max(float(y.mean()) if len(y) else 0.0, 1e-3), 1 - 1e-3)
    params = [np.array([np.log(rate_of_ones / (1 - rate_of_ones))]), np.zeros(x.shape[1]), rng.normal(0, 0.01, (x.shape[1], factors))]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1 if len(y) else 1):
        rows = rng.integers(0, len(y), 1024)
        xb, (b, w, v) = x[rows].astype(np.float64), params
        sums = xb @ v
        z = b + xb @ w + 0.5 * ((sums ** 2).sum(axis=1) - xb @ (v ** 2).sum(axis=1))
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y[rows]) / len(rows)
        gradients = [np.array([error.sum()]), xb.T @ error + decay * w, xb.T @ (error[:, None] * sums) - v * (xb.T @ error)[:, None] + decay * v]
        for p, g, m, s in zip(params, gradients, first, second):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return float(params[0][0]), params[1], params[2]


def _counts(batches: Iterator) -> Iterator:
    import pyarrow as pa

    words = TermIds(None)
    for batch in small_batches(batches, 200):
        for label in (0, 1):
            found = [np.fromiter(words.of(t), dtype=np.int64) for t, y in zip(utf8(batch["text"]), batch["label"].to_pylist()) if y == label]
            if found:
                term, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(n if label else 0 * n), pa.array(n)], ["term", "ones", "n"])


def _present(batches: Iterator, chosen: dict[int, int]) -> Iterator:
    import pyarrow as pa

    words = TermIds(chosen)
    for batch in small_batches(batches):
        yield pa.RecordBatch.from_arrays([pa.array([sorted(words.of(t)) for t in utf8(batch["text"])], pa.list_(pa.int32())), batch["label"]], ["ids", "label"])


def _information(ones: int, n: int, all_ones: int, all_n: int) -> float:
    """How much a term's presence says about the label: the log-likelihood ratio."""
    cells = ((ones, n * all_ones), (n - ones, n * (all_n - all_ones)), (all_ones - ones, (all_n - n) * all_ones), (all_n - n - all_ones + ones, (all_n - n) * (all_n - all_ones)))
    return 2 * sum(seen * np.log(seen * all_n / due) for seen, due in cells if seen > 0)


def train(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> FactorizationMachine:
    """Fit the machine to labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``; rows
    without an id or a label are not learnt from. At most ``sample_docs`` labels are
    used. Without labels every score is low.
    """
    sample = stored(labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("label"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_docs), "toxicity/labels")
    texts = stored(join_narrow(docs.select("doc_id", "text"), sample, "doc_id", "inner").select("text", "label"), "toxicity/sample")
    total = texts.agg(F.coalesce(F.sum("label"), F.lit(0)).alias("ones"), F.count(F.lit(1)).alias("n")).first()
    counted = (texts.mapInArrow(_counts, "term long, ones long, n long").groupBy("term").agg(F.sum("ones").alias("ones"), F.sum("n").alias("n"))
               .where("n >= 4").withColumn("lift", F.abs(F.col("ones") - F.col("n") * (total.ones / max(1, total.n))) / F.sqrt("n"))
               .orderBy(F.desc("lift"), "term").limit(8 * TERMS).collect())
    best = sorted(counted, key=lambda r: (-_information(r.ones, r.n, total.ones, total.n), r.term))[:TERMS]
    chosen = {r.term: i for i, r in enumerate(best) if _information(r.ones, r.n, total.ones, total.n) > 12}
    rows = texts.mapInArrow(lambda b: _present(b, chosen), "ids array<int>, label int").toPandas()
    x = np.zeros((len(rows), max(1, len(chosen))), dtype=np.uint8)
    for i, ids in enumerate(rows["ids"]):
        x[i, np.asarray(ids, dtype=np.int64)] = 1
    return FactorizationMachine(chosen, *fit_machine(x, rows["label"].to_numpy(dtype=np.float64)))


def _scores(batches: Iterator, model) -> Iterator:
    import pyarrow as pa

    machine = model.value
    words = TermIds(machine.chosen)
    for batch in small_batches(batches):
        scores = pa.array([machine.score(words.of(t)) for t in utf8(batch["text"])], pa.float64())
        yield pa.RecordBatch.from_arrays([*(c for c, n in zip(batch.columns, batch.schema.names) if n != "text"), scores],
                                         [*(n for n in batch.schema.names if n != "text"), "score"])


def score_documents(docs: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of each document's whole text. Null and empty
    texts have the score of a text without known terms. Other columns are ignored."""
    model = docs.sparkSession.sparkContext.broadcast(machine)
    return docs.select("doc_id", "text").mapInArrow(lambda b: _scores(b, model), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def held_out(doc_id: str) -> Column:
    """Whether a document is kept for testing: a third of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def drop_toxic(docs: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """The documents that score below the limit, with all their columns."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    text_at = [c.lower() for c in docs.columns].index("text")
    model = docs.sparkSession.sparkContext.broadcast(machine)

    def keep(batches: Iterator) -> Iterator:
        import pyarrow as pa

        words = TermIds(model.value.chosen)
        for batch in small_batches(batches):
            yield batch.filter(pa.array([model.value.score(words.of(t)) < REJECT for t in utf8(batch.column(text_at))], pa.bool_()))

    return docs.toDF(*names).mapInArrow(keep, docs.toDF(*names).schema).toDF(*docs.columns)


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The score of each document by a machine that has not seen the held-out third."""
    folder = tables_dir.rstrip("/")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    machine = train(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out("doc_id")))
    return score_documents(docs, machine).select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= REJECT).cast("int").alias("predicted"))
