"""From raw documents to packed token sequences, in stages.

Each stage takes the documents that the stage before it kept and drops some: toxic
ones, exact duplicates, near duplicates and those that repeat benchmark items. The last
one packs the tokens of what remains into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidylake.llm import decontamination, exact_dedup, jaccard_join, packing, toxicity
from tidylake.llm.common import stored, tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a machine fitted to the labelled ones does not reject."""
    labels = tables(spark, sf_dir, "labels").where(~toxicity.held_out("doc_id"))
    return toxicity.drop_toxic(docs, toxicity.train(docs, labels))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with similar word shingles."""
    return jaccard_join.drop_similar(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return decontamination.drop_contaminated(docs, tables(spark, sf_dir, "benchmark"))


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens with their places in the packed sequences."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again."""
    docs = tables(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '-')}")
    return docs
