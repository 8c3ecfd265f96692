"""The whole corpus pipeline, on rows made up for these tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tidylake.session import new_run_dir

SCHEMAS = {"documents": "doc_id long, text string, lang string, source string, n_chars long",
           "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id string, text string"}


def tables(spark, **rows):
    folder = new_run_dir(spark, "test-corpus")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def packed(spark):
    rnd = random.Random(9)
    words = ["".join(rnd.choices("abcdefgh", k=6)) for _ in range(900)]
    text = lambda n: " ".join(rnd.choices(words, k=n))
    texts = {i: text(120) for i in range(200)}
    texts |= {i: f"{texts[i]} you stupid hateful idiot" for i in range(0, 60)}  # invented insults
    item = text(14)
    near = texts[100].split()
    near[60] = "changed"
    texts |= {200: texts[99].upper(), 201: " ".join(near), 202: f"{text(50)} {item} {text(50)}", 203: None, 204: ""}
    labels = [(i, 1, int(i < 60)) for i in range(200)]
    folder = tables(spark, documents=[(i, t, None, "s", None) for i, t in texts.items()], labels=labels, benchmark=[("q", item), (None, None)])
    return corpus_pipeline.run(spark, folder).collect()


def test_only_clean_and_different_documents_are_packed(packed):
    kept = {r.doc_id for r in packed}
    assert not kept & set(range(60)), "toxic"
    assert len(kept & {99, 200}) == 1 and len(kept & {100, 201}) == 1 and 202 not in kept
    assert len(kept & {203, 204}) == 1  # null and empty texts are equal
    assert set(range(60, 99)) | set(range(101, 200)) <= kept


def test_without_documents(spark):
    assert corpus_pipeline.run(spark, tables(spark)).count() == 0
