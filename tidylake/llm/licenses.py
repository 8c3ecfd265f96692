"""License notices in documents, by an exact set-similarity join with templates.

Tokens are ordered by how many documents hold them. A text can contain enough of a
template only if it holds one of the template's rarest tokens (prefix filter), has
enough known tokens (length filter) and enough of them from that token on
(positional filter). In texts that pass, the template is compared with all windows of
consecutive words that are about as long as itself, across line breaks, since notices
are often wrapped. License names are templates that must stand in the text word for word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidylake.llm.words import normal, small_batches, spaced, utf8

#: License names and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Labels and the notices that license texts ask authors to use, or common short forms.
TEMPLATES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    ("gpl-notice", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("mit-notice", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mit-release", "Released under the MIT License"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]

#: Hundredths of a template's distinct tokens that a window must hold.
CONTAINMENT = 90
#: Words of a window, in hundredths of the template's: room for words put in between, or comment marks at line starts.
WINDOW = 125


def _tokens(text: str) -> frozenset[bytes]:
    return frozenset(normal(text.encode()).split())


def _count(batches: Iterator, known: frozenset[bytes]) -> Iterator:
    import pyarrow as pa

    counts: dict[bytes, int] = defaultdict(int)
    for batch in small_batches(batches):
        for text in utf8(batch["text"]):
            for token in known.intersection(normal(text).split()):
                counts[token] += 1
    yield pa.RecordBatch.from_pydict({"token": [t.decode() for t in counts], "n": pa.array(counts.values(), pa.int64())})


def token_order(docs: DataFrame, known: frozenset[bytes]) -> dict[bytes, int]:
    """Ranks of the templates' tokens, the one in the fewest documents first."""
    counted = docs.select("text").mapInArrow(lambda b: _count(b, known), "token string, n long")
    n = {r.token.encode(): r.n for r in counted.groupBy("token").agg(F.sum("n").alias("n")).collect()}
    return {t: i for i, t in enumerate(sorted(known, key=lambda t: (n.get(t, 0), t)))}


def most_together(words: list[bytes], template: frozenset[bytes], window: int) -> int:
    """The most distinct tokens of a template that ``window`` consecutive words hold."""
    places = [i for i, word in enumerate(words) if word in template]
    held: dict[bytes, int] = defaultdict(int)
    first = distinct = most = 0
    for i in places:
        distinct += not held[words[i]]
        held[words[i]] += 1
        while places[first] <= i - window:
            held[words[places[first]]] -= 1
            distinct -= not held[words[places[first]]]
            first += 1
        most = max(most, distinct)
    return most


class TemplateIndex:
    """Templates by the tokens of their prefixes."""

    def __init__(self, templates: list[tuple[str, str]], order: dict[bytes, int], percent: int):
        self.order, self.by_token = order, defaultdict(list)
        for label, text in templates:
            tokens = sorted(_tokens(text), key=order.__getitem__)
            least = -(-percent * len(tokens) // 100)
            window = -(-WINDOW * len(normal(text.encode()).split()) // 100)
            for token in tokens[:len(tokens) - least + 1]:
                self.by_token[token].append((label, frozenset(tokens), least, window))
        self.prefixes = frozenset(self.by_token)

    def matches(self, words: list[bytes], distinct: frozenset[bytes]) -> Iterator[tuple[str, float]]:
        """Labels of the templates that a text contains, and how much of each."""
        if self.prefixes.isdisjoint(distinct):
            return
        tokens, compared = sorted(self.order.keys() & distinct, key=self.order.__getitem__), set()
        for at, token in enumerate(tokens):
            for label, template, least, window in self.by_token.get(token, ()):
                if (label, template) not in compared and len(tokens) - at >= least and len(template & distinct) >= least:
                    compared.add((label, template))
                    if (both := most_together(words, template, window)) >= least:
                        yield label, both / len(template)


def _places(line: bytes, phrase: bytes) -> Iterator[int]:
    before = word = 0
    at = line.find(phrase)
    while at >= 0:
        word += line.count(b" ", before, at)
        yield word
        before, at = at, line.find(phrase, at + 1)


def _scan(batches: Iterator, order: dict[bytes, int], phrases: dict[str, str], templates: list, percent: int) -> Iterator:
    import pyarrow as pa

    index = TemplateIndex(templates, order, percent)
    # A phrase must be there in full, so its prefix is its rarest word.
    names = [(min(_tokens(p), key=order.__getitem__), spaced(normal(p.encode()).split()), label) for p, label in phrases.items()]
    for batch in small_batches(batches):
        out = defaultdict(list)
        for text in utf8(batch["text"]):
            words = normal(text).split()
            distinct, line = frozenset(words), None
            places, base, found = [], set(), {}
            for rarest, phrase, label in names:
                if rarest in distinct:
                    line = line or spaced(words)
                    if here := list(_places(line, phrase)):
                        places += here
                        base.add(label)
            for label, share in index.matches(words, distinct):
                found[label] = max(share, found.get(label, 0))
            row = {"n_words": len(words), "n_base": len(places), "first_word": min(places, default=None), "last_word": max(places, default=None),
                   "base_labels": sorted(base), "labels": sorted(base | found.keys()), "score": 1.0 if base else max(found.values(), default=0.0)}
            for name, value in row.items():
                out[name].append(value)
        types = dict.fromkeys(("n_words", "n_base", "first_word", "last_word"), pa.int64()) | dict.fromkeys(("base_labels", "labels"), pa.list_(pa.string())) | {"score": pa.float64()}
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(out[n], t) for n, t in types.items())], ["doc_id", *types])


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES,
                  percent: int = CONTAINMENT) -> DataFrame:
    """License names and notices in each document.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places where a name stands),
    ``first_word`` and ``last_word`` (the first and the last of them, words from 0),
    ``base_labels``, ``labels`` (with those of notices) and ``score`` (the largest
    share of a template that stands together). Null and empty texts have no words, no
    labels and score 0. Rows that repeat are reported each. Other columns are ignored.
    """
    known = frozenset().union(*(_tokens(t) for t in [*phrases, *(t for _, t in templates)]))
    order = token_order(docs, known)
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_base long, first_word long, last_word long, "
              "base_labels array<string>, labels array<string>, score double")
    return docs.select("doc_id", "text").mapInArrow(lambda b: _scan(b, order, phrases, templates, percent), schema)


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of each document, comma-joined."""
    found = find_licenses(spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})
