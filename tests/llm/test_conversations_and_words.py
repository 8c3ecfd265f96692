"""Conversation repair, spelling variants and min-hash groups against brute force, on rows
made up for these tests."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
import re

import numpy as np
import pytest

from tidylake.llm import conversations, minhash, spelling
from tidylake.session import new_run_dir


def table(spark, rows, schema):
    path = new_run_dir(spark, "test-rows")
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------------ conversations

TURNS = "conv_id long, turn long, role string, text string, at long, codes string"  # the last two clash with names in use


def in_order(turns):
    turns = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in turns]
    return sorted(turns, key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))


def faults_of(turns):
    seen, found = set(), []
    for _, role, text in turns:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        found.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest_repair(turns, faults):
    """The least (cost, edits) with the repaired lines, by trying all edits in order of cost."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, at, last, lines = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return cost, edits, lines
        if (at, last) in done:
            continue
        done.add((at, last))
        due = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + 3, edits + "I", at, due[0], (*lines, f"{due}:")))
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, last, lines))
            if faults[at] in (None, "truncated"):
                more = cost + 3 * (faults[at] == "truncated")
                if role[:1] == due[0] or role[:1] == "s" and not last:
                    heapq.heappush(heap, (more, edits + "K", at + 1, role[0], (*lines, f"{role}:{text}")))
                heapq.heappush(heap, (more + 3, edits + "R", at + 1, due[0], (*lines, f"{due}:{text}")))


def repaired(turns):
    turns = in_order(turns)
    faults = faults_of(turns)
    numbers = {t for t, *_ in turns if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in itertools.pairwise(turns)]
    cost, edits, lines = cheapest_repair(turns, faults)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def some_turns(rnd, n):
    texts = ["Yes.", "No!", "Well", "Is it?", " ", "", None, "So be it. ", "Fine.\n"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    return [(rnd.choice([None, *range(2 * n)]), rnd.choice(roles), rnd.choice(texts)) for _ in range(n)]


@pytest.fixture(scope="module")
def talks():
    rnd = random.Random(7)
    return {i: some_turns(rnd, rnd.randint(1, 9)) for i in range(150)} | {200: some_turns(rnd, 400), 201: [], 202: [(1, "user", "Hi.")] * 40}


def test_repair_is_the_cheapest(spark, talks):
    rows = [(i, *t, 0, "mine") for i, turns in talks.items() for t in turns]
    ids = table(spark, [(i,) for i in talks], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in conversations.repair_report(table(spark, rows, TURNS), ids).collect()}
    assert got == {i: repaired(t) for i, t in talks.items()}


def test_stretches_are_repaired_apart(talks):
    for turns in talks.values():
        turns, codes = in_order(turns), ""
        for (_, role, _), fault in zip(turns, faults_of(turns)):
            initial = role[0] if role[0] in "sua" else "o"
            codes += "x" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
        parts = [codes[k:k + 3] for k in range(0, len(codes), 3)]
        states = conversations.crossings([[conversations._forward(p, s) for s in range(4)] for p in parts])
        edits = "".join(conversations.cheapest_edits(p, a, b) for p, a, b in zip(parts, states, states[1:]))
        assert edits + conversations._ENDINGS[states[-1]] == repaired(turns)[6]


def test_repaired_turns_follow_each_other(spark):
    rnd = random.Random(8)
    rows = [(i, *t, 0, "mine") for i in range(40) for t in some_turns(rnd, 6)]
    talks: dict[int, str] = {}
    for r in sorted(conversations.repaired_turns(table(spark, rows, TURNS)).collect(), key=lambda r: (r.conv_id, r.place)):
        talks[r.conv_id] = talks.get(r.conv_id, "") + (r.role or "")[:1]
    assert len(talks) == 40 and all(re.fullmatch("(s?(ua)+)?", t) for t in talks.values())


def test_no_turns(spark):
    empty = table(spark, [], TURNS)
    assert conversations.repaired_turns(empty).count() == 0
    assert conversations.repair_report(empty, empty).count() == 0


# ------------------------------------------------------------ spelling

def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    return sum(x != y for x, y in zip(a, b)) == 1 if len(a) == len(b) else len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants(spark):
    rnd = random.Random(9)
    words = {"kitchens": 2000, "kitchen": 150, "kittchen": 12, "kitten": 90, "citchen": 1, "aaaaaaa": 3, "aaaaaaaa": 30, "éçàüößñ": 40, "éçàüöñ": 4, "éçàüößn": 2}
    words |= {"".join(rnd.choices("ab", k=rnd.randint(3, 7))): rnd.randint(1, 300) for _ in range(60)} | {"z" * 5000: 2, "z" * 4999 + "y": 20}
    texts = [f"{w.upper() if w.isascii() and n % 2 else w}, " * n for w, n in words.items()]
    docs = table(spark, [(i, t, "mine", i) for i, t in enumerate([*texts, None, "", "1234567 --"])], "doc_id long, text string, word string, n long")
    known = {w: n for w, n in words.items() if len(w) >= 5 and n >= 2}
    near = {w: [v for v in known if one_apart(w, v)] for w in known}
    best = {w: min(vs, key=lambda v: (-known[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if known[v] >= 10 * known[w]}

    def root(word):
        return root(form[word]) if word in form else word

    got = {tuple(r) for r in spelling.spelling_variants(docs, least_letters=5).collect()}
    assert got == {(w, form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}
    assert root("kittchen") == "kitchens" and form["kittchen"] == "kitchen"
    assert spelling.spelling_variants(docs.where("doc_id < 0")).count() == 0


# ------------------------------------------------------------ near duplicates

def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def test_min_hash_groups(spark):
    rnd = random.Random(10)
    vocabulary = ["".join(rnd.choices("abcdéß", k=5)) for _ in range(500)]
    text = lambda n: rnd.choices(vocabulary, k=n)
    texts = [None, "", " \n", "one", "One", "one two", "ONE two", " ".join(text(60_000))]
    for size in (20, 60, 150, 400):
        base = text(size)
        texts += [" ".join(base)] * 3
        for _ in range(60):  # near copies, of which many differ too much
            copy = list(base)
            for at in rnd.sample(range(size), rnd.randint(0, size // 20 + 1)):
                copy[at] = rnd.choice(vocabulary)
            texts.append(" ".join(copy))
    passage = " ".join(text(30))
    texts += [f"{passage} {' '.join(text(rnd.randint(1, 8)))}" for _ in range(200)]
    rows = [(i, t, i, "mine") for i, t in enumerate(texts)]
    sets = [{tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if (w := words_of(t)) else set() for t in texts]
    group = list(range(len(texts)))

    def least(x):
        while group[x] != x:
            x = group[x]
        return x

    for a, b in itertools.combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((least(a), least(b)))
            group[high] = low
    docs = table(spark, rows, "doc_id long, text string, set_no long, digest string")
    got = {tuple(r) for r in minhash.near_duplicate_groups(docs).collect()}
    assert got == {(i, len(s), least(i), least(i) == i) for i, s in enumerate(sets)}
    assert minhash.near_duplicate_groups(docs.where("doc_id < 0")).count() == 0


def test_signatures_estimate_similarity():
    rnd = np.random.default_rng(11)
    errors = []
    for _ in range(60):
        pool = rnd.integers(0, 2**64, 130, dtype=np.uint64)
        a, b = minhash.signatures([np.sort(pool[:110]), np.sort(pool[20:])])
        errors.append((a == b).mean() - 90 / 130)
    assert abs(np.mean(errors)) < 0.02
    assert np.var(errors) < 0.8 * 90 / 130 * 40 / 130 / minhash.SLOTS  # less than independent hashes would give


def test_crowded_bands_left_out_at_first_lose_no_group(spark, monkeypatch):
    # Made up for the test: texts in three families, each with one word changed.
    texts = [" ".join(f"w{family}_{i if i != 7 * k else 'x'}" for i in range(100)) for family in range(3) for k in range(5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for spare, crowd in ((minhash.SPARE, minhash.CROWD), (minhash.BANDS, 0)):
        monkeypatch.setattr(minhash, "SPARE", spare)
        monkeypatch.setattr(minhash, "CROWD", crowd)
        got = {r.doc_id: r.component_id for r in minhash.near_duplicate_groups(docs).collect()}
        assert got == {i: i // 5 * 5 for i in range(15)}
