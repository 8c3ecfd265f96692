"""Document operators against brute force, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidylake.llm import decontamination, exact_dedup, jaccard_join, licenses, packing, suffix_dedup, token_records, tokens
from tidylake.session import new_run_dir

SCHEMA = "doc_id long, text string, file string, key long"  # the last two clash with names that operators use
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(5)
    words = ["".join(rnd.choices("abcdeéß", k=rnd.randint(1, 7))) for _ in range(400)]
    text = lambda n: " ".join(rnd.choices(words, k=n))
    base, passage = text(300), text(60)
    near = base.split()
    near[150] = "changed"
    texts = [None, "", " \n ", "one", "One", "one two three", base, base, base.upper(), " ".join(near), passage + "\n" + text(80), text(90) + passage,
             "x" * 700, "ab " * 300, text(5000), "Released under the MIT License. CC BY CC BY", *(text(rnd.randint(1, 120)) for _ in range(20))]
    return [(i, t, "mine", i) for i, t in enumerate(texts)] + [(6, base, "mine", 1), (None, "without an id", "mine", 2)]


def table(spark, rows):
    path = new_run_dir(spark, "test-documents")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def docs(spark, rows):
    return table(spark, rows)


@pytest.fixture(scope="module")
def nothing(spark):
    return table(spark, [])


@pytest.mark.parametrize("digest", [exact_dedup.sha256_hex, lambda t: F.substring(exact_dedup.sha256_hex(t), 1, 1)], ids=["sha256", "colliding"])
def test_exact_duplicates(docs, rows, digest):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[lower(text)].append(doc_id)
    want = Counter((i, max(g, key=lambda x: -1 if x is None else x), len(g)) for g in groups.values() for i in g)
    found = exact_dedup.find_duplicates(docs, digest).collect()
    assert Counter((r.doc_id, r.keeper.doc_id, r.copies) for r in found) == want
    assert sum(r.kept for r in found) == len(groups)


def test_exact_duplicates_state_is_kept_between_calls(spark, docs):
    run = new_run_dir(spark, "test-state")
    arrivals = docs.select("doc_id", F.lit("f").alias("file"), F.col("doc_id").alias("row"), F.sha2("text", 256).alias("digest")).where("text is not null")
    arrivals.where("doc_id < 7").write.parquet(f"{run}/in")
    first = exact_dedup.update_state(spark, f"{run}/in", f"{run}/state").count()
    arrivals.where("doc_id >= 7").write.mode("append").parquet(f"{run}/in")
    state = exact_dedup.update_state(spark, f"{run}/in", f"{run}/state")
    assert first < state.count() == arrivals.where("doc_id is not null").select("digest").distinct().count()
    assert state.agg(F.sum("copies")).first()[0] == arrivals.where("doc_id is not null").count()


def test_removed_repeats(docs, rows):
    size, seen = suffix_dedup.LENGTH, Counter()
    texts = [(i, (t or "").encode()) for i, t, *_ in rows]
    for _, t in texts:
        seen.update(t[a:a + size] for a in range(len(t) - size + 1))
    want = Counter()
    for i, t in texts:
        gone = np.zeros(len(t), bool)
        for a in range(len(t) - size + 1):
            if seen[t[a:a + size]] > 1:
                gone[a:a + size] = True
        want[i, len(t), bytes(np.frombuffer(t, np.uint8)[~gone])] += 1
    assert Counter((r.doc_id, r.n_bytes, bytes(r.kept)) for r in suffix_dedup.remove_repeats(docs).collect()) == want


def test_similar_groups(docs, rows):
    sets = defaultdict(list)
    for i, t, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(t))
        sets[i].append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    ids = sorted(i for i in sets if i is not None)
    component = {i: i for i in ids} | {None: None}
    for a in ids:
        for b in ids:
            if a < b and any(x & y and 100 * len(x & y) >= 80 * len(x | y) for x in sets[a] for y in sets[b]):
                low, high = sorted((component[a], component[b]))
                component |= {i: low for i in ids if component[i] == high}
    want = Counter((i, len(s), component[i]) for i, each in sets.items() for s in each)
    assert Counter(map(tuple, jaccard_join.similar_groups(docs).collect())) == want


def test_short_texts_are_not_joined_on_a_passage_that_all_share(spark):
    own = lambda i, n: " ".join(f"w{i}x{k}" for k in range(n))
    shared = own("all", 16)
    docs = table(spark, [(i, f"{own(i, 9)} {shared} {own(-i, 9)}", None, i) for i in range(1, 300)])
    assert jaccard_join.rare_keys(docs).isEmpty()


def test_long_words_with_equal_polynomial_hashes_differ():
    signs = np.array([i.bit_count() & 1 for i in range(4096)], dtype=np.uint8)
    a, b = (bytes(97 + (signs ^ flip)) for flip in (0, 1))
    one, other = jaccard_join.shingle_sets([a, b])
    assert one != other


@pytest.mark.parametrize("size", [5, 12, 39, 41, 60, 150, 900])
def test_similar_sets_share_more_keys_than_may_be_left_out(size):
    rng = np.random.default_rng(size)
    for _ in range(40):
        a = np.unique(rng.integers(0, 2 ** 63, size, dtype=np.uint64) * np.uint64(2))
        both = rng.choice(a, size - rng.integers(0, size // 5 + 1), replace=False)
        more = int(len(both) / 0.8) - size
        b = np.unique(np.concatenate((both, rng.integers(0, 2 ** 63, rng.integers(0, more + 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1))))
        of_a, of_b = ({g: (k, spare) for k, g, spare in jaccard_join.part_keys(s)} for s in (a, b))
        assert any(len(np.intersect1d(of_a[g][0], of_b[g][0])) > max(of_a[g][1], of_b[g][1]) for g in of_a.keys() & of_b.keys())


@pytest.mark.parametrize("percent", [50, 75])
def test_less_similar_sets_share_keys_too(percent):
    rng = np.random.default_rng(percent)
    for size in [4, 6, 8, 20, 38, 60, 90, 300] * 10:
        a = np.unique(rng.integers(0, 2 ** 63, size * 100 // percent, dtype=np.uint64))
        b = rng.choice(a, size, replace=False)
        b.sort()
        if 100 * len(b) >= percent * len(a):
            of_a, of_b = ({g: (k, spare) for k, g, spare in jaccard_join.part_keys(s, percent)} for s in (a, b))
            assert any(len(np.intersect1d(of_a[g][0], of_b[g][0])) > max(of_a[g][1], of_b[g][1]) for g in of_a.keys() & of_b.keys())


@pytest.mark.parametrize("item_words", [10 ** 6, 12], ids=["one scan", "several scans, also for one item"])
def test_benchmark_passages(spark, docs, rows, item_words):
    items = [(1, rows[10][1][:200]), (2, "one two"), (3, None), (None, "without an id"), (1, rows[10][1][:200])]
    windows = defaultdict(set)
    for i, t in items:
        w = WORD.findall(lower(t))
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k:k + 10])] |= {str(i)} - {"None"}
    found = decontamination.find_passages(docs, spark.createDataFrame(items, "item_id long, text string"), item_words=item_words)
    want = Counter()
    for i, t, *_ in rows:
        w, hit, ids = WORD.findall(lower(t)), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    ids |= windows[tuple(w[k:k + n])]
        want[i, len(w), len(hit), tuple(sorted(ids))] += 1
    got = found.select("doc_id", "text", "passages", decontamination.hit_words("passages").alias("n")).collect()
    assert Counter((r.doc_id, r.passages.n_words, r.n, tuple(r.passages["items"])) for r in got) == want
    for r in got:  # the spans hold the hit words of the original text
        assert sum(len(WORD.findall(lower(r.text[s.start:s.end]))) for s in r.passages.spans) == r.n


def test_more_benchmark_words_than_letters_of_one_plane():
    words = [b"w%d" % i for i in range(70_000)]
    letters, windows = decontamination.item_windows([(1, words)])
    assert len(set(letters.values())) == 70_000 and len(windows) == 69_991
    assert "".join(letters[w] for w in words[-10:]) in windows and not any(0xD800 <= ord(c) < 0xE000 for c in letters.values())


def test_license_names_and_notices(docs):
    found = {r.doc_id: r for r in licenses.find_licenses(docs).collect()}
    r = found[15]
    assert (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels, r.score) == (3, 3, 7, ["cc-by", "mit"], ["cc-by", "mit", "mit-release"], 1.0)
    assert (found[0].n_words, found[0].n_base, found[0].first_word, found[0].labels, found[0].score) == (0, 0, None, [], 0.0)


def test_notices_are_found_across_lines_but_not_scattered(spark):
    wrapped = [(i, "# " + notice.replace(" ", "\n# ", 9).replace("\n# ", " ", 8)) for i, (_, notice) in enumerate(licenses.TEMPLATES)]
    scattered = [(100 + i, " filler ".join(f"{w} and some words" for w in notice.split())) for i, (_, notice) in enumerate(licenses.TEMPLATES)]
    found = {r.doc_id: r.labels for r in licenses.find_licenses(spark.createDataFrame(wrapped + scattered, "doc_id long, text string")).collect()}
    for i, (label, _) in enumerate(licenses.TEMPLATES):
        assert label in found[i] and label not in found[100 + i]


def token_ids(text, end):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokens.default_tokenizer()).encode(text or "", add_special_tokens=False).ids + [end]


def test_remembered_words_encode_like_whole_texts():
    encode = tokens.encoder(tokens.default_tokenizer())
    for text in ("It's  Á test, İstanbul ΑΣ ß!!\n\tdon't 12,5% <|endoftext|>x", "É é ª Ǆ naïve... (a)b c.d.", "  x\x1cy"):
        assert np.frombuffer(encode(text), "<u4").tolist() + [7] == token_ids(text, 7)


def test_packed_pieces(docs, rows):
    pieces = packing.pack(docs, window=64).collect()
    held = defaultdict(list)
    for p in pieces:
        held[p.sequence_id].append((p.offset, p.length))
    for parts in held.values():
        parts.sort()
        assert [a for a, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1]] and sum(n for _, n in parts) <= 64
    got, want = Counter(), Counter()
    for p in pieces:
        got.update((p.doc_id, p.start + k, t) for k, t in enumerate(np.frombuffer(p.ids, "<u4").tolist()))
    for i, t, *_ in rows:
        want.update((i, k, x) for k, x in enumerate(token_ids(t, 1)))
    assert got == want


def test_sequences_are_padded_except_at_a_power_of_two(spark, docs):
    for r in packing.sequences(packing.pack(docs, window=64), window=64).collect():
        assert len(r.ids) // 4 == (r.n_tokens if r.n_tokens & (r.n_tokens - 1) == 0 else 64)


def test_token_files_round_trip(spark, docs, rows):
    files = token_records.write_records(docs, new_run_dir(spark, "test-records"))
    start, want = 0, []
    for i, t, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = token_ids(t, 2)
        want.append((i, start, ids))
        start += len(ids)
    got = [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_records.read_records(files).collect()]
    assert sorted(got, key=lambda r: r[1]) == want
    path = max(files.collect(), key=lambda f: f.records).path
    plain, shuffled = ([p for part in token_records.read_file(path, seed) for p in part] for seed in (None, 3))
    assert sorted(plain) == sorted(shuffled)


def test_empty_tables(spark, nothing):
    items = spark.createDataFrame([], "item_id long, text string")
    for found in (exact_dedup.find_duplicates(nothing), suffix_dedup.remove_repeats(nothing), jaccard_join.similar_groups(nothing),
                  decontamination.find_passages(nothing, items), licenses.find_licenses(nothing), packing.pack(nothing),
                  token_records.read_records(token_records.write_records(nothing, new_run_dir(spark, "test-records")))):
        assert found.count() == 0


def test_names_of_own_columns_stay(spark, rows):
    path = new_run_dir(spark, "test-documents")
    spark.createDataFrame([(i, t, "mine", "mine", "mine") for i, t, *_ in rows], "doc_id long, text string, _file string, _Row string, passages string").write.parquet(path)
    named, items = spark.read.parquet(path), spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    for kept in (exact_dedup.drop_duplicates(named), decontamination.drop_contaminated(named, items)):
        assert kept.columns == named.columns and set(kept.select("_file", "_Row", "passages").distinct().collect()) == {("mine",) * 3}


def test_places_of_license_names():
    line = b" the mit license " + b"cc by cc by " * 3
    assert list(licenses._places(line, b" cc by ")) == [3, 5, 7, 9, 11, 13]


def test_filters_keep_all_columns(spark, docs):
    items = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    for kept in (exact_dedup.drop_duplicates(docs), jaccard_join.drop_similar(docs), decontamination.drop_contaminated(docs, items)):
        assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
        assert kept.where("file != 'mine'").isEmpty()
