"""Passages of benchmark questions and answers inside documents.

All windows of consecutive item words form one Aho-Corasick automaton, which scans
each document's normalised words once. It reads a word as one character, so that it has
a node for a word and not for each letter. What it finds is mapped back to characters
of the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidylake.llm.common import free_name, stored
from tidylake.llm.words import char_spans, normal, small_batches, utf8

WINDOW = 10
#: Words of items whose windows form one automaton; more words take further scans.
ITEM_WORDS = 200_000

_FOUND = """struct<n_words: long, runs: array<struct<first: long, last: long>>,
    spans: array<struct<start: long, end: long>>, items: array<string>>"""


def item_parts(item_id, text: str | None, size: int, most: int) -> Iterator[tuple[object, list[bytes]]]:
    """An item's words in parts of at most ``most`` windows. Parts overlap, so that each
    window lies in one; an item without words has none."""
    words = normal((text or "").encode()).split()
    for at in range(0, max(1, len(words) - size + 1) if words else 0, most):
        yield item_id, words[at:at + most + size - 1]


def _letter(n: int) -> str:
    """Words are numbered by characters from 1 on; surrogates are none."""
    return chr(n + 1 if n + 1 < 0xD800 else n + 0x801)


def item_windows(parts: list[tuple], size: int = WINDOW) -> tuple[dict[bytes, str], dict[str, list[str]]]:
    """A character for each different word, and each window of ``size`` consecutive
    words in these characters, with the ids of the items that hold it. An item of fewer
    words is one window."""
    letters: dict[bytes, str] = {}
    windows: dict[str, set[str]] = {}
    for item_id, words in parts:
        line = "".join([letters.setdefault(w, _letter(len(letters))) for w in words])
        for at in range(max(1, len(line) - size + 1)):
            ids = windows.setdefault(line[at:at + size], set())
            if item_id is not None:
                ids.add(str(item_id))
    return letters, {window: sorted(ids) for window, ids in windows.items()}


def _merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(runs):
        if out and first <= out[-1][1] + 1:
            out[-1] = out[-1][0], max(last, out[-1][1])
        else:
            out.append((first, last))
    return out


def _scan(batches: Iterator, windows, text_at: int, earlier: bool, found_type) -> Iterator:
    import ahocorasick
    import pyarrow as pa

    automaton = ahocorasick.Automaton()
    letters, known = windows.value
    for window, ids in known.items():
        automaton.add_word(window, (len(window), ids))
    automaton.make_automaton()
    for batch in small_batches(batches):
        before = batch.column(batch.num_columns - 1).to_pylist() if earlier else [None] * batch.num_rows
        found = []
        for text, old in zip(utf8(batch.column(text_at)), before):
            words = normal(text).split()
            runs, items = [], set(old["items"] if old else ())
            for last, (n, ids) in automaton.iter("".join([letters.get(w, "\0") for w in words])) if known else ():
                runs.append((last - n + 1, last))
                items.update(ids)
            runs = _merged(runs + [(r["first"], r["last"]) for r in (old["runs"] if old else ())])
            found.append({"n_words": len(words), "runs": [{"first": a, "last": b} for a, b in runs],
                          "spans": [{"start": a, "end": b} for a, b in char_spans(text, runs)] if runs else [], "items": sorted(items)})
        columns = batch.columns[:-1] if earlier else batch.columns
        yield pa.RecordBatch.from_arrays([*columns, pa.array(found, found_type)], [str(i) for i in range(len(columns) + 1)])


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, column: str = "passages",
                  item_words: int = ITEM_WORDS) -> DataFrame:
    """Documents with a further ``column`` that says where item windows occur in them.

    It holds ``n_words``, ``runs`` (first and last word of each run of hit words),
    ``spans`` (their characters in the original text) and ``items`` (ids whose
    windows occur, as text). ``items`` has ``item_id`` and ``text``. Null and empty
    texts have no words; an item without an id marks words but is not listed; rows
    that repeat an item count once. Without items nothing is hit. ``column`` must not
    be one of ``docs``. The automaton holds about ``item_words`` words of items: further
    ones, also of one long item, are looked for in further scans of the documents.
    """
    spark, names = docs.sparkSession, docs.columns
    found = StructType.fromDDL(f"found {_FOUND}")
    schema = StructType(list(docs.schema.fields)).add(column, found["found"].dataType)
    found_type = to_arrow_schema(found).field(0).type
    text_at = [n.lower() for n in names].index("text")
    out, block, size, scans = docs, [], 0, 0

    def scan(frame: DataFrame) -> DataFrame:
        windows, earlier = spark.sparkContext.broadcast(item_windows(block, window)), scans > 0
        return (stored(frame, "decontamination") if earlier else frame).mapInArrow(
            lambda b: _scan(b, windows, text_at, earlier, found_type), schema)

    for item in items.select("item_id", "text").toLocalIterator():
        for part in item_parts(*item, window, item_words):
            if block and size + len(part[1]) > item_words:
                out, block, size, scans = scan(out), [], 0, scans + 1
            block.append(part)
            size += len(part[1])
    return scan(out)


def hit_words(found: str):
    """The number of hit words in a column that ``find_passages`` added."""
    return F.aggregate(f"{found}.runs", F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"] + 1)


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no window of any item, with all their columns."""
    column = free_name(docs, "passages")
    return find_passages(docs, items, column=column).where(F.size(f"{column}.runs") == 0).select(*docs.columns)


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat benchmark items, and a digest of which."""
    folder = tables_dir.rstrip("/")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    n_hit = hit_words("passages")
    return found.select("doc_id", "passages.n_words", n_hit.alias("n_hit"), F.size("passages.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("passages.items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
