"""Repairs the structure of conversations: turns that are blank, repeated, cut off or in
the wrong order of roles.

A repaired conversation is empty, or an optional system turn followed by user and
assistant turns in alternation. Edits keep a turn, give it another role, delete it or
insert an empty one; the cheapest series of edits is taken and, of equally cheap ones, the
one whose initials (D, I, K, R) come first in the alphabet.

What a repair has reached is one of four states: nothing, a system, a user or an assistant
turn. So the cost of any stretch of turns is a vector over four states, and the stretch is
repaired by divide and conquer: costs from the front and from the back meet in its
middle, the best crossing is chosen, and both halves are repaired in turn, with memory for
two vectors only. Long conversations are cut into stretches that are repaired by
different tasks; only the states between them are chosen for a whole conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidylake.llm.common import join_narrow, stored
from tidylake.llm.words import small_batches

STRETCH = 4096  # turns that are repaired together
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_ROLES = {SYSTEM: "s", USER: "u", ASSISTANT: "a"}
_NAMES = {USER: "user", ASSISTANT: "assistant"}
_NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
# Turns that complete a conversation which ends in a state.
_ENDINGS = {NOTHING: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
_MUST_GO = "x"
_FAR = 1 << 60
_BLANK = " \t\n\v\f\r"
_TURNS = "conv_id long, place long, turn long, fault string, edit string, old_role string, role string, text string"


@cache
def _steps(code: str) -> list[tuple[int, int, int, str]]:
    """What can be done with a turn: (state before, state after, cost, edits).

    The code is x for a turn that must go, else the initial of its role (o for any other),
    as a capital if the text is cut off.
    """
    steps = [(p, p, DELETE, "D") for p in range(4)]
    if code == _MUST_GO:
        return steps
    extra = CUT_OFF if code.isupper() else 0
    for before in range(4):
        for edits, at, cost in (("", before, 0), ("I", _NEXT[before], INSERT)):
            own = next((s for s, r in _ROLES.items() if r == code.lower()), None)
            if own is not None and own == (NOTHING + 1 if own == SYSTEM and at == NOTHING else _NEXT[at]):
                steps.append((before, own, cost + KEEP + extra, edits + "K"))
            steps.append((before, _NEXT[at], cost + REROLE + extra, edits + "R"))
    return steps


Vector = tuple[tuple[int, int], ...]  # for each state: cost, and place of its edits in the alphabet


def _start(state: int) -> Vector:
    return tuple((0 if s == state else _FAR, s) for s in range(4))


@lru_cache(100_000)
def _forward(codes: str, state: int) -> Vector:
    """Least cost of every state after the turns, and the order of their first edits."""
    now = _start(state)
    for code in codes:
        best = {}
        for p, t, cost, edits in _steps(code):
            found = (now[p][0] + cost, now[p][1], edits)
            if now[p][0] < _FAR and found < best.get(t, (_FAR,)):
                best[t] = found
        order = sorted(best, key=lambda t: best[t][1:])
        now = tuple((best[t][0], order.index(t)) if t in best else (_FAR, 4) for t in range(4))
    return now


def _backward(codes: str, state: int) -> list[int]:
    """Least cost from every state before the turns to the given one after them."""
    now = [0 if s == state else _FAR for s in range(4)]
    for code in reversed(codes):
        before = [_FAR] * 4
        for p, t, cost, _ in _steps(code):
            before[p] = min(before[p], now[t] + cost)
        now = before
    return now


@lru_cache(100_000)
def cheapest_edits(codes: str, before: int, after: int) -> str:
    """The first in the alphabet of the cheapest edits that lead from one state to another."""
    if not codes:
        return ""
    if len(codes) == 1:
        return min((cost, edits) for p, t, cost, edits in _steps(codes) if (p, t) == (before, after))[1]
    half = len(codes) // 2
    ahead, behind = _forward(codes[:half], before), _backward(codes[half:], after)
    _, _, middle = min((ahead[s][0] + behind[s], ahead[s][1], s) for s in range(4))
    return cheapest_edits(codes[:half], before, middle) + cheapest_edits(codes[half:], middle, after)


def crossings(stretches: list[list[Vector]]) -> list[int]:
    """The states between the stretches of one conversation, from its start to its end.

    A stretch is given by its vectors from each of the four states."""
    now, chosen = _start(NOTHING), []
    for vectors in stretches:
        best = {}
        for t in range(4):
            found = min((now[p][0] + vectors[p][t][0], now[p][1], vectors[p][t][1], p) for p in range(4))
            if found[0] < _FAR:
                best[t] = found
        order = sorted(best, key=lambda t: best[t][1:3])
        now = tuple((best[t][0], order.index(t)) if t in best else (_FAR, 4) for t in range(4))
        chosen.append({t: found[3] for t, found in best.items()})
    _, _, state = min((now[s][0] + INSERT * len(_ENDINGS[s]), now[s][1], s) for s in range(4))
    states = [state]
    for back in reversed(chosen):
        states.append(back[states[-1]])
    return states[::-1]


def _rows(batches: Iterator) -> Iterator[dict]:
    for batch in small_batches(batches):
        yield from batch.to_pylist()


def _batches(rows: Iterator[tuple], schema: str, size: int = 500) -> Iterator:
    """Rows as Arrow batches of columns that ``schema`` names and types."""
    import pyarrow as pa

    kinds = {"long": pa.int64(), "string": pa.string(), "array<long>": pa.list_(pa.int64())}
    names, types = zip(*(column.split(" ") for column in schema.split(", ")))
    held: list[tuple] = []

    def table():
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in held], kinds[t]) for i, t in enumerate(types)], list(names))

    for row in rows:
        held.append(row)
        if len(held) >= size:
            yield table()
            held.clear()
    yield table()


_CODED = "conv_id long, stretch long, at long, turn long, fault string, role string, text string, codes string"


def _coded(batches: Iterator) -> Iterator:
    """Sorted turns with their faults. Each stretch of a conversation begins with a row
    that holds the codes of all its turns, written once they are known."""
    def rows():
        codes, stretch, last = [], None, None
        for r in _rows(batches):
            own = (r["conv_id"], r["turn"], r["role"], r["text"])
            if stretch and (stretch[0] != r["conv_id"] or len(codes) == STRETCH):
                yield *stretch, -1, None, None, None, None, "".join(codes)
                codes, stretch = [], None
            stretch = stretch or (r["conv_id"], r["at"])
            seen, end = r["first_seen"], r["text"].rstrip(_BLANK)[-1:]
            if not end:
                fault = "blank"
            elif own == last or seen is not None and r["turn"] is not None and seen < r["turn"]:
                fault = "duplicate"
            else:
                fault = None if end in ".!?" else "truncated"
            initial = r["role"][:1] if r["role"][:1] in ("s", "u", "a") else "o"
            codes.append(_MUST_GO if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
            last = own
            yield *stretch, r["at"], r["turn"], fault, r["role"], r["text"], None
        if stretch:
            yield *stretch, -1, None, None, None, None, "".join(codes)

    return _batches(rows(), _CODED)


_VECTORS = "conv_id long, stretch long, vectors array<long>"


def _vectors(batches: Iterator) -> Iterator:
    return _batches(((r["conv_id"], r["stretch"], [x for p in range(4) for pair in _forward(r["codes"], p) for x in pair])
                     for r in _rows(batches)), _VECTORS)


_STATES = "conv_id long, stretch long, before long, after long, last long"


def _states(batches: Iterator) -> Iterator:
    """The states around each stretch, for stretches sorted by conversation."""
    def solved(conv, stretches):
        states = crossings([[tuple(zip(v[8 * p:8 * p + 8:2], v[8 * p + 1:8 * p + 8:2])) for p in range(4)] for _, v in stretches])
        for i, (stretch, _) in enumerate(stretches):
            yield conv, stretch, states[i], states[i + 1], int(i == len(stretches) - 1)

    def rows():
        conv, held = None, []
        for r in _rows(batches):
            if held and r["conv_id"] != conv:
                yield from solved(conv, held)
                held = []
            conv = r["conv_id"]
            held.append((r["stretch"], r["vectors"]))
        if held:
            yield from solved(conv, held)

    return _batches(rows(), _STATES)


def _edited(batches: Iterator) -> Iterator:
    """Turns with their edits, for stretches that begin with their codes and states."""
    def rows():
        edits, state, conv, at = iter(""), NOTHING, None, 0

        def inserted(place):
            nonlocal state
            state = _NEXT[state]
            return conv, place, None, None, "I", None, _NAMES[state], ""

        def ending():
            for i, _ in enumerate(edits):
                yield inserted(4 * at + 2 + i)

        for r in _rows(batches):
            if r["codes"] is not None:
                yield from ending()
                conv, state = r["conv_id"], r["before"]
                edits = iter(cheapest_edits(r["codes"], state, r["after"]) + (_ENDINGS[r["after"]] if r["last"] else ""))
                continue
            at, role = r["at"], r["role"]
            edit = next(edits)
            if edit == "I":
                yield inserted(4 * at)
                edit = next(edits)
            if edit != "D":
                state = SYSTEM if edit == "K" and role[0] == "s" else _NEXT[state]
                role = role if edit == "K" else _NAMES[state]
            yield conv, 4 * at + 1, r["turn"], r["fault"], edit, r["role"], None if edit == "D" else role, r["text"]
        yield from ending()

    return _batches(rows(), _TURNS)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every turn of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) with its edit, and
    the inserted ones.

    Columns: ``conv_id``; ``place``, which orders the turns of a conversation; ``turn``;
    ``fault`` (the first of blank, duplicate and truncated, or null); ``edit`` (K keep, R
    other role, D delete, I insert); ``old_role``; ``role`` after the repair, null if
    deleted; ``text``. Turns are ordered by ``turn`` (null first), then role and text. A null
    role or text counts as one space, and rows without ``conv_id`` as one conversation.
    Blank text has only white space, a duplicate repeats role and text of an earlier turn,
    and truncated text ends in none of ``.!?``. Other columns are ignored.
    """
    plain = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                         *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    # Turns repeated later on; those repeated within one turn meet when sorted.
    same = ["conv_id", "role", F.sha2("text", 256).alias("digest")]
    order = F.struct(F.col("turn").isNotNull(), "turn")
    again = (plain.groupBy(*same).agg(F.min(order).alias("first"), F.max(order).alias("last")).where("first < last")
             .select(F.col("conv_id").alias("_conv"), F.col("role").alias("_role"), "digest", F.coalesce("first.turn", F.lit(-1 << 63)).alias("first_seen")))
    again = stored(again, "conversations/repeated")
    marked = join_narrow(plain, again, plain["conv_id"].eqNullSafe(again["_conv"]) & (plain["role"] == again["_role"])
                         & (F.sha2(plain["text"], 256) == again["digest"]), "left", 200_000)
    spread = marked.select(*plain.columns, "first_seen").repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32))
    # One conversation may span tasks; their numbers go on in its order.
    ordered = spread.sortWithinPartitions(*plain.columns).withColumn("at", F.monotonically_increasing_id())
    coded = stored(ordered.mapInArrow(_coded, _CODED), "conversations/coded")

    codes = coded.where("codes is not null").select("conv_id", "stretch", "codes")
    states = (codes.mapInArrow(_vectors, _VECTORS).repartition("conv_id").sortWithinPartitions("conv_id", "stretch")
              .mapInArrow(_states, _STATES).withColumnRenamed("conv_id", "_conv").withColumnRenamed("stretch", "_stretch"))
    heads = codes.join(states, F.col("stretch") == F.col("_stretch")).select("conv_id", "stretch", "codes", "before", "after", "last")
    rows = coded.where("codes is null").drop("codes").unionByName(heads.withColumn("at", F.lit(-1).cast("long")), allowMissingColumns=True)
    return rows.repartition("stretch").sortWithinPartitions("stretch", "at").mapInArrow(_edited, _TURNS)


_REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired_sha256 string")
_COSTS = {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}


def _summaries(batches: Iterator) -> Iterator:
    """One row for each conversation, for turns sorted by conversation and place."""
    def rows():
        started, conv = False, None
        for r in _rows(batches):
            if not started or r["conv_id"] != conv:
                if started:
                    yield summary()
                started, conv = True, r["conv_id"]
                faults, audit, text = {"blank": 0, "duplicate": 0, "truncated": 0}, [], sha256()
                low = high = initial = None
                numbers = illegal = cost = kept = 0

                def summary():
                    gaps = 0 if low is None else high - low + 1 - numbers
                    return conv, gaps, *faults.values(), illegal, cost, "".join(audit), text.hexdigest()
            audit.append(r["edit"])
            cost += _COSTS[r["edit"]]
            if r["edit"] != "I":
                if r["fault"]:
                    faults[r["fault"]] += 1
                    cost += CUT_OFF if r["fault"] == "truncated" and r["edit"] != "D" else 0
                if initial is not None and initial + r["old_role"][:1] not in ("su", "ua", "au"):
                    illegal += 1
                initial = r["old_role"][:1]
                if r["turn"] is not None and r["turn"] != high:
                    numbers, low, high = numbers + 1, r["turn"] if low is None else low, r["turn"]
            if r["role"] is not None:
                text.update(b"\n" * (kept > 0) + f"{r['role']}:{r['text']}".encode())
                kept += 1
        if started:
            yield summary()

    return _batches(rows(), _REPORT)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What the repair of ``turns`` found and did, for every ``conv_id`` of ``conversations``.

    ``gaps`` counts the missing numbers between the smallest and largest turn; ``blank``,
    ``duplicate`` and ``truncated`` the faults; ``illegal`` the neighbouring turns whose
    roles may not follow each other; ``cost`` and ``audit`` are the cost and the initials of
    the edits; ``repaired_sha256`` is the hash of the repaired ``role:text`` lines. A
    conversation without turns has zeros, no edits and the hash of nothing.
    """
    found = (repaired_turns(turns).repartition("conv_id").sortWithinPartitions("conv_id", "place")
             .mapInArrow(_summaries, _REPORT).withColumnRenamed("conv_id", "_conv"))
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (ids.join(found, ids["conv_id"].eqNullSafe(found["_conv"]), "left")
            .select("conv_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts), F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.lit(sha256().hexdigest())).alias("repaired_sha256")))
