"""Repairing the turn structure of conversations at the least cost.

A conversation is well-formed if its roles read: perhaps a system turn, then user
and assistant by turns, the assistant last.  Turns may also be blank, repeat an
earlier turn or end in mid-sentence.  The repair keeps, re-roles or deletes each
turn and inserts empty ones, whichever costs least in all:

* Each turn becomes a symbol: the initial of its role and its first fault.  Equal
  symbols in a row are collapsed to a run.
* A symbol's edits lead between four states (nothing yet, after a system, user or
  assistant turn), with a least cost for each way: a min-plus matrix.  A run of n
  turns is its n-th power, made of cached binary powers.
* From the costs between the runs the choices are unrolled, half a power at a time.
  They make the audit: one letter an edit, the least in ASCII order among the cheapest.

Only slim rows are grouped by conversation.  A long conversation is put in order in
stretches, each of which hands on one character a turn.  Texts are joined with the
audit last and stream by in order, so no task holds a conversation's texts.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonlens.llm.storage import written

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
#: Turn numbers in a stretch that is put in order by itself.
STRETCH_TURNS = 512
WHITE_SPACE = " \t\n\x0b\x0c\r"
FAULTS = ("blank", "duplicate", "truncated")

START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that a turn with this initial leads to, from each state that allows it.
NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: The state after an inserted or re-roled turn: these are user or assistant, whichever fits.
EITHER = NEXT["u"] | NEXT["a"]
ROLES = {USER: "user", ASSISTANT: "assistant"}

Costs = tuple[float, ...]
INFINITE = float("inf")


def _symbol(role: str, fault: Column) -> Column:
    """One letter: A to D for the role's initial (s, u, a, other), moved on by four for each fault."""
    kind = F.instr(F.lit("sua"), F.substring(role, 1, 1))
    kind = F.when((kind == 0) | (F.length(role) == 0), 4).otherwise(kind)
    return F.char(F.coalesce(kind, F.lit(4)) + fault * 4 + 64)


def _meaning(symbol: str) -> tuple[str, str | None]:
    fault, kind = divmod(ord(symbol) - 65, 4)
    return "sua?"[kind], (None, *FAULTS)[fault]


def _edits(symbol: str, state: int) -> Iterator[tuple[str, int, float]]:
    """(letter, next state, cost) of what may be done with a turn, by letter."""
    initial, fault = _meaning(symbol)
    yield "D", state, DELETE
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault else 0
        if state in NEXT.get(initial, ()):
            yield "K", NEXT[initial][state], KEEP + extra
        if state in EITHER:
            yield "R", EITHER[state], REROLE + extra


def _after_inserts(costs: Costs) -> Costs:
    """The least cost from each state if turns may be inserted first; two are always enough."""
    for _ in range(2):
        costs = tuple(min(costs[s], INSERT + costs[EITHER[s]]) for s in range(4))
    return costs


#: What it costs to end a conversation in each state.
AT_END = _after_inserts((0.0, INFINITE, INFINITE, 0.0))


@cache
def _power(symbol: str, k: int) -> tuple[Costs, ...]:
    """Least costs from each state to each, over 2**k turns with this symbol."""
    if k:
        half = _power(symbol, k - 1)
        return tuple(tuple(min(half[i][m] + half[m][j] for m in range(4)) for j in range(4)) for i in range(4))
    steps = [[INFINITE] * 4 for _ in range(4)]
    for state in range(4):
        for _, to, cost in _edits(symbol, state):
            steps[state][to] = min(steps[state][to], cost)
    columns = [_after_inserts(tuple(steps[i][j] for i in range(4))) for j in range(4)]
    return tuple(tuple(columns[j][i] for j in range(4)) for i in range(4))


def _before(symbol: str, k: int, after: Costs) -> Costs:
    return tuple(min(step + cost for step, cost in zip(row, after)) for row in _power(symbol, k))


@lru_cache(maxsize=100_000)
def _unrolled(symbol: str, k: int, state: int, after: Costs) -> tuple[str, int]:
    """The edits of 2**k equal turns from ``state`` on, and the state that they lead to."""
    if k:
        middle = _before(symbol, k - 1, after)
        lowest = min(middle)
        first, state = _unrolled(symbol, k - 1, state, tuple(c - lowest for c in middle))
        second, state = _unrolled(symbol, k - 1, state, after)
        return first + second, state
    letters = ""
    best = _before(symbol, 0, after)
    while True:
        ways = [(letter, to, cost + after[to]) for letter, to, cost in _edits(symbol, state)]
        if state in EITHER:
            ways.append(("I", EITHER[state], INSERT + best[EITHER[state]]))
        letter, state = min((letter, to) for letter, to, cost in ways if cost == best[state])
        letters += letter
        if letter != "I":
            return letters, state


def _bits(n: int) -> list[int]:
    return [k for k in range(n.bit_length()) if n >> k & 1]


@lru_cache(maxsize=100_000)
def cheapest_repair(symbols: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a conversation, given as one symbol a turn."""
    steps = [(symbol, k) for symbol, run in groupby(symbols) for k in _bits(sum(1 for _ in run))]
    costs, shift = [AT_END], 0.0  # costs to the end, less their minimum
    for symbol, k in reversed(steps):
        before = _before(symbol, k, costs[-1])
        shift += min(before)
        costs.append(tuple(c - min(before) for c in before))
    state, audit = START, []
    for (symbol, k), after in zip(steps, reversed(costs[:-1])):
        letters, state = _unrolled(symbol, k, state, after)
        audit.append(letters)
    while AT_END[state]:
        audit.append("I")
        state = EITHER[state]
    return int(shift + costs[-1][START]), "".join(audit)


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns with the columns that order them: by turn, null first, then by hashes of role and text."""
    return turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), "role", F.coalesce("text", F.lit("")).alias("text")
    ).withColumns({"key_a": F.xxhash64("role", "text"), "key_b": F.xxhash64(F.lit(1), "text", "role")})


def _with_symbols(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, key_a, key_b, symbols): equal turns with one number in one row, a symbol each."""
    end = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    fault = F.when(end == "", 1).when(end.isin(".", "!", "?"), 0).otherwise(3)
    slim = turns.select("conv_id", "turn", "key_a", "key_b", "role", fault.alias("fault"))
    slim = slim.groupBy("conv_id", "turn", "key_a", "key_b", "role", "fault").agg(F.count(F.lit(1)).alias("times"))
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    firsts = slim.groupBy("conv_id", "key_a", "key_b").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    firsts = firsts.select(F.col("conv_id").alias("of"), "key_a", "key_b", "first")
    same = F.col("conv_id").eqNullSafe(F.col("of")) & (slim.key_a == firsts.key_a) & (slim.key_b == firsts.key_b)
    seen = slim.join(firsts, same, "left").select(slim["*"], F.coalesce(F.col("first") < place, F.lit(False)).alias("seen"))
    again = F.when(F.col("fault") == 1, 1).otherwise(2)
    first = F.when(F.col("seen"), again).otherwise(F.col("fault"))
    symbols = F.concat(_symbol("role", first), F.repeat(_symbol("role", again), (F.col("times") - 1).cast("int")))
    return seen.select("conv_id", "turn", "key_a", "key_b", symbols.alias("symbols"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation: conv_id, gaps, blank, duplicate, truncated, illegal, cost and audit.

    ``turns`` has conv_id, turn, role and text; they count in order of turn, null
    first, and turns with one number by a hash.  ``gaps`` are missing turn numbers.
    Each turn's first fault counts: blank (null or white space only), duplicate (role
    and text seen earlier) or truncated (last character not one of ``.!?``).
    ``illegal`` counts neighbours whose roles may not follow each other.  ``audit``
    has a letter for each edit: Keep, Rerole, Delete, Insert.  A null role is
    neither system, user nor assistant.  A null conv_id is a conversation like others.
    """
    symbols = _with_symbols(_in_order(turns))
    stretch = F.struct(
        F.col("turn").isNotNull().alias("numbered"),
        F.when(F.col("turn").isNull(), F.shiftright("key_a", 56)).otherwise(F.floor(F.col("turn") / STRETCH_TURNS)).alias("number"),
    )
    each = F.struct("turn", "key_a", "key_b", "symbols")
    stretches = symbols.withColumn("stretch", stretch).groupBy("conv_id", "stretch").agg(
        F.sort_array(F.collect_list(each)).alias("each"), F.min("turn").alias("low"), F.max("turn").alias("high")
    )
    stretches = stretches.withColumns({
        "symbols": F.array_join("each.symbols", ""), "numbers": F.size(F.array_distinct(F.array_compact("each.turn"))),
    })
    whole = stretches.groupBy("conv_id").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("stretch", "symbols")))["symbols"], "").alias("symbols"),
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"),
    )
    names = [*FAULTS, "illegal", "cost"]

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_counts(s) for s in batch.column("symbols").to_pylist()]
            added = {name: pa.array([f[k] for f in found], pa.int64()) for k, name in enumerate(names)}
            audit = pa.array([f[-1] for f in found], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("gaps"), *added.values(), audit], ["conv_id", "gaps", *names, "audit"])

    id_type = turns.schema["conv_id"].dataType.simpleString()
    return whole.select("conv_id", "gaps", "symbols").mapInArrow(
        repaired, f"conv_id {id_type}, gaps long, {', '.join(f'{name} long' for name in names)}, audit string"
    )


@lru_cache(maxsize=100_000)
def _counts(symbols: str) -> tuple:
    kinds = Counter(symbols)
    faults = Counter()
    for symbol, n in kinds.items():
        faults[_meaning(symbol)[1]] += n
    pairs = Counter(pairwise(symbols))
    illegal = sum(n for (a, b), n in pairs.items() if _meaning(a)[0] + _meaning(b)[0] not in ("su", "ua", "au"))
    return *(faults[f] for f in FAULTS), illegal, *cheapest_repair(symbols)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns that the repair leaves: (conv_id, place, edit, role, text), inserted ones with empty text.

    ``repairs`` is the result of ``repair_conversations`` for ``turns``.  ``place`` counts from 0.  A
    conversation's turns leave in order from one partition, through which they stream.
    """
    order = ["conv_id", "is_turn", "turn", "key_a", "key_b"]
    texts = _in_order(turns).withColumn("is_turn", F.lit(True))
    audits = repairs.select("conv_id", F.col("audit").alias("text"), F.lit(False).alias("is_turn"))
    rows = texts.unionByName(audits, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(*order)

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place, state = "", 0, 0, START
        for batch in batches:
            out: tuple[list, ...] = ([], [], [], [], [])

            def put(conv_id, edit: str, role: str | None, text: str) -> None:
                nonlocal place
                for column, value in zip(out, (conv_id, place, edit, role, text)):
                    column.append(value)
                place += 1

            def insert(conv_id) -> None:
                nonlocal at, state
                while audit[at : at + 1] == "I":
                    state, at = EITHER[state], at + 1
                    put(conv_id, "I", ROLES[state], "")

            for conv_id, is_turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "is_turn", "role", "text"))):
                if not is_turn:
                    audit, at, place, state = text, 0, 0, START
                else:
                    edit, at = audit[at], at + 1
                    if edit == "K":
                        state = NEXT[role[0]][state]
                        put(conv_id, edit, role, text)
                    elif edit == "R":
                        state = EITHER[state]
                        put(conv_id, edit, ROLES[state], text)
                insert(conv_id)
            yield pa.RecordBatch.from_arrays(
                [pa.array(out[0], batch.schema.field("conv_id").type), pa.array(out[1], pa.int64()), *(pa.array(c, pa.string()) for c in out[2:])],
                ["conv_id", "place", "edit", "role", "text"],
            )

    id_type = turns.schema["conv_id"].dataType.simpleString()
    return rows.select("conv_id", "is_turn", "role", "text").mapInArrow(
        edited, f"conv_id {id_type}, place long, edit string, role string, text string"
    )


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): SHA-256 of each conversation's ``role:text``, joined by line feeds.

    ``repaired`` comes straight from ``repaired_turns``.  A digest can only be made
    in order, so a conversation's texts stream through one task.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, digest = None, None
        for batch in batches:
            done: tuple[list, list] = ([], [])
            for own, place, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "place", "role", "text"))):
                if place == 0:
                    if digest:
                        done[0].append(conv_id)
                        done[1].append(digest.hexdigest())
                    conv_id, digest = own, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(done[0], batch.schema.field("conv_id").type), pa.array(done[1], pa.string())], ["conv_id", "repaired_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([conv_id], batch.schema.field("conv_id").type), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])

    id_type = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(digests, f"conv_id {id_type}, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired text for each of ``conversations`` (conv_id).

    Conversations without turns have zeros, an empty audit and the digest of the empty text.
    """
    repairs = written(repair_conversations(turns), "conversation-repairs")
    digests = conversation_digests(repaired_turns(turns, repairs))
    found = conversations.select(F.col("conv_id").alias("of")).distinct()
    found = found.join(repairs, F.col("of").eqNullSafe(F.col("conv_id")), "left").drop("conv_id")
    found = found.join(digests, F.col("of").eqNullSafe(F.col("conv_id")), "left").drop("conv_id").withColumnRenamed("of", "conv_id")
    counts = ["gaps", *FAULTS, "illegal", "cost"]
    empty = F.lit(hashlib.sha256().hexdigest())
    return found.select(
        "conv_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts), F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", empty).alias("repaired_sha256"),
    )
