"""The cheapest repair of conversations against a search of all repairs.  All turns are made up for the test."""

import hashlib
import random
import re

from lessonlens.llm import conversation_repair as repair

LEGAL, BEGUN = re.compile(r"(s?(ua)+)?"), re.compile(r"(s?(ua)*u?)?")


def faults(turns):
    seen, found = set(), []
    for turn in turns:
        last = turn[1].rstrip(" \t\n\x0b\x0c\r")[-1:]
        found.append("blank" if not last else "duplicate" if turn in seen else None if last in ".!?" else "truncated")
        seen.add(turn)
    return found


def expected(turns):
    found, best = faults(turns), None

    def search(i, cost, audit, out):
        nonlocal best
        initials = "".join(role[0] for role, _ in out)
        if not BEGUN.fullmatch(initials) or (best and cost > best[0]):
            return
        if i == len(turns) and LEGAL.fullmatch(initials) and (best is None or (cost, audit) < best[:2]):
            best = cost, audit, out
        if not audit.endswith("III"):
            for role in ("user", "assistant"):
                search(i, cost + 3, audit + "I", [*out, (role, "")])
        if i < len(turns):
            search(i + 1, cost + 4, audit + "D", out)
            if found[i] not in ("blank", "duplicate"):
                extra = 3 if found[i] else 0
                search(i + 1, cost + extra, audit + "K", [*out, turns[i]])
                for role in ("user", "assistant"):
                    search(i + 1, cost + extra + 3, audit + "R", [*out, (role, turns[i][1])])

    search(0, 0, "", [])
    illegal = sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in best[2]).encode()).hexdigest()
    return *(found.count(f) for f in repair.FAULTS), illegal, *best[:2], digest


def test_repairs_are_the_cheapest(spark):
    r = random.Random(1)
    conversations = {}
    for conv_id in range(120):
        numbers = sorted(r.sample(range(-2, 8), r.randint(0, 5)))
        roles = ["system", "user", "assistant", "user", "assistant", "tool"]
        conversations[conv_id] = [(n, r.choice(roles), r.choice(["a.", "b!", "c", "d?", "", "e.\n ", " "])) for n in numbers]
    rows = [(conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns]
    r.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "1 AS place", "2 AS audit")
    ids = spark.range(len(conversations)).withColumnRenamed("id", "conv_id")
    got = {row.conv_id: tuple(row)[1:] for row in repair.repair_report(table, ids).collect()}
    for conv_id, turns in conversations.items():
        numbers = [n for n, _, _ in turns]
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        assert got[conv_id] == (gaps, *expected([turn[1:] for turn in turns])), turns


def test_nulls_repeated_and_missing_rows(spark):
    long = "word " * 100_000 + "end."
    rows = [
        (None, 3, "user", long), (None, 4, "assistant", "b."), (None, 4, "assistant", "b."),
        (1, None, "user", "a."), (1, None, None, "b."), (1, 700, "assistant", None), (1, 5000, "user", "c"),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {row.conv_id: row for row in repair.repair_report(table, table).collect()}
    assert len(got) == 2 and got[None].audit == "KKD" and got[None].duplicate == 1
    assert got[None].repaired_sha256 == hashlib.sha256(f"user:{long}\nassistant:b.".encode()).hexdigest()
    assert (got[1].gaps, got[1].blank, got[1].truncated) == (4299, 1, 1) and len(got[1].audit) >= 4
    empty = repair.repair_report(table.limit(0), table).collect()
    assert {(row.cost, row.audit, row.repaired_sha256) for row in empty} == {(0, "", hashlib.sha256().hexdigest())}
    assert repair.repair_report(table.limit(0), table.limit(0)).count() == 0


def test_long_runs_use_powers():
    cost, audit = repair.cheapest_repair("B" * 1_000_001 + "C")  # a million user turns, then the assistant
    assert cost == 1_500_000 and audit == "KR" * 500_000 + "KK"
