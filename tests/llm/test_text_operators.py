"""Rules, mixing, packing, sharding, fingerprints, URL rules, revisits and the classifier on small made-up rows."""

import datetime as dt
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from lessonlens.llm import fingerprints, packing, quality_model, quality_rules, shard_tree, source_mix, url_rules, warc_revisits
from lessonlens.llm.text_batches import TextBatch

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [
    None, "", " \n\t", "one", "a b c a b c\nx\n\nx\n", "é ü\x0bß # $5 |", "same line\nsame line\nsame line", "end\n", "\nend",
    " ".join(f"word{i}" for i in range(80)), "go " * 300, " ".join(f"W{i}%%" for i in range(90)), "ab cd " * 40, "日本語 テスト " * 3,
]


def docs(spark, texts=TEXTS):
    rows = [(i if i else None, t, f"s{i % 3}" if i % 4 else None, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int")


def test_rule_statistics_equal_a_plain_count(spark):
    def plain(text):
        text = text or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)

    got = quality_rules.judge(docs(spark)).orderBy("size").collect()
    assert [tuple(r[c] for c in quality_rules.STATISTICS) for r in got] == [plain(t) for t in TEXTS]
    assert [i for i, r in enumerate(got) if r.kept] == [9]
    assert not got[11].base_failed


def test_repeated_words_are_counted_within_each_text():
    rule = next(r for r in quality_rules.RULES if "repeat the word before" in r.name)
    # 20 of 60 words repeat the one before, as many as are allowed; the first word is also the last.
    words = ["same", "same", *(f"twice{k // 2}" for k in range(38)), *(f"once{k}" for k in range(19)), "same"]
    at_limit, over = " ".join(words), " ".join([*words[:-1], words[-2]])
    texts = [at_limit, at_limit, None, " ", at_limit, over, ""]
    batch = TextBatch(pa.array(texts, pa.string()))
    assert rule.rejects(batch).tolist() == [t == over for t in texts]
    assert not rule.rejects(TextBatch(pa.array([None, ""], pa.string()))).any()


def test_rules_run_by_rejections_for_their_cost():
    rules = tuple(quality_rules.Rule(name, None) for name in "abcd")
    order = quality_rules.in_order(rules, [(2.0, 10), (1.0, 10), (0.1, 0), (0.5, 1)])
    assert [r.name for r in order] == ["b", "a", "d", "c"]


def test_mix_reaches_targets_and_reruns_agree(spark):
    r = random.Random(5)
    texts = [None, ""] + [" ".join(["w"] * r.randint(1, 60)) for _ in range(400)]
    table = docs(spark, texts)
    mixed = source_mix.mix_sources(table, weights=(5.0, 1.0), total_share=1.2, max_epochs=1.5).collect()
    taken, facts = defaultdict(int), {}
    for row in mixed:
        taken[row.source] += row["size"] * row.repeats
        facts[row.source] = (row.source_size, row.target)
        assert 0 <= row.repeats <= 2
    assert len(mixed) == len(texts)
    assert sum(t for _, t in facts.values()) == pytest.approx(1.2 * sum(s for s, _ in facts.values()))
    for source, (size, target) in facts.items():
        assert target <= 1.5 * size + 1e-6 and abs(taken[source] - target) <= 30
    again = source_mix.mix_sources(table.repartition(7), weights=(5.0, 1.0), total_share=1.2, max_epochs=1.5).collect()
    assert sorted((r["size"], r.repeats, r.doc_id or 0) for r in mixed) == sorted((r["size"], r.repeats, r.doc_id or 0) for r in again)
    assert source_mix.mix_sources(table.limit(0)).count() == 0


def test_equal_rows_and_equally_close_documents_are_mixed_alike_in_reruns(spark):
    # Made-up texts: a thousand equal rows without ids, and many documents of one size.
    rows = [(None, "a b c", "equal")] * 1000 + [(i, f"w{i} b c d", "close") for i in range(500)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    results = []
    for parts in (1, 5, 11):
        mixed = source_mix.mix_sources(table.repartition(parts)).collect()
        results.append(sorted((r.source, r.doc_id or 0, r.repeats) for r in mixed))
        for source in ("equal", "close"):
            own = [r for r in mixed if r.source == source]
            assert abs(sum(r["size"] * r.repeats for r in own) - own[0].target) <= 4
    assert results[0] == results[1] == results[2]


def test_very_long_white_space_is_packed():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    text = "a" + " " * 2_000_000 + "b"
    ids = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    assert packing.token_ids(text, folder).tolist() == ids


def test_pieces_hold_the_tokens_and_fit(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    # Made-up texts that spell out the vocabulary's special token.
    texts = [*TEXTS, "one <|endoftext|> two", "<|endoftext|>", "a  <|endoftext|><|endoftext|>\n\n<|endoftext", "<|endoftext|> b" * 40]
    table = docs(spark, texts)
    ids = defaultdict(list)
    for p in sorted(packing.cut_documents(table, folder, length=64).collect(), key=lambda p: p.piece):
        assert p.start == len(ids[p.doc_id]) and 1 <= p.length <= 64 and (p.piece == 0 or p.length == 64)
        ids[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
    assert ids == {i or None: reference.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}

    r = random.Random(2)
    pieces = spark.createDataFrame([(i, r.randint(1, 100)) for i in range(3000)], "id long, length long")
    packed = packing.pack(pieces, 100, partition_pieces=400).collect()
    rows = defaultdict(list)
    for p in packed:
        rows[p.sequence_id].append((p.offset, p.length))
    for own in map(sorted, rows.values()):
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 100
    bound = packing.lower_bound(np.array([p.length for p in packed]), 100)
    assert len(packed) == 3000 and bound <= len(rows) <= 1.02 * bound


def test_a_new_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(5000).selectExpr("nullif(id, 7) AS doc_id")
    placed = shard_tree.with_shard(shard_tree.with_shard(keys, "doc_id", 40), "doc_id", 41, "grown")
    rows = shard_tree.with_slots(placed).collect()
    assert all(r.grown in (r.shard, 40) for r in rows) and 60 < sum(r.grown == 40 for r in rows) < 190
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(slots) == 40 and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_where_a_later_shard_takes_rows_from(spark):
    keys = shard_tree.with_shard(shard_tree.with_shard(spark.range(20_000), "id", 41), "id", 42, "grown")
    moved = [r for r in keys.where("shard <> grown").collect()]
    # The region that is still filling draws rows anew, for both of its shards; the full ones only give.
    assert moved and all(r.grown in (40, 41) for r in moved)


def test_joins_on_a_shard_do_not_repeat_the_tree(spark):
    placed = shard_tree.with_slots(shard_tree.with_shard(spark.range(10), "id", 40), order=("id",))
    plan = placed._jdf.queryExecution().optimizedPlan().toString()
    assert not any("Filter" in line and "array_min" in line for line in plan.split("\n"))


def test_fingerprints_follow_edits(spark):
    r = random.Random(4)
    texts = [" ".join(r.choice("abcdefgh") * r.randint(1, 7) + str(r.randint(0, 99)) for _ in range(150)) for _ in range(30)]
    texts[3] = texts[9]
    rows = [(i * 7 % 30, t) for i, t in enumerate(texts)]
    got = {x.doc_id: x for x in fingerprints.compare_with_edited(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    by_id = dict(rows)
    for i, text in rows:
        following, third = by_id[(i - 1) % 30], len(text) // 3
        assert got[i].edited_sha256 == hashlib.sha256((text[: len(text) - third] + following[:third]).encode()).hexdigest()
        assert got[i].near_edited > 0.4 > got[i].near_next
    assert got[3 * 7 % 30].fingerprint == got[9 * 7 % 30].fingerprint
    odd = fingerprints.compare_with_edited(docs(spark)).collect()
    assert len(odd) == len(TEXTS) and all(0 <= x.near_edited <= 1 for x in odd)


def test_likeness_survives_edits_all_over_a_text(spark):
    r = random.Random(6)
    words = [r.choice("abcdefgh") * r.randint(1, 7) + str(r.randint(0, 99)) for _ in range(300)]
    edited = list(words)
    for n, k in enumerate(range(285, 0, -15)):  # by turns a word gets another after it, goes, or makes way for a longer one
        edited[k : k + 1] = ([words[k], "added" * (n % 4 + 1)], [], ["longer" * (n % 5 + 1)])[n % 3]
    rows = [(2, " ".join(words)), (1, " ".join(edited))]
    got = fingerprints.compare_with_edited(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 2 and all(x.near_next > 0.6 for x in got)

    there, back = (np.array([[h, place] for h, place in enumerate(places)]) for places in (range(40), range(40)[::-1]))
    assert fingerprints.likeness(there, there) == 1 and fingerprints.likeness(there, back) < 0.1


def test_longest_url_rule_decides(spark):
    urls = {
        None: ("", "", None, "allow"), "example.com/en/": ("", "", None, "allow"),
        "http://Example.COM/en/x?q=/fr/": ("example.com", "/en/x", "example.com/en/", "block"),
        "http://a.www.example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://other.com": ("other.com", "", None, "allow"), "x://other.com/": ("other.com", "/", "com/", "allow"),
        "http://a.net/es/1#z": ("a.net", "/es/1", "net/es/", "block"), "http://anet/es/": ("anet", "/es/", None, "allow"),
        "http://a.net?/es/": ("a.net", "", None, "allow"),
    }
    rules = spark.createDataFrame(url_rules.RULES, "verdict string, host string, path string")
    pages = spark.createDataFrame([(u, "x") for u in urls] * 2, "url string, rule string")
    got = url_rules.judge_urls(pages, rules).collect()
    assert len(got) == 2 * len(urls)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in got} == urls


def test_revisits_take_the_latest_earlier_response(spark):
    t = dt.datetime(2025, 1, 1)
    tag, other = {"ETag": "1", "Server": "s"}, {"etag": "2"}
    rows = [
        (1, "http://A.com:80", t, 200, tag, "old"), (2, "http://a.com/#x", t + dt.timedelta(hours=5), 200, tag, "new"),
        (3, "http://a.com/", t + dt.timedelta(hours=9), 304, {"Date": "d"}, None), (4, "http://a.com/", t + dt.timedelta(hours=1), 304, {"etag": "1", "server": "z"}, None),
        (5, "http://a.com/", t, 304, None, None), (6, "http://a.com/", t + dt.timedelta(hours=9), 304, other, None), (7, None, None, 304, None, None),
    ]
    table = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, body string")
    got = {r.record_id: r for r in warc_revisits.resolve_revisits(table).collect()}
    assert [(got[k].original_id, got[k].resolution, got[k].body) for k in range(1, 8)] == [
        (None, "full", "old"), (None, "full", "new"), (2, "resolved", "new"), (1, "resolved", "old"),
        (None, "no earlier response", None), (2, "validators differ", None), (None, "no earlier response", None),
    ]
    assert got[3].headers == {"etag": "1", "server": "s", "date": "d"} and got[4].headers == {"etag": "1", "server": "s"}


def test_revisits_skip_error_pages_and_keep_repeated_records(spark):
    t = dt.datetime(2025, 1, 1)
    at = [t + dt.timedelta(hours=k) for k in range(5)]
    rows = [
        (1, "http://a.com/", at[0], 200, None, "page"), (2, "http://a.com/", at[1], 503, None, "error"), (3, "http://a.com/", at[2], 206, None, "part"),
        (4, "http://a.com/", at[3], 304, None, None), (4, "http://a.com/", at[3], 304, None, None),
    ]
    table = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, body string")
    got = sorted((r.record_id, r.status, r.body, r.resolution) for r in warc_revisits.resolve_revisits(table).collect())
    resolved = (4, 200, "page", "resolved")
    assert got == [(1, 200, "page", "full"), (2, 503, "error", "full"), (3, 206, "part", "full"), resolved, resolved]
    assert warc_revisits.resolve_revisits(table.limit(0)).count() == 0


def test_classifier_tells_junk_it_was_not_trained_on(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    model = quality_model.train_on_labels(spark, table, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where(quality_model.held_out("doc_id"))
    rows = quality_model.with_quality(table, model).join(labels, "doc_id").select("quality", "predicted").collect()
    assert sum(r.quality == r.predicted for r in rows) >= 0.93 * len(rows)
    assert all(0 <= r.score <= 1 for r in quality_model.with_quality(docs(spark), model).collect())


@pytest.mark.parametrize("prior", [0.3, 0.6, 0.9])
def test_prior_of_made_up_mixtures(prior):
    r = np.random.default_rng(5)
    good, bad = (r.normal(mean, 1, (4000, 3)) for mean in (2.0, -1.0))
    mixture = r.permutation(np.concatenate([good[: int(2000 * prior)], bad[: int(2000 * (1 - prior))]]))
    assert abs(quality_model.estimated_prior(good[2000:], mixture) - prior) < 0.07


def test_checksum_of_held_out_ids(spark):
    got = spark.range(20).select("id", quality_model.held_out("id").alias("out")).collect()
    assert [r.out for r in got] == [zlib.crc32(str(r.id).encode()) % 3 == 1 for r in got]


def test_empty_tables_and_tables_without_ids(spark):
    empty, no_ids = docs(spark).limit(0), docs(spark).selectExpr("CAST(NULL AS bigint) AS doc_id", "text", "source")
    operators = (
        quality_rules.judge, source_mix.mix_sources, packing.pack_documents, fingerprints.compare_with_edited,
        lambda table: shard_tree.with_slots(shard_tree.with_shard(table, "doc_id", 40)),
    )
    for operator in operators:
        assert operator(empty).count() == 0
        assert operator(no_ids).count() >= len(TEXTS)
