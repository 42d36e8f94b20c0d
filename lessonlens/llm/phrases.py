"""Phrases that are more than chance neighbours, mined from counts of all word sequences.

Every word begins a window of up to four words that ends with its piece of text.
The windows of a shard, sorted, make a *count transducer*: an acyclic automaton
whose paths spell the windows and whose weights count them.  The weight of a node
is the number of times that its words follow each other, so one automaton counts
phrases of all lengths.

1. Single words are counted first, then pairs of frequent ones.  Windows end before
   words that are rare by themselves or after the word before them.
2. Each shard builds its transducers, one for each range of prefixes (the first two
   words of a path).
3. The transducers of a range are united and their weights added up.  All phrases
   with one prefix are in one range, so their counts are final.
4. The frequent paths are composed with the summed counts to look up both parts of
   each cut.  A phrase scores by how much of its parts' occurrences it makes up.

All counts are exact.  Only paths that are frequent leave the automata.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlens.llm.hash_filter import filter_of, may_hold
from lessonlens.llm.storage import written
from lessonlens.llm.text_batches import SpanHashes, TextBatch, mixed, pieces
from lessonlens.sources.tables import table_path

WORDS = 4
MIN_COUNT = 30
TOP = 2000
#: A phrase goes if a longer one that holds it has at least this share of its occurrences, in percent.
HELD_PERCENT = 80
UNKNOWN_LANG = "und"

#: Text that a shard turns into transducers at a time.
SHARD_BYTES = 2 << 20
#: Text whose windows one range of prefixes holds, on average.
RANGE_BYTES = 8 << 20

BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
BLANKS = np.isin(np.arange(256), list(b" \t"))


@dataclass(frozen=True)
class CountTransducer:
    """A weighted acyclic automaton in level order.

    ``labels[d]`` has the words (places in ``words``, from 1; 0 ends a path early) of
    all nodes at depth d, siblings in order, and ``fans[d]`` how many children each has.
    ``weights`` belong to the last level; a node's weight is the sum of those below.
    """

    words: np.ndarray
    labels: list[np.ndarray]
    fans: list[np.ndarray]
    weights: np.ndarray

    @classmethod
    def of_sorted(cls, words: np.ndarray, paths: np.ndarray, weights: np.ndarray) -> CountTransducer:
        """Build from distinct paths (one row each) in order."""
        labels, fans = [], []
        new = np.zeros(len(paths), bool)
        new[:1] = True
        starts = None
        for column in paths.T:
            new[1:] |= column[1:] != column[:-1]
            heads = np.flatnonzero(new)
            if starts is not None:
                fans.append(np.diff(np.append(np.searchsorted(heads, starts), len(heads))).astype(np.uint32))
            labels.append(column[heads].astype(np.uint32))
            starts = heads
        return cls(words, labels, fans, weights)

    def paths(self) -> np.ndarray:
        """One row for each path, in order."""
        columns = []
        for depth, column in enumerate(self.labels):
            for fan in self.fans[depth:]:
                column = np.repeat(column, fan)
            columns.append(column)
        return np.stack(columns, axis=1)

    def packed(self) -> bytes:
        arrays = [self.words.astype(np.uint64), *self.labels, *self.fans, self.weights.astype(np.uint64)]
        sizes = np.array([len(a) for a in arrays], dtype=np.uint64)
        return zstandard.ZstdCompressor().compress(b"".join([sizes.tobytes(), *(a.tobytes() for a in arrays)]))

    @classmethod
    def unpacked(cls, packed: bytes) -> CountTransducer:
        data = zstandard.ZstdDecompressor().decompress(packed)
        kinds = [np.uint64, *[np.uint32] * (2 * WORDS - 1), np.uint64]
        at, arrays = 8 * len(kinds), []
        for size, kind in zip(np.frombuffer(data, np.uint64, len(kinds)).tolist(), kinds):
            arrays.append(np.frombuffer(data, kind, size, at))
            at += arrays[-1].nbytes
        return cls(arrays[0], arrays[1 : 1 + WORDS], arrays[1 + WORDS : -1], arrays[-1])


def _summed(paths: np.ndarray, weights: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct paths in order with their summed weights."""
    span = n_words + 1
    first, second = (paths[:, k].astype(np.int64) * span + paths[:, k + 1] for k in (0, 2))
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    heads = np.flatnonzero(np.concatenate(([True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])))) if len(order) else order
    return paths[order[heads]], np.add.reduceat(weights[order], heads) if len(heads) else weights


def united(transducers: list[CountTransducer]) -> CountTransducer:
    """The union of transducers; weights of equal paths are added up."""
    words, place = np.unique(np.concatenate([t.words for t in transducers]), return_inverse=True)
    ends = np.cumsum([0, *(len(t.words) for t in transducers)])
    # Place 0 stays the early end.
    moved = [np.append(0, place[a:b] + 1).astype(np.int32)[t.paths()] for t, a, b in zip(transducers, ends, ends[1:])]
    paths, weights = _summed(np.concatenate(moved), np.concatenate([t.weights for t in transducers]), len(words))
    return CountTransducer.of_sorted(words, paths, weights)


def frequent_paths(transducer: CountTransducer, min_count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length from two words on: the frequent paths as words, and their weights."""
    paths = transducer.paths()
    for length in range(2, WORDS + 1):
        if not len(paths):
            return
        new = np.concatenate(([True], (paths[1:, :length] != paths[:-1, :length]).any(axis=1)))
        heads = np.flatnonzero(new)
        total = np.add.reduceat(transducer.weights, heads)
        keep = (total >= min_count) & (paths[heads, length - 1] > 0)
        yield transducer.words[paths[heads[keep], :length].astype(np.int64) - 1], total[keep]


def _words(texts: TextBatch, langs: list[str]) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray, np.ndarray]:
    """Every word, the text it is in, its hash with the text's language, and whether the next word is in its piece."""
    data = texts.bytes
    texts.bytes = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    breaks = BREAKS[data]
    inside = ~(breaks | BLANKS[data])
    starts, ends = texts.spans(inside)
    words = texts.encoded(inside, ends - starts)
    text = np.searchsorted(texts.offsets, starts, side="right") - 1
    of_text = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "big") for x in langs], dtype=np.uint64)
    hashes = mixed(SpanHashes(texts.bytes).of(starts, ends) + of_text[text])
    before = np.concatenate(([0], np.cumsum(breaks)))
    joined = (text[1:] == text[:-1]) & (before[starts[1:]] == before[ends[:-1]])
    return words, text, hashes, np.append(joined, np.zeros(min(1, len(starts)), bool))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for part, texts in pieces(batches, max_bytes=SHARD_BYTES):
        langs = part.column("lang").to_pylist()
        found = _words(texts, langs)
        if len(found[0]):
            yield langs, *found


def count_words(docs: DataFrame) -> DataFrame:
    """(hash, lang, word, f): how often each word occurs in each language."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, words, text, hashes, _ in _shards(batches):
            known, firsts, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_pydict({
                "hash": known.view(np.int64), "lang": pa.array([langs[k] for k in text[firsts].tolist()], pa.string()),
                "word": words.take(pa.array(firsts)).dictionary_decode().cast(pa.string()), "n": n.astype(np.int64),
            })

    found = docs.mapInArrow(rows, "hash long, lang string, word string, n long")
    return found.groupBy("hash", "lang", "word").agg(F.sum("n").alias("f"))


def _joined(hashes: np.ndarray, joined: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words pass the filter of frequent words, and which do so with the next one of their piece."""
    often = may_hold(words, hashes)
    return often, joined & often & np.append(often[1:], False)


def _pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mixed(first + mixed(second))


def count_pairs(docs: DataFrame, words: np.ndarray) -> DataFrame:
    """(hash, f): how often pairs of frequent words occur, by the last 32 bits of their hash.

    Pairs that share those bits are counted together, so no count is too small.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, hashes, joined in _shards(batches):
            starts = np.flatnonzero(_joined(hashes, joined, words)[1])
            known, n = np.unique(_pairs(hashes[starts], hashes[starts + 1]).astype(np.uint32), return_counts=True)
            yield pa.RecordBatch.from_pydict({"hash": known.view(np.int32), "n": n.astype(np.int64)})

    return docs.mapInArrow(rows, "hash int, n long").groupBy("hash").agg(F.sum("n").alias("f"))


def count_windows(docs: DataFrame, frequent: np.ndarray, pairs: np.ndarray, ranges: int) -> DataFrame:
    """(range, transducer): what each shard counts, by ranges of prefixes.

    ``frequent`` and ``pairs`` are the filters of frequent words and of frequent pairs.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, hashes, joined in _shards(batches):
            often, joined = _joined(hashes, joined, frequent)
            starts = np.flatnonzero(joined)
            joined[starts] = may_hold(pairs, _pairs(hashes[starts], hashes[starts + 1]))
            known, place = np.unique(hashes[often], return_inverse=True)
            word = np.zeros(len(hashes) + WORDS, np.int32)
            word[: len(hashes)][often] = place + 1
            starts = np.flatnonzero(joined)  # single words are counted already
            paths, on = [word[starts]], np.ones(len(starts), bool)
            for k in range(1, WORDS):
                on = on & np.append(joined, np.zeros(WORDS, bool))[starts + k - 1]
                paths.append(np.where(on, word[starts + k], 0))
            paths, weights = _summed(np.stack(paths, axis=1), np.ones(len(starts), np.int64), len(known))
            own = (_pairs(known[paths[:, 0] - 1], known[paths[:, 1] - 1]) % np.uint64(ranges)).astype(np.int64)
            order = np.argsort(own, kind="stable")
            bounds = np.searchsorted(own[order], np.arange(ranges + 1))
            for k in np.flatnonzero(np.diff(bounds)):
                few = order[bounds[k] : bounds[k + 1]]
                used, renamed = np.unique(paths[few], return_inverse=True)
                ends_early = int(used[0] == 0)
                renamed = renamed.reshape(-1, WORDS) + 1 - ends_early
                transducer = CountTransducer.of_sorted(known[used[ends_early:] - 1], renamed, weights[few])
                yield pa.RecordBatch.from_pydict({"range": pa.array([k], pa.int32()), "transducer": pa.array([transducer.packed()], pa.binary())})

    return docs.mapInArrow(rows, "range int, transducer binary")


def _frequent(shards: DataFrame, min_count: int) -> DataFrame:
    """(path, f): the frequent phrases of two and more words, as arrays of word hashes, from the united ranges."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(transducers: list[CountTransducer]) -> Iterator[pa.RecordBatch]:
            if transducers:
                for words, weights in frequent_paths(united(transducers), min_count):
                    ends = pa.array(np.arange(len(words) + 1, dtype=np.int32) * words.shape[1])
                    paths = pa.ListArray.from_arrays(ends, pa.array(words.ravel().view(np.int64)))
                    yield pa.RecordBatch.from_pydict({"path": paths, "f": pa.array(weights.astype(np.int64))})

        now, held, size, least = None, [], 0, 0
        for batch in batches:
            for own, packed in zip(batch.column("range").to_pylist(), batch.column("transducer")):
                if own != now:
                    yield from found(held)
                    now, held, size, least = own, [], 0, 0
                held.append(CountTransducer.unpacked(packed.as_py()))
                size += len(held[-1].weights)
                if size > max(4 * least, 1 << 21):  # unite on the way, so that equal paths don't pile up
                    held = [united(held)]
                    size = least = len(held[0].weights)
        yield from found(held)

    sorted_ranges = shards.repartition("range").sortWithinPartitions("range")
    return sorted_ranges.mapInArrow(rows, "path array<long>, f long")


def mine_phrases(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The best ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    ``docs`` has text and lang.  ASCII letters are lower-cased.  Punctuation and line
    ends cut texts into pieces, spaces and tabs those into words.  ``a`` counts the
    phrase, ``l`` and ``r`` its parts at the cut that scores lowest, ``n`` all words of
    the language.  The score is two million times a / (l + r), rounded down.  Phrases
    that mostly occur within a longer one are left out.  Null texts count as empty,
    a null language as ``und``.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit(UNKNOWN_LANG)).alias("lang"))
    words = written(count_words(docs), "phrase-words")
    frequent = words.where(F.col("f") >= min_count)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    often = filter_of(frequent)
    pairs = filter_of(count_pairs(docs, often).where(F.col("f") >= min_count))
    shards = count_windows(docs, often, pairs, -(-size // RANGE_BYTES) or 1)
    phrases = written(_frequent(shards, min_count), "phrase-counts")

    counts = phrases.unionByName(frequent.select(F.array("hash").alias("path"), "f"))
    cuts = phrases.select("path", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size("path") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.slice("path", 1, F.col("k")), "right": F.slice("path", F.col("k") + 1, F.size("path") - F.col("k"))})
    cuts = cuts.join(counts.select(F.col("path").alias("left"), F.col("f").alias("l")), "left")
    cuts = cuts.join(counts.select(F.col("path").alias("right"), F.col("f").alias("r")), "right")
    # Decimals, as the products may pass 64 bits.
    score = F.expr("(CAST(a AS DECIMAL(20, 0)) * 2000000) DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    scored = cuts.groupBy("path", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    longer = phrases.where(F.size("path") > 2).select("path", F.col("f").alias("longer"))
    inner = longer.select("path", "longer", F.explode(F.sequence(F.lit(2), F.size("path") - 1)).alias("length"))
    inner = inner.select("path", "longer", "length", F.explode(F.sequence(F.lit(1), F.size("path") - F.col("length") + 1)).alias("start"))
    held = inner.groupBy(F.slice("path", F.col("start"), F.col("length")).alias("path")).agg(F.max("longer").alias("longer"))
    mostly_held = F.expr(f"CAST(longer AS DECIMAL(20, 0)) * 100 >= CAST(a AS DECIMAL(20, 0)) * {HELD_PERCENT}")
    own = scored.join(held, "path", "left").where(~F.coalesce(mostly_held, F.lit(False)))

    spelled = own.select("path", "a", "cut", F.posexplode("path").alias("at", "hash")).join(words.select("hash", "lang", "word"), "hash")
    spelled = spelled.groupBy("path", "a", "cut", "lang").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("at", "word")))["word"], " ").alias("phrase")
    )
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = spelled.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def phrases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 best phrases of each language in the documents."""
    return mine_phrases(spark.read.parquet(table_path(tables_dir, "documents")))
