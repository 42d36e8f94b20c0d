"""Removing passages that occur more than once, byte for byte.

A byte goes if it lies in a window of ``length`` bytes that also starts anywhere
else in the corpus, in the same document or another.  Overlapping windows count,
and windows are judged on the input, not on what is left after other removals.

The windows are sorted only as far as ``length`` bytes, by digits, most
significant first, and only groups that still hold two or more windows go on to
the next digit:

1. The first digit of a window is its *anchor*: the ``anchor_length``-byte string
   in it with the smallest hash.  Equal windows have equal anchors at equal
   places.  Neighbouring windows share their anchor, so one row stands for some
   fifty windows.  Anchors that occur once end here.
2. The second digit is all text that the windows of an anchor cover.  Where two
   anchors agree in it, all their windows are repeated.
3. What is left are anchors whose surroundings differ, at the edges of repeated
   passages.  Their windows are taken in blocks of 16 neighbours.  The third digit
   is the text that all windows of a block share.
4. The last digit are the bytes around that text, where blocks still differ.

Groups equal after the last digit are exactly the repeated windows.  Strings are
compared by 64-bit hashes, the later digits within the groups of the earlier.
Every step groups and joins by hash; no group is gathered in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lessonlens.llm.storage import written
from lessonlens.llm.text_batches import PIECE_BYTES, SpanHashes, TextBatch, mixed, pieces
from lessonlens.sources.tables import table_path

LENGTH = 200
ANCHOR_LENGTH = 100

#: Neighbouring windows that are compared together at first.
BLOCK = 16

#: A document is known by its id and a 64-bit hash of its text: ids may be null or repeated.
KEY = "doc_id long, text_hash long"


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), text.alias("text"))


def _windows_in_texts(texts: TextBatch, length: int) -> np.ndarray:
    """Starts of the windows that lie within one text."""
    starts, ends = texts.offsets[:-1], texts.offsets[1:] - length + 1
    long_enough = ends > starts
    step = np.zeros(len(texts.bytes) + 1, dtype=np.int32)
    step[starts[long_enough]] += 1
    np.subtract.at(step, ends[long_enough], 1)
    return np.flatnonzero(np.cumsum(step[:-1]))


def _smallest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: done - width], values[width - done :]) if done < width else values


def find_anchors(texts: TextBatch, length: int, anchor_length: int) -> tuple[np.ndarray, ...]:
    """(text, anchor, cover, first, windows, lead): one entry for each run of windows with one anchor.

    ``first`` is the run's first window, counted from the start of its text,
    ``anchor`` the hash of the anchor, which begins ``lead`` bytes later, and
    ``cover`` the hash of all text in the run.
    """
    if len(texts.bytes) < length:
        return (np.zeros(0, np.int64),) * 6
    hashes = SpanHashes(texts.bytes)
    strings = hashes.of_windows(anchor_length)
    # The low bits carry the place, so that the smallest value also names the first place that has it.
    low = np.uint64(2 ** len(strings).bit_length() - 1)
    placed = (strings & ~low) | np.arange(len(strings), dtype=np.uint64)
    place = (_smallest_in_window(placed, length - anchor_length + 1) & low).astype(np.int64)
    windows = _windows_in_texts(texts, length)
    place = place[windows]
    heads = np.flatnonzero(np.diff(place, prepend=-1))
    first, anchor = windows[heads], place[heads]
    count = np.diff(np.append(heads, len(windows)))
    cover = mixed(hashes.of(first, first + count - 1 + length) + (anchor - first).astype(np.uint64))
    text = np.searchsorted(texts.offsets, first, side="right") - 1
    return text, strings[anchor].view(np.int64), cover.view(np.int64), first - texts.offsets[text], count, anchor - first


def _anchor_rows(docs: DataFrame, length: int, anchor_length: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in pieces(batches):
            text, *found = find_anchors(texts, length, anchor_length)
            keys = [part.column(name).take(pa.array(text)) for name in ("doc_id", "text_hash")]
            yield pa.RecordBatch.from_arrays(
                [*keys, *map(pa.array, found)], ["doc_id", "text_hash", "anchor", "cover", "first", "windows", "lead"]
            )

    return docs.mapInArrow(rows, f"{KEY}, anchor long, cover long, first long, windows long, lead long")


def _compressed(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns with the document's key (``__id``, ``__hash``) and its text as ``__text``, compressed for the way."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor().compress
        for part, _ in pieces(batches):
            packed = [None if t is None else pack(t) for t in part.column("text").cast(pa.binary()).to_pylist()]
            names = [*columns, "__id", "__hash"]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), pa.array(packed, pa.binary())], [*names, "__text"])

    own = docs.select(*columns, F.col("doc_id").cast("long").alias("__id"), F.xxhash64("text").alias("__hash"), "text")
    kept = [f for f in own.schema.fields if f.name != "text"]
    return own.select(*(f.name for f in kept), "text").mapInArrow(rows, T.StructType([*kept, T.StructField("__text", T.BinaryType())]))


def _with_lists(docs: DataFrame, columns: list[str], found: DataFrame, fields: list[str]) -> DataFrame:
    """Documents with what was found in them, as a list ``__found`` (null if nothing).

    Equal rows find the same, which is listed once, so a list is no longer than the text.
    """
    lists = found.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct(*fields)).alias("__found"))
    lists = lists.select(F.col("doc_id").alias("__of"), F.col("text_hash").alias("__of_hash"), "__found")
    left = _compressed(docs, columns)
    return left.join(lists, F.col("__id").eqNullSafe(F.col("__of")) & (F.col("__hash") == F.col("__of_hash")), "left").drop("__of", "__of_hash")


def _texts(packed: pa.Array) -> list[bytes | None]:
    unpack = zstandard.ZstdDecompressor().decompress
    return [None if p is None else unpack(p) for p in packed.to_pylist()]


def _blocks(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """The windows of the runs in blocks, aligned to the anchor.

    Window i of a block (``low`` to ``high`` are there) starts i bytes before
    ``place``.  ``core`` is the hash of the text that all windows of a full block
    share, ``margin`` has the bytes on either side: window i covers those from
    ``BLOCK - 1 - i`` on, as many as one side has.
    """
    side = BLOCK - 1

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _ in pieces(batches, "__text", PIECE_BYTES // 4):
            texts = TextBatch(pa.array(_texts(part.column("__text")), pa.large_binary()))
            lists = part.column("__found")
            text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            run = {name: lists.flatten().field(k).to_numpy(zero_copy_only=False) for k, name in enumerate(("anchor", "first", "windows", "lead", "alone"))}
            nearest = run["lead"] - run["windows"] + 1
            blocks = run["lead"] // BLOCK - nearest // BLOCK + 1
            at = np.repeat(np.arange(len(text)), blocks)
            block = nearest[at] // BLOCK + np.arange(len(at)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            place = run["first"][at] + run["lead"][at] - BLOCK * block
            begin = texts.offsets[text[at]] + place
            around = np.concatenate([np.arange(-side, 0), np.arange(length - side, length)])
            margin = texts.bytes[np.clip(begin[:, None] + around, 0, len(texts.bytes) - 1)] if len(at) else np.zeros((0, 2 * side), np.uint8)
            ends = pa.py_buffer(np.arange(len(at) + 1, dtype=np.int32) * 2 * side)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("__id").take(pa.array(text[at])), "text_hash": part.column("__hash").take(pa.array(text[at])),
                "anchor": run["anchor"][at], "block": block, "place": place, "alone": run["alone"][at],
                "low": np.maximum(nearest[at] - BLOCK * block, 0), "high": np.minimum(run["lead"][at] - BLOCK * block, side),
                "core": SpanHashes(texts.bytes).of(begin, begin + length - side).view(np.int64),
                "margin": pa.Array.from_buffers(pa.binary(), len(at), [None, ends, pa.py_buffer(np.ascontiguousarray(margin))]),
            })

    joined = _with_lists(docs, [], runs, ["anchor", "first", "windows", "lead", "alone"]).where("__found IS NOT NULL")
    return joined.mapInArrow(
        rows, f"{KEY}, anchor long, block long, place long, alone boolean, low long, high long, core long, margin binary"
    )


def _repeated_in_blocks(blocks: DataFrame) -> DataFrame:
    """The repeated windows of those runs that stand alone: (doc_id, text_hash, first, windows)."""
    side = BLOCK - 1
    key = ["anchor", "block", "core"]
    full = (F.col("low") == 0) & (F.col("high") == side)
    margin = F.when(full, F.xxhash64("margin"))
    groups = blocks.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"), F.count(margin).alias("n_full"), F.min(margin).alias("one"), F.max(margin).alias("other")
    ).where("n > 1")
    met = written(blocks.join(groups.select(*key, F.expr("n = n_full AND one = other").alias("same")), key), "passage-edges")
    whole = met.where("same AND alone").select("doc_id", "text_hash", (F.col("place") - side).alias("first"), F.lit(BLOCK).alias("windows"))

    window = F.explode(F.sequence("low", "high")).alias("i")
    rest = met.where("NOT same").select("*", window)
    rest = rest.withColumn("window", F.xxhash64("block", "core", "i", F.substring(F.col("margin"), (F.lit(BLOCK) - F.col("i")).cast("int"), F.lit(side))))
    shared = rest.groupBy("anchor", "window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor", "window")
    single = rest.where("alone").join(shared, ["anchor", "window"])
    return whole.unionByName(single.select("doc_id", "text_hash", (F.col("place") - F.col("i")).alias("first"), F.lit(1).alias("windows")))


def repeated_spans(docs: DataFrame, length: int = LENGTH, anchor_length: int = ANCHOR_LENGTH) -> DataFrame:
    """The repeated windows, runs of neighbours together: (doc_id, text_hash, start, end), in bytes.

    Spans of one document may overlap.  Null and empty texts have none.
    """
    keyed = _keyed(docs)
    anchors = _anchor_rows(keyed, length, anchor_length)
    again = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    candidates = written(anchors.join(again, "anchor"), "repeated-anchors")

    covers = candidates.groupBy("anchor", "cover").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("doc_id", "text_hash", "first", "windows", "lead")).alias("one"),
    )
    covers = written(covers, "anchor-covers")
    mixed_anchors = covers.groupBy("anchor").agg(F.count(F.lit(1)).alias("covers")).where("covers > 1").select("anchor")
    whole = candidates.join(covers.where("n > 1").select("anchor", "cover"), ["anchor", "cover"])

    runs = covers.join(mixed_anchors, "anchor").select("anchor", "one.*", (F.col("n") == 1).alias("alone"))
    # The windows of a cover that occurs twice are all repeated already.
    partial = _repeated_in_blocks(written(_blocks(docs, runs, length), "passage-blocks"))
    found = whole.select("doc_id", "text_hash", "first", "windows").unionByName(partial)
    return found.select("doc_id", "text_hash", F.col("first").alias("start"), (F.col("first") + F.col("windows") - 1 + length).alias("end"))


def _merged(spans: list[dict]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _cut(docs: DataFrame, spans: DataFrame, outcome: Callable[[list], dict[str, pa.Array]], added: list[T.StructField]) -> DataFrame:
    """Join documents with their spans and replace or add the columns that ``outcome`` makes of (text, gaps) pairs."""
    names = [f.name for f in added]
    own = docs.select(*(c for c in docs.columns if c not in (*names, "text")))
    others = own.columns

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _ in pieces(batches, "__text", PIECE_BYTES // 4):
            gaps = [_merged(s or []) for s in part.column("__found").to_pylist()]
            found = outcome(list(zip(_texts(part.column("__text")), gaps)))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), *(found[n] for n in names)], [*others, *names])

    joined = _with_lists(docs, others, spans, ["start", "end"])
    return joined.mapInArrow(rows, T.StructType([*own.schema.fields, *added]))


def _kept(text: bytes | None, gaps: list[tuple[int, int]]) -> bytes:
    text = text or b""
    edges = [0, *(x for gap in gaps for x in gap), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def remove_repeated(docs: DataFrame, length: int = LENGTH, anchor_length: int = ANCHOR_LENGTH) -> DataFrame:
    """What is left of each document without its repeated passages.

    Puts ``kept`` (the bytes left over, as binary) in place of ``text``, and adds ``n_bytes``, ``n_removed``
    and ``n_spans`` (maximal removed runs); other columns stay as they are.  A
    null text counts as empty.  A row that is there twice is its own repetition.
    """

    def outcome(found: list) -> dict[str, pa.Array]:
        kept, sizes = [_kept(*f) for f in found], [len(text or b"") for text, _ in found]
        return {
            "kept": pa.array(kept, pa.binary()),
            "n_bytes": pa.array(sizes, pa.int64()),
            "n_removed": pa.array([n - len(k) for n, k in zip(sizes, kept)], pa.int64()),
            "n_spans": pa.array([len(gaps) for _, gaps in found], pa.int64()),
        }

    counts = [T.StructField(name, T.LongType()) for name in ("n_bytes", "n_removed", "n_spans")]
    return _cut(docs, repeated_spans(docs, length, anchor_length), outcome, [T.StructField("kept", T.BinaryType()), *counts])


def without_repeated(docs: DataFrame, length: int = LENGTH, anchor_length: int = ANCHOR_LENGTH) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; a character that a cut goes through is dropped."""

    def outcome(found: list) -> dict[str, pa.Array]:
        return {"text": pa.array([None if t is None else _kept(t, gaps).decode("utf-8", "ignore") for t, gaps in found], pa.string())}

    cleaned = _cut(docs, repeated_spans(docs, length, anchor_length), outcome, [T.StructField("text", T.StringType())])
    return cleaned.select(*docs.columns)


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated 200-byte passages does to each document, with a digest of what is left."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return remove_repeated(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
