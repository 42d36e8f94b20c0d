"""Packing tokenised documents into training sequences of fixed length.

Pieces are packed best-fit decreasing within partitions of bounded size.  Lower
bounds from dual-feasible functions certify how few sequences each partition
needs.  Partitions that use more than their bound put their least filled
sequences together with those of others, are dealt out anew and packed again, as
long as that saves sequences.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lessonlens.llm.storage import written
from lessonlens.llm.text_batches import pieces
from lessonlens.sources.tables import table_path

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
#: Pieces that one task packs at a time.
PARTITION_PIECES = 50_000
ROUNDS = 4

#: How byte-level BPE cuts text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def _encoding(folder: str):
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as described:
        special = {token["content"]: token["id"] for token in json.load(described)["added_tokens"]}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


@cache
def _slow_encoding(folder: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def token_ids(text: str, folder: str) -> np.ndarray:
    """The ids of a text's tokens.

    The fast tokenizer gives up on very long white space; the slower one, with the
    same vocabulary, then takes its place.
    """
    try:
        return _encoding(folder).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(_slow_encoding(folder).encode(text, add_special_tokens=False).ids, dtype="<u4")


def cut_documents(docs: DataFrame, tokenizer_dir: str, length: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN) -> DataFrame:
    """Tokenise documents and cut those longer than a sequence.

    Returns (doc_id, piece, start, length, ids) with the token ids of each piece
    as little-endian 32-bit numbers.  A special token of the vocabulary that
    stands in a text gets its own id.  Every document ends with ``end_token``; a
    null text is that token alone.  All pieces but the first of a document are
    full sequences.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _ in pieces(batches):
            out: tuple[list, ...] = ([], [], [], [], [])
            for k, text in enumerate(part.column("text").to_pylist()):
                own = np.append(token_ids(text or "", tokenizer_dir), end_token).astype("<u4")
                edges = [0, *range(len(own) % length or length, len(own) + 1, length)]
                for piece, (start, end) in enumerate(pairwise(edges)):
                    for column, value in zip(out, (k, piece, start, end - start, own[start:end].tobytes())):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(out[0], pa.int64())), pa.array(out[1], pa.int32()), *(pa.array(c, pa.int64()) for c in out[2:4]), pa.array(out[4], pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        rows, "doc_id long, piece int, start long, length long, ids binary"
    )


def lower_bound(lengths: np.ndarray, size: int) -> int:
    """Fewest sequences that any packing needs, by dual-feasible functions.

    Such a function gives each length a weight so that no full sequence weighs
    more than 1; the weights of all pieces then add up to a lower bound.
    """
    if not len(lengths):
        return 0
    count = np.bincount(lengths, minlength=size + 1)
    x = np.arange(size + 1)
    bounds = [-(-int(count @ x) // size)]
    for small in np.unique(np.linspace(0, size // 2, 65).astype(int)):  # pieces over half of the room fill a sequence beside small ones
        weight = np.where(x > size - small, size, np.where(x >= small, x, 0))
        bounds.append(-(-int(count @ weight) // size))
    for k in range(1, 21):  # round to multiples of 1 / k
        weight = np.where(x * (k + 1) % size == 0, x * k, (x * (k + 1) // size) * size)
        bounds.append(-(-int(count @ weight) // (k * size)))
    return max(bounds)


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """(sequence, offset) of each piece, and the number of sequences; each goes where it leaves the least room."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(size + 1)]
    open_rooms, used = 0, 0  # bit r: some sequence has exactly r tokens of room
    for k in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[k])
        fitting = open_rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                open_rooms ^= 1 << room
        else:
            room, chosen, used = size, used, used + 1
        sequence[k], offset[k] = chosen, size - room
        if room > need:
            with_room[room - need].append(chosen)
            open_rooms |= 1 << (room - need)
    return sequence, offset, used


def _pack_once(pieces_: DataFrame, size: int, turn: int) -> DataFrame:
    """Pack each partition by itself; ``loose`` marks the sequences that a partition above its bound gives back."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        # One partition holds a bounded number of slim rows.
        filled_batches = [batch for batch in batches if batch.num_rows]
        if not filled_batches:
            return
        table = pa.Table.from_batches(filled_batches)
        lengths = table.column("length").to_numpy()
        sequence, offset, used = best_fit_decreasing(lengths, size)
        filled = np.bincount(sequence, lengths, minlength=used)
        gap = used - lower_bound(lengths, size)
        loose = np.zeros(used, bool)
        if gap > 0:
            loose[np.argsort(filled, kind="stable")[: max(32 * gap, used // 20)]] = True
            loose &= filled < size
        first = (turn << 56) | (TaskContext.get().partitionId() << 28)
        added = {"sequence_id": pa.array(sequence + first), "offset": pa.array(offset), "loose": pa.array(loose[sequence])}
        for name, values in added.items():
            table = table.append_column(name, values)
        yield from table.to_batches()

    added = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()), T.StructField("loose", T.BooleanType())]
    return pieces_.mapInArrow(rows, T.StructType([*pieces_.schema.fields, *added]))


def pack(pieces_: DataFrame, size: int = SEQUENCE_TOKENS, partition_pieces: int = PARTITION_PIECES, rounds: int = ROUNDS) -> DataFrame:
    """Add ``sequence_id`` (any numbers) and ``offset`` to pieces with a ``length`` of 1 to ``size``.

    The pieces of a sequence lie side by side from offset 0.  Other columns
    travel along, so they should be small.  An empty table stays empty.
    """
    own = pieces_.drop("sequence_id", "offset", "loose")
    done, left = None, written(own, "pieces")
    before = None
    for turn in range(rounds):
        n = left.count()
        parts = max(1, -(-n // partition_pieces))
        packed = written(_pack_once(left.repartition(parts), size, turn), "packed")
        loose, sequences = packed.where("loose"), packed.where("loose").select("sequence_id").distinct().count()
        if turn == rounds - 1 or not sequences or parts == 1 or (before is not None and sequences >= before):
            settled, left = packed, None
        else:
            settled, left, before = packed.where("NOT loose"), loose.drop("sequence_id", "offset", "loose"), sequences
        settled = settled.drop("loose")
        done = settled if done is None else done.unionByName(settled)
        if left is None:
            return done
    return done


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Place every piece of every document: (doc_id, piece, start, length, ids_crc32, sequence_id, offset).

    ``ids_crc32`` is a checksum of the piece's token ids.  The tokenizer's
    folder is that of TOKENIZER_DIR by default.
    """
    cut = cut_documents(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return pack(cut.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def pack_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in as few sequences of 1,024 tokens as best-fit packing finds."""
    return pack_documents(spark.read.parquet(table_path(tables_dir, "documents")))
