"""Packing tokenised documents into training sequences of a fixed length.

Whether a packing is good depends only on how many pieces there are of each length,
and there are at most ``capacity`` lengths. So Spark tokenises the documents and
counts lengths, the plan is made from these counts, and Spark then numbers the
pieces of each length and looks up their places. The plan has a few rows per length
however many documents there are.

The plan starts with Martello and Toth's reduction. For a piece, it looks for a set
of at most two partners that is at least as good as any other set that fits beside
it. Such sequences are fixed for good, which shrinks the problem without loss. The
pieces left go, longest first, to the fullest sequence that has room.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.session import cut_lineage

CAPACITY = 2048
END_ID = 0
#: How byte-level BPE vocabularies split texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A kind of sequence: how many there are, and their pieces as (length, how many).
Kind = tuple[int, list[tuple[int, int]]]


# ---------------------------------------------------------------- the plan

def _best_pair(lengths: list[int], left: Counter, room: int) -> tuple[int, int] | None:
    """The two pieces with the largest sum that fits, the longer one first."""
    best, low, high = None, 0, bisect_right(lengths, room) - 1
    while low <= high:
        a, b = lengths[high], lengths[low]
        if a + b > room or (low == high and left[a] < 2):
            high -= 1
            continue
        if best is None or a + b > sum(best):
            best = (a, b)
        low += 1
    return best


def _fitting(lengths: list[int], left: Counter, room: int, most: int) -> list[int]:
    """The smallest pieces that fit together, up to ``most`` of them."""
    out = []
    for length in lengths:
        for _ in range(min(left[length], most - len(out))):
            if sum(out) + length > room:
                return out
            out.append(length)
        if len(out) == most:
            break
    return out


def _partners(length: int, left: Counter, lengths: list[int], capacity: int) -> list[int] | None:
    """Partners for one piece of ``length`` that dominate all others, or None if none are known.

    ``left`` and ``lengths`` (ascending) are the other pieces.
    """
    room = capacity - length
    at = bisect_right(lengths, room)
    if not at:
        return []
    largest = lengths[at - 1]
    if largest == room:
        return [largest]
    many = len(_fitting(lengths, left, room, 3))
    if many == 1:
        return [largest]
    if many > 2:
        return None
    a, b = _best_pair(lengths, left, room)
    if largest >= a + b:
        return [largest]
    # Any pair that fits has one piece of at most b if no two longer ones fit.
    longer = lengths[bisect_right(lengths, b):]
    if a == largest and len(pair := _fitting(longer, left, capacity, 2)) < 2 or a == largest and sum(pair) > room:
        return [a, b]
    return None


def reduce_instance(counts: dict[int, int], capacity: int) -> tuple[list[Kind], Counter]:
    """Fixes sequences that belong to some best packing; returns them and the pieces left."""
    left = Counter({length: n for length, n in counts.items() if n})
    fixed: list[Kind] = []
    for length in sorted(left, reverse=True):
        while left[length]:
            left[length] -= 1
            others = sorted(l for l, n in left.items() if n)
            partners = _partners(length, left, others, capacity)
            left[length] += 1
            if partners is None:
                break
            # The same set stays the best one until one of its lengths runs out.
            group = Counter([length, *partners])
            times = min(left[l] // n for l, n in group.items())
            fixed.append((times, list(group.items())))
            for l, n in group.items():
                left[l] -= times * n
    return fixed, +left


def best_fit(counts: dict[int, int], capacity: int) -> list[Kind]:
    """Best fit, longest pieces first, for all pieces of a length at a time."""
    by_room: dict[int, list[Kind]] = defaultdict(list)
    rooms: list[int] = []

    def put(times: int, pieces: list[tuple[int, int]], room: int) -> None:
        if times:
            if not by_room[room]:
                rooms.insert(bisect_left(rooms, room), room)
            by_room[room].append((times, pieces))

    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                put(n, [], capacity)
                continue
            room = rooms[at]
            times, pieces = by_room[room].pop()
            if not by_room[room]:
                rooms.pop(at)
            each = min(room // length, n)
            filled = min(times, n // each)
            n -= filled * each
            put(times - filled, pieces, room)
            put(filled, [*pieces, (length, each)], room - each * length)
    return [(times, pieces) for kinds in by_room.values() for times, pieces in kinds if pieces]


def places(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces go: rows of (length, first, last, sequence, each, offset).

    Pieces ``first`` to ``last`` (exclusive) of a length lie ``each`` to a sequence,
    from ``offset`` on, the first ones in ``sequence``.
    """
    fixed, left = reduce_instance(counts, capacity)
    used, sequence, rows = Counter(), 0, []
    for times, pieces in fixed + best_fit(left, capacity):
        offset = 0
        for length, each in pieces:
            first = used[length]
            used[length] += times * each
            rows.append((length, first, used[length], sequence, each, offset))
            offset += length * each
        sequence += times
    return rows


# ---------------------------------------------------------------- documents

def token_ids(vocabulary: str) -> dict[bytes, int]:
    """The tokens of a byte-level BPE vocabulary file in the ``tokenizers`` format, without special ones.

    Such files write bytes that don't print as characters from U+0100 on.
    """
    with open(vocabulary, encoding="utf-8") as file:
        content = json.load(file)
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printed]
    byte = {chr(b): b for b in printed} | {chr(0x100 + k): b for k, b in enumerate(others)}
    special = {token["content"] for token in content.get("added_tokens", ())}
    return {bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of each document: doc_id, piece, start, length, ids_crc32, and the place
    among the pieces of that length in its task (``task``, ``nth``).

    A document is its tokens and one end id. Longer ones than ``capacity`` are cut so
    that only the first piece may be shorter. The strings of special tokens are ordinary text.
    """
    # The vocabulary has a fixed size; executors need not have its file.
    vocabulary = docs.sparkSession.sparkContext.broadcast(token_ids(tokenizer))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=vocabulary.value, special_tokens={})
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for at, text in enumerate(batch.column("text")):
                ids = np.array([*encoder.encode_ordinary(text.as_py() or ""), END_ID], "<u4")
                start = 0
                for piece, end in enumerate(range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)):
                    length = end - start
                    rows.append((at, piece, start, length, zlib.crc32(ids[start:end].tobytes()), task, seen[length]))
                    seen[length] += 1
                    start = end
            if rows:
                documents, *columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(documents)), pa.array(columns[0], pa.int32()),
                     *(pa.array(c, pa.int64()) for c in columns[1:])], names)

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, task long, nth long")


def packed(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """``docs(doc_id, text)`` -> the place of every piece: doc_id, piece, start, length,
    ids_crc32, sequence_id, offset.

    ``tokenizer`` is the path of a byte-level BPE vocabulary, see :func:`token_ids`. A null or empty text is a document of one
    end id. Rows that repeat a doc_id are packed each. An empty table gives no rows.
    """
    pieces = cut_lineage(token_pieces(docs, tokenizer, capacity))
    sizes = cut_lineage(pieces.groupBy("task", "length").agg(F.count("*").alias("n")))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # At most one row per length reaches the driver.
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = docs.sparkSession.createDataFrame(
        places(counts, capacity), "size long, first long, last long, sequence long, each long, at long")
    nth = F.col("nth") + F.col("before")
    spot = nth - F.col("first")
    return pieces.join(before, ["task", "length"]).join(
        F.broadcast(plan), (F.col("length") == F.col("size")) & (nth >= F.col("first")) & (nth < F.col("last"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("sequence") + F.floor(spot / F.col("each"))).alias("sequence_id"),
        (F.col("at") + spot % F.col("each") * F.col("length")).alias("offset"))
