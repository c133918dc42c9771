"""Benchmark decontamination by suffix arrays over training shards.

Each task turns its documents into word codes and sorts their suffixes, shard by
shard. Every suffix of every benchmark item is then found in that array by binary
search, which gives all places where the item occurs word for word. Suffixes that
no item can match (their first words never follow each other in the benchmark)
are left out before sorting.

The benchmark is sent to the executors in blocks of bounded size. Documents are
never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 10
SHARD_WORDS = 1_000_000
BLOCK_CHARS = 16_000_000

#: Keeps digits, letters and all bytes of non-ASCII characters; A-Z are lower-cased.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def item_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORDS).split()


class Block:
    """The suffixes of some benchmark items, cut to the window, as search keys."""

    def __init__(self, items: list[tuple[object, bytes | None]], window: int):
        self.window, self.codes = window, {}
        starts: dict[tuple[int, ...], set] = defaultdict(set)
        for item, text in items:
            words = [self.codes.setdefault(w, len(self.codes) + 1) for w in item_words(text)]
            for at in range(max(1, len(words) - window + 1) if words else 0):
                starts[tuple(words[at: at + window])].add(item)
        self.by_size = {
            size: (keys := sorted(k for k in starts if len(k) == size), [sorted(starts[k], key=str) for k in keys])
            for size in {len(k) for k in starts}}
        pairs = {(k[i] << 32) | k[i + 1] for k in starts for i in range(len(k) - 1)}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.single = np.zeros(len(self.codes) + 1, bool)
        self.single[[k[0] for k in starts if len(k) == 1]] = True

    def starts(self, codes: np.ndarray) -> np.ndarray:
        """Positions whose suffix can match: the first two words follow each other in some item."""
        follow = (codes[:-1].astype(np.int64) << 32) | codes[1:]
        known = np.flatnonzero((codes[:-1] > 0) & (codes[1:] > 0))
        fits = self.single[codes]
        if len(self.pairs) and len(known):
            at = np.minimum(np.searchsorted(self.pairs, follow[known]), len(self.pairs) - 1)
            linked = np.zeros(len(codes) + 1, bool)
            linked[known[self.pairs[at] == follow[known]]] = True
            if not any(size < min(3, self.window) for size in self.by_size):
                linked[:-1] &= linked[1:]
            fits |= linked[:-1]
        return np.flatnonzero(fits)

    def matches(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, int, list]]:
        """For each distinct window that occurs: its positions, its size and its items."""
        at = self.starts(codes)
        padded = np.concatenate((codes, np.zeros(self.window, codes.dtype))).astype(">i4")
        view = np.lib.stride_tricks.sliding_window_view(padded, self.window)
        suffixes = np.ascontiguousarray(view[at]).view(f"S{4 * self.window}").ravel()
        order = np.argsort(suffixes, kind="stable")
        array, at = suffixes[order], at[order]
        for size, (keys, items) in self.by_size.items():
            low = np.zeros((len(keys), self.window), ">i4")
            low[:, :size] = keys
            high = low.copy()
            high[:, size:] = 0x7FFFFFFF
            first = np.searchsorted(array, low.view(f"S{4 * self.window}").ravel(), "left")
            last = np.searchsorted(array, high.view(f"S{4 * self.window}").ravel(), "right")
            for k in np.flatnonzero(last > first):
                yield at[first[k]: last[k]], size, items[k]


def _found(shard: list[np.ndarray], block: Block) -> list[tuple[list[tuple[int, int]], set]]:
    """For each document of a shard: matched stretches (first word, words) and the items found."""
    ends = np.cumsum([len(x) + 1 for x in shard])
    codes = np.concatenate([np.append(x, 0) for x in shard]).astype(np.int32)
    change, items = np.zeros(len(codes) + 1, np.int32), [set() for _ in shard]
    for positions, size, names in block.matches(codes):
        np.add.at(change, positions, 1)
        np.add.at(change, positions + size, -1)
        for doc in np.unique(np.searchsorted(ends, positions, "right")):
            items[doc].update(names)
    hit = np.concatenate(([0], (np.cumsum(change[:-1]) > 0).astype(np.int8), [0]))
    first, last = np.flatnonzero(np.diff(hit) == 1), np.flatnonzero(np.diff(hit) == -1)
    stretches: list[list[tuple[int, int]]] = [[] for _ in shard]
    for doc, a, b in zip(np.searchsorted(ends, first, "right").tolist(), first.tolist(), last.tolist()):
        stretches[doc].append((a - int(ends[doc] - len(shard[doc]) - 1), b - a))
    return list(zip(stretches, items))


_MATCH = pa.struct([("start", pa.int64()), ("words", pa.int64())])


def _search(batches: Iterator[pa.RecordBatch], block: Block, item_type: pa.DataType, kept: list[str]) -> Iterator[pa.RecordBatch]:
    def output(batch: pa.RecordBatch, shard: list[np.ndarray]) -> pa.RecordBatch:
        found = _found(shard, block)
        new = [pa.array([len(x) for x in shard], pa.int64()),
               pa.array([[{"start": a, "words": n} for a, n in s] for s, _ in found], pa.list_(_MATCH)),
               pa.array([sorted(i, key=str) for _, i in found], pa.list_(item_type))]
        return pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *new], [*kept, "n_words", "block_matches", "block_items"])

    for batch in batches:
        shard, words, began = [], 0, 0
        for k, text in enumerate(batch["text"].cast(pa.binary())):
            found = item_words(text.as_py())
            shard.append(np.fromiter(map(block.codes.get, found, repeat(0)), np.int32, len(found)))
            words += len(found)
            if words >= SHARD_WORDS:
                yield output(batch.slice(began, k + 1 - began), shard)
                shard, words, began = [], 0, k + 1
        if shard:
            yield output(batch.slice(began), shard)


def verbatim_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where documents repeat benchmark items word for word.

    ``docs`` has doc_id and text, ``benchmark`` has item_id and text. Words are
    runs of digits, letters and non-ASCII characters, with A-Z lower-cased. A
    match is ``window`` consecutive words of an item, or the whole of an item
    with fewer words. Returns for each row of ``docs``:
    doc_id, text_hash (XXH64), n_words, matches
    (stretches of matched words: start, words; stretches of one block of items
    may overlap those of another), and items (ids of matched items, sorted as
    text). A document without text or words has no matches, an item without
    words matches nothing, and items without an id match but are not named.
    """
    spark = docs.sparkSession
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(chars // BLOCK_CHARS) + 1
    out = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    kind = benchmark.schema["item_id"].dataType
    for k in range(blocks):
        rows = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).select("item_id", F.encode("text", "utf-8").alias("text"))
        items = spark.sparkContext.broadcast([(r[0], None if r[1] is None else bytes(r[1])) for r in rows.collect()])
        item_type = rows.limit(0).toArrow().schema.field("item_id").type

        kept = {c: t for c, t in out.dtypes if c != "n_words" and (c != "text" or k < blocks - 1)}

        def search(batches, items=items, item_type=item_type, kept=tuple(kept)):
            return _search(batches, Block(items.value, window), item_type, list(kept))

        out = out.mapInArrow(search, ", ".join(
            [*(f"{c} {t}" for c, t in kept.items()), "n_words long", "block_matches array<struct<start: long, words: long>>", f"block_items array<{kind.simpleString()}>"]))
        gathered = [("matches", "block_matches"), ("items", "block_items")]
        out = out.select(*[c for c in out.columns if c not in ("matches", "items", "block_matches", "block_items")],
                         *[F.col(b).alias(a) if k == 0 else F.concat(a, b).alias(a) for a, b in gathered])
    return out.withColumn("items", F.array_sort(F.array_distinct(F.filter(
        F.transform("items", lambda x: x.cast("string")), lambda x: x.isNotNull()))))


def matched_words(matches) -> F.Column:
    """How many words the stretches cover, overlaps counted once."""
    step = lambda seen, m: F.struct(
        (seen["n"] + F.greatest(F.lit(0), m["start"] + m["words"] - F.greatest(seen["end"], m["start"]))).cast("long").alias("n"),
        F.greatest(seen["end"], m["start"] + m["words"]).cast("long").alias("end"))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(F.sort_array(matches), start, step, lambda seen: seen["n"])


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: how much of it repeats the benchmark, and which items.

    items_sha256 is the SHA-256, in hexadecimal, of the matched item ids joined by commas.
    """
    found = verbatim_matches(docs, benchmark, window)
    return found.select(
        "doc_id", "n_words", matched_words("matches").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
    ).withColumn("contaminated", F.col("n_hit") > 0)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the rows whose text repeats a benchmark window."""
    bad = verbatim_matches(docs, benchmark, window).filter(F.size("matches") > 0).select("text_hash").distinct()
    return docs.join(bad, F.xxhash64(docs["text"]) == bad["text_hash"], "left_anti")
