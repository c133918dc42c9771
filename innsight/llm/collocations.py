"""Phrases whose words stand together more often than chance, from a graph of word pairs.

The graph is a weighted de Bruijn graph. Its nodes are pairs of neighbouring words and
its edges are triples, which lead from their first two words to their last two. Only
triples are counted over the corpus: a pair occurs as often as its edges leave it, plus
as often as a piece of text ends with it.

Nodes that always follow each other form a run, which is compacted to its ends by pointer
jumping. All pairs of a run belong to longer phrases that are just as frequent, so only
pairs outside runs are compared with the triples around them.

Counts of single words are taken first. A phrase is at most as frequent as its words, so
rare words are left out of the graph and end its paths. Tasks know the other words from a
filter of fixed size; a rare word that it lets through costs work but changes nothing.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.session import cut_lineage, release

LEAST, SHARE, TOP = 10, 50, 2000
SCALE = 1_000_000
UNKNOWN = "und"

FILTER_BITS = 1 << 26
#: Tasks sum up this many words at a time.
BLOCK_WORDS = 1 << 21
ROWS = 1 << 16

#: A-Z in lower case, end marks and line ends as line feeds, tabs as spaces.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else 10 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b for b in range(256))
_END, _RARE = 0, 1


def _tokens(text: bytes) -> list[bytes]:
    """Words and, as line feeds, the ends of pieces; with empty ones between."""
    return text.translate(_FOLD).replace(b"\n", b" \n ").split(b" ")


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    return zip(batch.column("lang").to_pylist(), (text.as_py() or b"" for text in batch.column("text")))


def _batches(columns: list[pa.Array], names: list[str]) -> Iterator[pa.RecordBatch]:
    whole = pa.RecordBatch.from_arrays(columns, names)
    for start in range(0, len(whole), ROWS):
        yield whole.slice(start, ROWS)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter] = defaultdict(Counter)

    def flushed() -> Iterator[pa.RecordBatch]:
        for lang, words in counts.items():
            words.pop(b"", None), words.pop(b"\n", None)
            yield from _batches([pa.array([lang] * len(words), pa.string()), pa.array(list(words), pa.binary()).cast(pa.string()),
                                 pa.array(list(words.values()), pa.int64())], ["lang", "word", "n"])
        counts.clear()

    for batch in batches:
        for lang, text in _texts(batch):
            counts[lang].update(_tokens(text))
        if sum(map(len, counts.values())) > BLOCK_WORDS // 4:
            yield from flushed()
    yield from flushed()


class _Codes(dict):
    """Numbers for the words of one language that pass the filter."""

    def __init__(self, lang: str, known: np.ndarray):
        super().__init__({b"\n": _END})
        self.salt, self.known, self.words = zlib.crc32(f"{lang}\t".encode()), known, [None, None]

    def __missing__(self, word: bytes) -> int:
        bit = zlib.crc32(word, self.salt) % FILTER_BITS
        code = _RARE
        if self.known[bit >> 3] >> (bit & 7) & 1:
            code = len(self.words)
            self.words.append(word)
        self[word] = code
        return code


def _triples(lang: str, codes: _Codes, parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Counts of the triples that start at each word; a part is null from the end of a path on."""
    first = np.concatenate([*parts, np.zeros(2, np.int64)])
    second, third = first[1:-1], first[2:]
    first = first[:-2]
    second = np.where(second > _RARE, second, 0)
    third = np.where((second > 0) & (third > _RARE), third, 0)
    keys, n = np.unique(((first << 42) | (second << 21) | third)[(first > _RARE) & (second > 0)], return_counts=True)
    words = pa.array(codes.words, pa.binary()).cast(pa.string())
    places = [keys >> 42, keys >> 21 & 0x1FFFFF, keys & 0x1FFFFF]
    for start in range(0, len(keys), ROWS):
        part = slice(start, start + ROWS)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(keys[part]), pa.string()), *(words.take(pa.array(p[part])) for p in places), pa.array(n[part])],
            ["lang", "w1", "w2", "w3", "n"])


def _word_filter(words: DataFrame) -> np.ndarray:
    """A bit for the checksum of each word, FILTER_BITS in all."""
    bit = F.crc32(F.concat_ws("\t", "lang", "word")) % FILTER_BITS + 1
    rows = words.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    known = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in rows.collect():
        start = (row.bucket - 1) * 4096
        known[start:start + 4096] = np.frombuffer(row.bits, np.uint8)
    return known


def _graph(texts: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """Edges ``lang, w1, w2, w3, n`` and nodes (w3 null) that occur ``least`` times, with ``flow``, the count of (w1, w2)."""
    known = texts.sparkSession.sparkContext.broadcast(_word_filter(words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes: dict[str, _Codes] = {}
        parts: dict[str, list[np.ndarray]] = defaultdict(list)
        size = 0
        for batch in batches:
            for lang, text in _texts(batch):
                if lang not in codes:
                    codes[lang] = _Codes(lang, known.value)
                    codes[lang][b""] = -1
                found = np.fromiter(map(codes[lang].__getitem__, _tokens(text + b"\n")), np.int64)
                parts[lang].append(found[found >= 0])
                size += len(found)
                if size > BLOCK_WORDS // 2:
                    for name in parts:
                        yield from _triples(name, codes[name], parts[name])
                    codes, parts, size = {}, defaultdict(list), 0
        for name in parts:
            yield from _triples(name, codes[name], parts[name])

    node = ["lang", "w1", "w2"]
    counted = texts.mapInArrow(run, "lang string, w1 string, w2 string, w3 string, n long").repartition(*node)
    edges = counted.groupBy(*node, "w3").agg(F.sum("n").alias("n"))
    around = Window.partitionBy(*node)
    edges = edges.withColumns({"flow": F.sum("n").over(around), "nth": F.row_number().over(around.orderBy("w3"))}).filter(F.col("flow") >= least)
    # The first row of a node stands for the node as well.
    kinds = F.array_compact(F.array(F.when(F.col("nth") == 1, F.lit(True)), F.when(F.col("w3").isNotNull() & (F.col("n") >= least), F.lit(False))))
    edges = edges.withColumn("is_node", F.explode(kinds))
    return cut_lineage(edges.select(*node, F.when(~F.col("is_node"), F.col("w3")).alias("w3"),
                                    F.when(F.col("is_node"), F.col("flow")).otherwise(F.col("n")).alias("n"), "flow"))


def _runs(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``lang, w1, w2, run_words`` for the nodes of runs: pairs that only occur in one longer passage.

    Each round doubles the reach of every node's pointer. A run can't be a ring, since
    text that runs through it must have entered somewhere.
    """
    to = nodes.select("lang", F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("n").alias("inflow"))
    links = edges.join(to, ["lang", "w2", "w3"]).filter("n = flow and n = inflow")
    ahead = cut_lineage(links.select("lang", F.struct("w1", "w2").alias("node"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2")).alias("to"),
                                     F.lit(1).cast("long").alias("steps")))
    while True:
        onward = ahead.select("lang", F.col("node").alias("to"), F.col("to").alias("beyond"), F.col("steps").alias("more"))
        longer = cut_lineage(ahead.join(onward, ["lang", "to"], "left").select(
            "lang", "node", F.coalesce("beyond", "to").alias("to"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.col("beyond").isNotNull().alias("moved")))
        release(ahead)
        ahead = longer
        if ahead.filter("moved").isEmpty():
            break
    # A run has one word more than nodes, and its first node the most steps to its end.
    size = ahead.groupBy("lang", "to").agg((F.max("steps") + 2).alias("run_words"))
    inner = ahead.join(size, ["lang", "to"]).select("lang", "node", "run_words")
    return inner.unionByName(size.select("lang", F.col("to").alias("node"), "run_words")).select("lang", "node.*", "run_words")


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(SCALE * a * a / (left * right)) in whole numbers of up to 38 digits."""
    def times(x: Column, y: Column) -> Column:
        return (x.cast("decimal(19,0)") * y.cast("decimal(19,0)")).cast("decimal(38,0)")

    top = (times(a, a) * F.lit(SCALE).cast("decimal(7,0)")).cast("decimal(38,0)")
    bottom = times(left, right)
    return ((top - top % bottom) / bottom).cast("long")


def _cut(k: int, a: Column, left: Column, right: Column) -> Column:
    return F.struct(_score(a, left, right).alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r"))


def collocations(docs: DataFrame, least: int = LEAST, share: int = SHARE, top: int = TOP) -> DataFrame:
    """``docs(text, lang)`` -> the ``top`` phrases of two or three words of each language.

    Columns: lang, rank, phrase, a (its count), l and r (the counts of its two parts), n (all
    words of the language), score, and run_words, the length of the fixed passage that the
    phrase always stands in (its own length if there is none).

    A phrase lies within a piece of text between end marks or line ends and occurs at least
    ``least`` times. It scores a * a / (l * r) in millionths where it is cut in two at the
    weakest place. Pairs are left out if some triple that holds them has ``share`` percent
    of their count. Equal scores are ordered by count and phrase. A null language is "und",
    a null text is empty, repeated rows count each, and no text gives no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("binary").alias("text"))
    counts = cut_lineage(texts.mapInArrow(_count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")))
    words = counts.filter(F.col("n") >= least)
    graph = _graph(texts, words, least)
    nodes, edges = graph.filter("w3 is null").drop("w3", "flow"), graph.filter("w3 is not null")
    runs = cut_lineage(_runs(edges, nodes))

    def word(at: str, name: str) -> DataFrame:
        return words.select("lang", F.col("word").alias(at), F.col("n").alias(name))

    a = F.col("n")
    held = edges.select("lang", "n", F.explode(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2")))).alias("pair"))
    held = held.groupBy("lang", "pair.w1", "pair.w2").agg(F.max("n").alias("longer"))
    pairs = nodes.join(runs, ["lang", "w1", "w2"], "left_anti").join(held, ["lang", "w1", "w2"], "left")
    pairs = pairs.filter(F.coalesce(100 * F.col("longer") < share * a, F.lit(True)))
    pairs = pairs.join(word("w1", "f1"), ["lang", "w1"]).join(word("w2", "f2"), ["lang", "w2"]).select(
        "lang", F.concat_ws(" ", "w1", "w2").alias("phrase"), a.alias("a"), _cut(1, a, F.col("f1"), F.col("f2")).alias("cut"),
        F.lit(2).cast("long").alias("run_words"))
    tail = nodes.select("lang", F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("n").alias("f23"))
    following = runs.select("lang", F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.lit(True).alias("goes_on"))
    triples = edges.join(tail, ["lang", "w2", "w3"]).join(word("w1", "f1"), ["lang", "w1"]).join(word("w3", "f3"), ["lang", "w3"])
    triples = triples.join(runs, ["lang", "w1", "w2"], "left").join(following, ["lang", "w2", "w3"], "left")
    fixed = F.col("goes_on") & (a == F.col("flow")) & (a == F.col("f23"))
    triples = triples.select(
        "lang", F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"), a.alias("a"),
        F.least(_cut(1, a, F.col("f1"), F.col("f23")), _cut(2, a, F.col("flow"), F.col("f3"))).alias("cut"),
        F.coalesce(F.when(fixed, F.col("run_words")), F.lit(3)).cast("long").alias("run_words"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = pairs.unionByName(triples).withColumn("rank", F.row_number().over(best).cast("long")).filter(F.col("rank") <= top)
    sizes = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score", "run_words")
