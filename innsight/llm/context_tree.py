"""Language-model scores of texts by context-tree weighting.

Each byte is written as eight binary decisions. For each decision, a tree over the
last seven bytes mixes Krichevsky-Trofimov estimates of all depths, weighted by how
well each depth explains the training texts.

1. Tasks reduce their texts to the distinct contexts in them, with counts.
2. Contexts that share their last three bytes meet in one bucket, which holds whole
   branches of the tree. The number of buckets follows the amount of text.
3. Buckets sum up how well their branches explain the texts. Only the nodes of the
   two last bytes, whose number the alphabet bounds, are weighted in one place.
4. Buckets then give each context's cost back to the texts that have it.

Beside it, texts get a plain unigram score. Tasks count the words of their texts and
exchange one row per distinct word, not one per word of each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.shingles import word_hashes
from innsight.session import cut_lineage

#: Bytes of context, and those of them whose branches lie in one bucket.
DEPTH, SHARED = 7, 3
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
PART_CHARS, BUCKET_CHARS, LEAST_BUCKETS = 4_000_000, 16_000_000, 64
#: Every text ends with this byte, so that scores of texts of all lengths are comparable.
END = b"\0"
#: Key of the end token among word hashes.
END_TOKEN = np.uint64(0)
#: An odd factor spreads the last three bytes over the buckets; its inverse restores them.
SPREAD = 0x9E3779
RESTORE = pow(SPREAD, -1, 1 << 24)


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of a batch with a bounded amount of text (or one text), and their texts."""
    texts, size, began = [], 0, 0
    for k, text in enumerate(batch["text"].cast(pa.binary())):
        texts.append(text.as_py() or b"")
        size += len(texts[-1])
        if size >= PART_CHARS:
            yield batch.slice(began, k + 1 - began), texts
            texts, size, began = [], 0, k + 1
    if texts:
        yield batch.slice(began), texts


def contexts(text: bytes) -> np.ndarray:
    """For each byte of a text and its end: the seven bytes before it, the latest first, and its own, as one number."""
    own = np.frombuffer(bytes(DEPTH) + text.translate(LOWER) + END, np.uint8).astype(np.uint64)
    before = lambda k: own[DEPTH - k: len(own) - k]
    key = ((before(1) << 16 | before(2) << 8 | before(3)) * SPREAD) & 0xFFFFFF
    for k in range(SHARED + 1, DEPTH + 1):
        key = key << 8 | before(k)
    return key << 8 | own[DEPTH:]


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after a shift by six; accurate to 1e-8 for x of 0.5 and more."""
    shift = np.log(x * (x + 1) * (x + 2)) + np.log((x + 3) * (x + 4) * (x + 5))
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


_COUNTS = np.arange(1 << 14, dtype=np.float64)
_HALVES, _WHOLES = _log_gamma(_COUNTS + 0.5), _log_gamma(_COUNTS + 1)


def _log_gamma_of(counts: np.ndarray, more: float, known: np.ndarray) -> np.ndarray:
    """Log gamma of counts + more, from a table where the counts are small."""
    found = known[np.minimum(counts, len(known) - 1)]
    large = np.flatnonzero(counts >= len(known))
    found[large] = _log_gamma(counts[large] + more)
    return found


def _evidence(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to such counts."""
    return _log_gamma_of(zeros, 0.5, _HALVES) + _log_gamma_of(ones, 0.5, _HALVES) - _log_gamma_of(zeros + ones, 1.0, _WHOLES) - np.log(np.pi)


def _weighted(zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of nodes: the log probability of their data, the share of their own estimate in it, and this estimate of a one."""
    own, estimate = _evidence(zeros, ones), (ones + 0.5) / (zeros + ones + 1)
    if below is None:
        return own, np.ones(len(own)), estimate
    both = np.logaddexp(own, below) - np.log(2)
    return both, np.exp(own - np.log(2) - both), estimate


def _sums(at: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Exact sums of integers by place."""
    return np.bincount(at, values, size).astype(np.int64)


class Branches:
    """The nodes of a bucket's contexts, from the deepest to those of the last three bytes."""

    def __init__(self, keys: np.ndarray, times: np.ndarray):
        self.pairs, self.times, self.up = [keys], [times], []
        for _ in range(DEPTH - SHARED):
            pairs, up = np.unique(self.pairs[-1] >> 16 << 8 | self.pairs[-1] & 255, return_inverse=True)
            self.times.append(_sums(up, self.times[-1], len(pairs)))
            self.pairs.append(pairs)
            self.up.append(up)

    def nodes(self, level: int) -> list[tuple]:
        """For one of the eight decisions and each depth: node of each pair, parent of each node, and what _weighted gives."""
        found, below = [], None
        for k, (pairs, times) in enumerate(zip(self.pairs, self.times)):
            prefix = pairs >> (8 - level)
            new = np.concatenate(([True], prefix[1:] != prefix[:-1]))
            first, node = np.flatnonzero(new), np.cumsum(new) - 1
            total, ones = np.add.reduceat(times, first), np.add.reduceat(times * (pairs >> (7 - level) & 1).astype(np.int64), first)
            if k:
                parent = node[self.up[k - 1][found[-1][1]]]
                found[-1] = (found[-1][0], parent, *found[-1][2:])
                below = np.bincount(parent, found[-1][4], len(first))
            found.append((node, first, total - ones, ones, *_weighted(total - ones, ones, below)))
        node, first, *rest = found[-1]
        pairs = self.pairs[-1][first]
        last = ((pairs >> 8) * RESTORE & 0xFFFFFF) >> 8
        found[-1] = (node, (last << 8 | 1 << level | (pairs & 255) >> (8 - level)).astype(np.int64), *rest)
        return found

    def evidence(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Nodes of the last two bytes with their zeros, ones and the evidence of the branches below."""
        tops = [self.nodes(level)[-1] for level in range(8)]
        keys, at = np.unique(np.concatenate([t[1] for t in tops]), return_inverse=True)
        zeros, ones = (_sums(at, np.concatenate([t[k] for t in tops]), len(keys)) for k in (2, 3))
        return keys, zeros, ones, np.bincount(at, np.concatenate([t[4] for t in tops]), len(keys))

    def costs(self, top: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        """The log10 probability of each pair's byte in its context."""
        cost = np.zeros(len(self.pairs[0]))
        for level in range(8):
            found = self.nodes(level)
            at = np.searchsorted(top[0], found[-1][1])
            one, left = top[1][at], top[2][at]
            for k in range(len(found) - 1, -1, -1):
                share, estimate = found[k][5:]
                one, left = one + left * share * estimate, left * (1 - share)
                if k:
                    one, left = one[found[k - 1][1]], left[found[k - 1][1]]
            one = one[found[0][0]]
            cost += np.log10(np.where(self.pairs[0] >> (7 - level) & 1, one, 1 - one))
        return cost


def top_weights(keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For nodes of the last two bytes: what they and shorter contexts add to the chance of a one, and the share left to longer ones."""
    depths, ups, names = [_weighted(zeros, ones, below)], [], keys
    for shorter in (lambda x: x >> 16 << 8 | x & 255, lambda x: x & 255):
        names, up = np.unique(shorter(names), return_inverse=True)
        zeros, ones = _sums(up, zeros, len(names)), _sums(up, ones, len(names))
        depths.append(_weighted(zeros, ones, np.bincount(up, depths[-1][0], len(names))))
        ups.append(up)
    one, left = np.zeros(len(names)), np.ones(len(names))
    for k in (2, 1, 0):
        _, share, estimate = depths[k]
        one, left = one + left * share * estimate, left * (1 - share)
        if k:
            one, left = one[ups[k - 1]], left[ups[k - 1]]
    return keys, one, left


def _packed(values: np.ndarray) -> bytes:
    """Values with their first bytes together, then their second bytes and so on, compressed."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, size * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).ravel()


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and their counts; sorts ``keys`` in place."""
    keys.sort()
    first = np.flatnonzero(np.concatenate(([len(keys) > 0], keys[1:] != keys[:-1])))
    return keys[first], np.diff(first, append=len(keys))


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per part: its texts, its vocabulary with counts from training texts, and which words each text has."""
    for batch in batches:
        for rows, texts in _parts(batch):
            held = np.array([x == 2 for x in rows["fold"].to_pylist()])
            words = [np.append(word_hashes(t), END_TOKEN) for t in texts]
            sizes = np.array([len(w) for w in words])
            known, place = np.unique(np.concatenate(words), return_inverse=True)
            counts = np.bincount(place[np.repeat(~held, sizes)], minlength=len(known))
            yield pa.RecordBatch.from_arrays([
                pa.array([rows["doc_id"].to_pylist()], pa.list_(rows.schema.field("doc_id").type)),
                pa.array([pa.compress(b"".join(texts), "zstd", asbytes=True)], pa.binary()),
                pa.array([list(map(len, texts))], pa.list_(pa.int64())), pa.array([held.tolist()], pa.list_(pa.bool_())),
                pa.array([sizes.tolist()], pa.list_(pa.int64())), pa.array([_packed(place.astype(np.uint32))], pa.binary()),
                pa.array([known.view(np.int64)], pa.list_(pa.int64())), pa.array([counts], pa.list_(pa.int64())),
                pa.array([sum(map(len, texts))], pa.int64())],
                ["doc_id", "texts", "lengths", "held_out", "sizes", "places", "words", "counts", "n_bytes"])


def _part_contexts(texts: pa.Scalar, lengths: pa.Scalar) -> list[np.ndarray]:
    """The contexts of each text of a part."""
    ends = np.cumsum(lengths.as_py()).tolist()
    joined = pa.decompress(texts.as_py(), ends[-1], "zstd", asbytes=True)
    return [contexts(joined[a:b]) for a, b in zip([0, *ends], ends)]


def _sliced(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The distinct contexts of each part by bucket, with their counts in training texts."""
    edges = (np.arange(buckets, dtype=np.uint64) << 24) // buckets << 40
    for batch in batches:
        for part, texts, lengths, held in zip(*(batch[c] for c in ("part", "texts", "lengths", "held_out"))):
            found = _part_contexts(texts, lengths)
            unseen, n = _distinct(np.concatenate([np.empty(0, np.uint64), *(f for f, h in zip(found, held.as_py()) if h)]))
            found = np.concatenate(found)
            keys, times = _distinct(found)
            del found
            times[np.searchsorted(keys, unseen)] -= n
            times = times.astype(np.uint32)
            cuts = [*np.searchsorted(keys, edges).tolist(), len(keys)]
            full = [k for k in range(buckets) if cuts[k] < cuts[k + 1]]
            yield pa.RecordBatch.from_arrays([
                pa.array([part.as_py()] * len(full), pa.string()), pa.array(full, pa.int32()),
                pa.array([cuts[k + 1] - cuts[k] for k in full], pa.int32()),
                *[pa.array([_packed(x[cuts[k]: cuts[k + 1]]) for k in full], pa.binary()) for x in (keys, times)]],
                ["part", "bucket", "size", "keys", "times"])


def _branches(slices: pa.ListScalar) -> tuple[Branches, list[str], list[np.ndarray]]:
    """The branches of a bucket, the parts that it serves, and the places of their contexts."""
    rows = slices.values
    keys = [_unpacked(x.as_py(), n.as_py(), np.uint64) for x, n in zip(rows.field("keys"), rows.field("size"))]
    known = np.unique(np.concatenate(keys))
    times, places = np.zeros(len(known), np.int64), []
    for own, n in zip(keys, rows.field("times")):
        places.append(np.searchsorted(known, own))
        times[places[-1]] += _unpacked(n.as_py(), len(own), np.uint32)
    return Branches(known, times), rows.field("part").to_pylist(), places


def _bucket_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for slices in batch["slices"]:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in _branches(slices)[0].evidence()], ["node", "zeros", "ones", "below"])


def _bucket_costs(batches: Iterator[pa.RecordBatch], top) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for bucket, slices in zip(batch["bucket"], batch["slices"]):
            branches, parts, places = _branches(slices)
            # Five digits are enough for a sum over a text, and the others don't compress.
            costs = ((branches.costs(top.value).astype(np.float32).view(np.uint32) + 0x80) & 0xFFFFFF00).astype(np.uint32)
            yield pa.RecordBatch.from_arrays([
                pa.array(parts, pa.string()), pa.array([bucket.as_py()] * len(parts), pa.int32()),
                pa.array([len(p) for p in places], pa.int32()), pa.array([_packed(costs[p]) for p in places], pa.binary())],
                ["part", "bucket", "size", "costs"])


def _scores(batches: Iterator[pa.RecordBatch], total: int, distinct: int) -> Iterator[pa.RecordBatch]:
    """Both scores of the texts of each part, from the corpus counts of its vocabulary and the costs of its contexts."""
    names = ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"]
    for batch in batches:
        for k in range(len(batch)):
            row = {c: batch[c][k] for c in batch.schema.names}
            found = row["found"].values
            counts = np.zeros(row["n_words"].as_py(), np.int64)
            counts[found.field("at").to_numpy()] = found.field("n").to_numpy()
            sizes = row["sizes"].values.to_numpy()
            each = counts[_unpacked(row["places"].as_py(), int(sizes.sum()), np.uint32)]
            first = np.cumsum(sizes) - sizes
            keys = _part_contexts(row["texts"], row["lengths"])
            known = _distinct(np.concatenate(keys))[0]
            costs = np.concatenate([_unpacked(x["costs"], x["size"], np.float32) for x in sorted(row["costs"].as_py(), key=lambda x: x["bucket"])])
            scores = [float(costs[np.searchsorted(known, x)].sum(dtype=np.float64)) for x in keys]
            yield pa.RecordBatch.from_arrays([
                row["doc_id"].values, row["held_out"].values, pa.array(sizes, pa.int64()),
                pa.array(np.add.reduceat((each > 0).astype(np.int64), first)),
                pa.array(np.add.reduceat(np.log10((each + 1) / (total + distinct + 1)), first)),
                pa.array(scores, pa.float64())], names)


def text_scores(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) -> how probable each text is under two models of the corpus.

    Texts whose CRC-32 of the doc_id leaves 2 when divided by 7 are held out of
    training. Words are runs of characters other than ASCII white space, A-Z
    lower-cased; each text has one end token more. Returns doc_id, held_out,
    n_tokens, n_known (tokens seen in training), train_tokens, base_score (unigram,
    add-one, log10) and score (context tree, log10). A null text counts as empty; a null doc_id is in training.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    spark = docs.sparkSession
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7, F.lit(0)).cast("int")
    rows = docs.select("doc_id", fold.alias("fold"), "text")
    parts = cut_lineage(rows.mapInArrow(
        _gathered,
        f"doc_id array<{kind}>, texts binary, lengths array<long>, held_out array<boolean>, sizes array<long>, places binary, "
        "words array<long>, counts array<long>, n_bytes long").withColumn("part", F.expr("uuid()")))
    buckets = max(LEAST_BUCKETS, (parts.agg(F.sum("n_bytes")).first()[0] or 0) // BUCKET_CHARS)
    slices = parts.select("part", "texts", "lengths", "held_out").mapInArrow(
        lambda batches: _sliced(batches, buckets), "part string, bucket int, size int, keys binary, times binary")
    tree = cut_lineage(slices.groupBy("bucket").agg(F.collect_list(F.struct("part", "size", "keys", "times")).alias("slices")))
    # At most 2**24 rows, whatever the corpus.
    nodes = tree.select("slices").mapInArrow(_bucket_evidence, "node long, zeros long, ones long, below double").groupBy("node").agg(
        *[F.sum(c).alias(c) for c in ("zeros", "ones", "below")]).orderBy("node").toArrow()
    top = spark.sparkContext.broadcast(top_weights(*[nodes[c].to_numpy() for c in ("node", "zeros", "ones", "below")]))
    costs = tree.mapInArrow(lambda batches: _bucket_costs(batches, top), "part string, bucket int, size int, costs binary").groupBy("part").agg(
        F.collect_list(F.struct("bucket", "size", "costs")).alias("costs"))
    vocabulary = parts.select("part", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "w")).select("part", "at", "w.words", "w.counts")
    corpus = cut_lineage(vocabulary.groupBy("words").agg(F.sum("counts").alias("n")).filter("n > 0"))
    total, distinct = corpus.agg(F.sum("n"), F.count("*")).first()
    total, distinct = total or 0, distinct or 0
    found = vocabulary.drop("counts").join(corpus, "words").groupBy("part").agg(F.collect_list(F.struct("at", "n")).alias("found"))
    lists = parts.select("part", "doc_id", "texts", "lengths", "held_out", "sizes", "places", F.size("words").alias("n_words")).join(
        found, "part", "left").join(costs, "part")
    empty = F.array().cast("array<struct<at:int,n:bigint>>")
    return lists.withColumn("found", F.coalesce("found", empty)).drop("part").mapInArrow(
        lambda batches: _scores(batches, total, distinct),
        f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
