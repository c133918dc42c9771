"""Near-duplicate documents by SetSketch registers.

Each document's set of five-word shingles is sketched into registers that hold
exponentially spaced, truncated minima. Registers of two sets agree about as
often as the sets overlap, and registers of a union are the maxima of both.

1. Documents with equal sets form one class; only classes are compared.
2. Bands of registers are join keys. Classes that share a band are candidates.
3. In each band's group, members are compared with leaders only, never all with
   all. The first leader is the member that shares most bands. Groups that then
   hold one component only are settled: their other links are implied.
4. Classes of unsettled groups are described by what they add to, and lack of, the
   heaviest leader they met, their hub. Two of them that are near copies, but not both
   of the hub, must share some of these differences. The differences become join keys,
   so that many variants of one text meet only where they vary alike.
5. Classes with different hubs, such as texts that share a long passage but are
   otherwise different, are sketched again with more and longer bands, which only
   near copies share. A leader that has met all members outside its own component
   leaves the group, and the number of leaders grows sixteenfold per pass, until every
   group is settled.
6. A joint likelihood over all registers drops candidates that cannot reach the
   threshold; the others are confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.shingles import mix, shingle_set
from innsight.operators.graph import connected_components
from innsight.session import cut_lineage, release

BASE, RATE, TOP = 1.001, 20.0, 65534
REGISTERS = 2048

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 1 << 31, REGISTERS, np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _random.integers(0, 1 << 32, REGISTERS, np.uint32)
#: The registers of each of the 25 first bands.
COARSE = np.arange(125).reshape(25, 5)
_PICKS = _random.integers(0, REGISTERS, (900, 64))


def fine_bands(percent: int) -> np.ndarray:
    """The registers of each of 900 longer bands.

    Their length follows the threshold: sets that just reach it share 11 bands or
    more on average; at 85 percent that is 27 registers, and sets that overlap by 75
    percent share 0.4.
    """
    return _PICKS[:, : int(np.clip(np.log(11 / len(_PICKS)) / np.log(min(percent, 99) / 100), 1, _PICKS.shape[1]))]


def sketch(shingles: np.ndarray, size: int = COARSE.size) -> np.ndarray:
    """The first ``size`` SetSketch registers (16 bits each) of a non-empty array of shingle hashes."""
    least = np.full(size, 0xFFFFFFFF, np.uint32)
    low = shingles.astype(np.uint32)
    for at in range(0, len(low), 512):
        values = _FACTORS[:size, None] * low[None, at: at + 512]
        values += _OFFSETS[:size, None]
        np.minimum(least, values.min(axis=1), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, TOP + 1).astype(np.uint16)


def band_keys(registers: np.ndarray, bands: np.ndarray = COARSE) -> np.ndarray:
    """One 64-bit key for each band of registers."""
    keys = np.arange(len(bands), dtype=np.uint64)
    for row in registers[bands.T]:
        keys = mix(keys + row.astype(np.uint64) + np.uint64(1))
    return keys.view(np.int64)


def may_reach(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, similarity: float) -> np.ndarray:
    """For pairs of register rows: False where they rule out a Jaccard similarity this high.

    The counts of larger, smaller and equal registers are trinomial, with chances
    given by both set sizes and the similarity. A pair is ruled out if the likeliest
    similarity is lower and the threshold is three million times less likely.
    """
    u = (n_a / (n_a + n_b))[:, None]
    v = 1 - u
    most = np.minimum(u / v, v / u)
    grid = np.hstack((most * np.linspace(0, 1, 48), np.minimum(similarity, most)))
    chance = lambda x: -np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE)
    over, under = chance(np.maximum(u - v * grid, 0)), chance(np.maximum(v - u * grid, 0))
    more, less = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    tiny = 1e-9
    fit = (more * np.log(over + tiny) + less * np.log(under + tiny)
           + (a.shape[1] - more - less) * np.log(np.maximum(1 - over - under, tiny)))
    best = grid[np.arange(len(grid)), fit.argmax(axis=1)]
    return (best >= similarity) | (fit.max(axis=1) - fit[:, -1] < 15)


def _sketches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.slice(at, 1000)
            size, key, bands = [], [], []
            for text in part["text"].cast(pa.binary()).to_pylist():
                found = shingle_set(text, words)
                size.append(len(found))
                if len(found):
                    key.append(found.sum().tobytes() + np.bitwise_xor.reduce(mix(found + np.uint64(1))).tobytes())
                    bands.append(band_keys(sketch(found)))
                else:
                    key.append(None)
                    bands.append(None)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["text_hash"], pa.array(size, pa.int64()), pa.array(key, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "text_hash", "n_shingles", "set_key", "bands"])


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """The full shingle set of each class, with its registers."""
    for batch in batches:
        for at in range(0, len(batch), 200):
            part = batch.slice(at, 200)
            found = [shingle_set(text, words) for text in part["text"].cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part["node"], pa.array([x.tobytes() for x in found], pa.binary()),
                 pa.array([sketch(x).tobytes() for x in found], pa.binary())], ["node", "shingles", "registers"])


def _fine_keys(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    bands = fine_bands(percent)
    for batch in batches:
        for at in range(0, len(batch), 200):
            part = batch.slice(at, 200)
            keys = [band_keys(sketch(np.frombuffer(x, np.uint64), REGISTERS), bands) for x in part["shingles"].to_pylist()]
            yield pa.RecordBatch.from_arrays([part["node"], pa.array(keys, pa.list_(pa.int64()))], ["node", "bands"])


def differences(own: np.ndarray, hub: np.ndarray, percent: int) -> tuple[np.ndarray, int, bool]:
    """What sets a class apart from its hub: keys, how many of them may lead a group, and whether it is a near copy of the hub.

    Additions come before gaps, each in the order of their keys. Let two classes differ
    from the hub in d and e shingles, and have n and m. They reach the threshold if
    their differences have (d + e - b * (n + m)) / 2 in common, where b is
    (100 - percent) / (100 + percent). So the first one in common has as many behind it
    in both, and later keys are not needed. Of two classes, the near copy of the hub or
    else the one with fewer differences needs the fewest keys; only these lead.
    """
    more, less = 100 + percent, 100 - percent
    added, missing = np.setdiff1d(own, hub, assume_unique=True), np.setdiff1d(hub, own, assume_unique=True)
    apart, shared = len(added) + len(missing), len(own) - len(added)
    linked = 100 * shared >= percent * (len(hub) + len(added))
    salt = np.bitwise_xor.reduce(hub)
    half, top = np.uint64(1), np.uint64(1 << 63)
    keys = np.concatenate((mix(added + salt) >> half | top, mix(missing + salt) >> half)).view(np.int64)
    keys.sort()
    if linked:
        common = (more * apart - less * (len(own) - len(hub))) // (2 * more) + 1
    else:
        common = -((less * (len(own) + len(hub)) - (100 + 3 * percent) * apart) // (2 * more))
    leading = apart - max(common, 1) + 1
    if linked:
        return keys[:leading], leading, True
    common = -((less * (len(own) + len(hub) + 1) - more * (apart + 1)) // (2 * more))
    return keys[: max(leading, apart - max(common, 1) + 1)], leading, False


def _differences(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The differences of each class from its hub; none if they have less than half of their shingles in common."""
    for batch in batches:
        for at in range(0, len(batch), 200):
            part = batch.slice(at, 200)
            rows = []
            for own, hub in zip(*(part[c].to_pylist() for c in ("shingles", "hub_shingles"))):
                own, hub = np.frombuffer(own, np.uint64), np.frombuffer(hub, np.uint64)
                union = len(np.union1d(own, hub))
                close = 2 * (len(own) + len(hub) - union) >= union
                keys, leading, linked = differences(own, hub, percent) if close else (np.empty(0, np.int64), 0, False)
                rows.append((close, linked, 2 * union - len(own) - len(hub), leading, keys))
            kinds = (pa.bool_(), pa.bool_(), pa.int64(), pa.int64(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [part["node"], part["hub"], *[pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)]],
                ["node", "hub", "close", "linked", "apart", "leading", "keys"])


def _confirmed(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose full sets reach the similarity."""
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.slice(at, 1000)
            a, b = (part[c].to_pylist() for c in ("leader_shingles", "shingles"))
            registers = [np.frombuffer(b"".join(part[c].to_pylist()), np.uint16).reshape(len(part), -1) for c in ("leader_registers", "registers")]
            sizes = [np.array([len(x) // 8 for x in side]) for side in (a, b)]
            keep = may_reach(*registers, *sizes, percent / 100)
            for k in np.flatnonzero(keep):
                both = np.concatenate((np.frombuffer(a[k], np.uint64), np.frombuffer(b[k], np.uint64)))
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                keep[k] = 100 * shared >= percent * (len(both) - shared)
            yield part.select(["leader", "node"]).filter(pa.array(keep))


def _components(docs: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """(node, component) of the classes that are linked with another."""
    none = docs.sparkSession.createDataFrame([], "node binary, component binary")
    active = _candidates(_plain(classes.select("node", "size", F.explode("bands").alias("band")), "node"))
    wanted = active.select("node").distinct().join(classes.select("node", "doc_id", "text_hash"), "node")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").join(wanted, ["doc_id", "text_hash"])
    sets = cut_lineage(texts.select("node", "text").dropDuplicates(["node"]).mapInArrow(
        lambda batches: _sets(batches, words), "node binary, shingles binary, registers binary"))
    labels, links, leaders = none, [], 1
    first = True
    while not active.isEmpty():
        slot = F.pmod(F.xxhash64("node", F.lit(leaders)), F.lit(leaders))
        names = ["weight", "node", "size", "component", "kin", "apart", "at"]
        chosen = active.filter("leading").groupBy("band", slot.alias("slot")).agg(F.max(F.struct(*names)).alias("top"))
        chosen = cut_lineage(chosen.select("band", F.col("top.node").alias("leader"), *[
            F.col(f"top.{c}").alias(f"leader_{c}") for c in names if c != "node"]))
        heads = chosen.select("band", F.col("leader").alias("node"), F.lit(True).alias("leads"))
        marked = cut_lineage(active.join(heads, ["band", "node"], "left"))
        pairs = _meetings(marked, chosen, percent)
        other = sets.select(*[F.col(c).alias(a) for c, a in (("node", "leader"), ("shingles", "leader_shingles"), ("registers", "leader_registers"))])
        links.append(cut_lineage(
            pairs.select("leader", "node").dropDuplicates().join(sets, "node").join(other, "leader")
            .mapInArrow(lambda batches: _confirmed(batches, percent), "leader binary, node binary")))
        if not links[-1].isEmpty():
            labels = _labelled(links, labels)
        left = _unsettled(marked.filter("leads is null").drop("leads"), labels)
        release(active, marked)
        active, leaders = left, leaders * 16
        if first:
            stubborn = cut_lineage(active.join(chosen, "band").groupBy("node").agg(
                F.first("size").alias("size"), F.max(F.struct("leader_weight", "leader")).alias("top")).select("node", "size", F.col("top.leader").alias("hub")))
            hubs = sets.select(F.col("node").alias("hub"), F.col("shingles").alias("hub_shingles"))
            apart = cut_lineage(sets.select("node", "shingles").join(stubborn.select("node", "hub"), "node").join(hubs, "hub").mapInArrow(
                lambda batches: _differences(batches, percent),
                "node binary, hub binary, close boolean, linked boolean, apart long, leading long, keys array<long>"))
            # Shared passages fill the first bands; longer ones tell near copies apart.
            keys = sets.select("node", "shingles").join(stubborn.select("node"), "node").mapInArrow(
                lambda batches: _fine_keys(batches, percent), "node binary, bands array<long>")
            kin = stubborn.join(apart.select("node", "close"), "node").select("node", "size", F.when(F.col("close"), F.col("hub")).otherwise(F.col("node")).alias("kin"))
            finer = _plain(keys.join(kin, "node").select("node", "size", "kin", F.explode("bands").alias("band")), "kin")
            varied = apart.join(stubborn.select("node", "size"), "node").select("node", "size", "apart", "leading", F.posexplode("keys").alias("at", "band"))
            finer = _candidates(finer.unionByName(varied.select(
                "band", "node", "size", F.xxhash64("node").alias("kin"), "apart", F.col("at").cast("long").alias("at"), F.expr("at < leading").alias("leading"))))
            release(active)
            active, leaders, first = _unsettled(finer, labels), 1, False
            release(finer, stubborn, apart)
        release(chosen)
    release(active, sets, *links)
    return labels


def _meetings(members: DataFrame, leaders: DataFrame, percent: int) -> DataFrame:
    """The members of each group with those of its leaders that they may be near copies of."""
    # Only one of them has the differences from the hub that come before the first in common.
    unlike = F.expr("apart + leader_apart - 2 * least(apart - at, leader_apart - leader_at)")
    # Two leaders of a group meet once, not both ways.
    return members.join(leaders, "band").filter(
        (F.col("component") != F.col("leader_component")) & (F.col("leads").isNull() | (F.col("node") < F.col("leader")))
        & (F.col("kin") != F.col("leader_kin")) & ((100 + percent) * unlike <= (100 - percent) * F.expr("size + leader_size"))
        & (100 * F.least("size", "leader_size") >= percent * F.greatest("size", "leader_size")))


def _labelled(links: list[DataFrame], former: DataFrame) -> DataFrame:
    """(node, component) by all links so far, in place of the former ones."""
    edges = links[0]
    for more in links[1:]:
        edges = edges.unionByName(more)
    release(former)
    return cut_lineage(connected_components(edges.select(F.col("leader").alias("src"), F.col("node").alias("dst"))))


def _plain(keys: DataFrame, kin: str) -> DataFrame:
    """``keys`` (band, node, size) of bands that all members may lead; those of the same ``kin`` need not meet."""
    return keys.select("band", "node", "size", F.xxhash64(kin).alias("kin"), F.lit(0).cast("long").alias("apart"),
                       F.lit(0).cast("long").alias("at"), F.lit(True).alias("leading"))


def _candidates(keys: DataFrame) -> DataFrame:
    """``keys`` of the nodes that share a band, with their component and a weight that grows with the nodes they meet.

    Of bands with the same members, the first is kept.
    """
    same = [F.bit_xor(F.xxhash64("node", F.lit(k))).alias(f"same_{k}") for k in range(2)]
    groups = keys.groupBy("band").agg(F.count("*").alias("members"), F.min("kin").alias("a"), F.max("kin").alias("b"),
                                      F.max("leading").alias("led"), *same).filter("a != b and led")
    groups = groups.groupBy("members", "same_0", "same_1").agg(F.min("band").alias("band")).select("band", "members")
    members = cut_lineage(keys.join(groups, "band"))
    shared = members.groupBy("node").agg(F.sum("members").alias("weight"))
    found = cut_lineage(members.drop("members").join(shared, "node").withColumn("component", F.col("node")))
    release(members)
    return found


def _unsettled(active: DataFrame, labels: DataFrame) -> DataFrame:
    """The members of groups that hold more than one component and still have nodes to compare."""
    placed = active.drop("component").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("band").agg(
        F.min("component").alias("a"), F.max("component").alias("b"), F.min("kin").alias("c"), F.max("kin").alias("d"),
        F.max("leading").alias("led")).filter("a != b and c != d and led")
    return cut_lineage(placed.join(mixed.select("band"), "band"))


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    rows = cut_lineage(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        lambda batches: _sketches(batches, words),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash long, n_shingles long, "
        "set_key binary, bands array<long>"))
    classes = cut_lineage(
        rows.filter("doc_id is not null and set_key is not null").groupBy(F.col("set_key").alias("node")).agg(
            F.min(F.struct("doc_id", "text_hash")).alias("first"), F.first("n_shingles").alias("size"),
            F.first("bands").alias("bands"))
        .select("node", "first.*", "size", "bands"))
    group = classes.select("node", "doc_id").join(_components(docs, classes, words, percent), "node", "left")
    group = group.withColumn("component", F.coalesce("component", "node"))
    smallest = group.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    group = group.join(smallest, "component").select(F.col("node").alias("set_key"), "component_id")
    return rows.drop("bands").join(group, "set_key", "left").select(
        "doc_id", "text_hash", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a shingle similarity of ``percent`` or more.

    ``docs`` has doc_id and text; other columns are ignored. Returns one row per
    input row: doc_id, n_shingles, component_id (the smallest doc_id that links
    reach, itself included) and kept (doc_id is component_id). Documents without
    words or text are linked with nothing. A row without doc_id has no component
    and is kept. Rows that repeat a doc_id with another text are grouped by their
    own text.
    """
    return _grouped(docs, words, percent).drop("text_hash")


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the smallest doc_id.

    Of rows that repeat both doc_id and text, one stays.
    """
    groups = cut_lineage(_grouped(docs, words, percent).filter("doc_id is not null"))
    keys = ["doc_id", "text_hash"]
    hashed = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    repeated = groups.filter("kept").groupBy(*keys).count().filter("count > 1").select(*keys)
    gone = groups.filter("not kept").select(*keys).unionByName(repeated)
    once = hashed.join(repeated, keys, "left_semi").dropDuplicates(keys)
    kept = hashed.join(gone, keys, "left_anti").unionByName(once.select(*hashed.columns))
    return kept.select(*[F.col("row")[c].alias(c) for c in docs.columns])
