"""Mixing sources to target weights by entropy balancing.

Each document may be taken 0, 1 or 2 times. Among all ways to draw copies that
meet every source's target in words, entropy balancing picks the one nearest to
taking each document once on average: the binomial law of two fair draws, tilted
exponentially by document size. Its tilt solves a convex dual problem per source;
Newton steps run as aggregations over counts of (source, size).

Expected copies are then rounded: a number derived from the document decides
between neighbouring whole numbers, and one shift per source, found from
histograms, makes the sum meet the target to about one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.session import cut_lineage, release

WEIGHTS = (3, 1, 2)
SHARE, MOST_COPIES = 1.5, 2
SPACES = " \t\n\x0b\x0c\r"
TOLERANCE, BINS = 1e-6, 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    trimmed = F.trim(text, F.lit(SPACES))
    return F.when(F.coalesce(trimmed, F.lit("")) == "", 0).otherwise(F.size(F.split(trimmed, r"[ \t-\r]+"))).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``sizes(source, source_size)`` -> the same with ``target`` words for each source.

    Sources in order of code points, null last, take ``weights`` in turn and share
    ``share`` times all words. No target exceeds twice its source's words; the
    excess goes to the others by weight.
    """
    everything = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(everything) - 1) % len(weights)
    rows = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
    rows = rows.withColumn("limit", MOST_COPIES * F.col("source_size").cast("double"))
    # Sources fill up in order of limit per weight. The common level is the largest
    # that any prefix of filled sources leaves to the rest.
    filled = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    whole = Window.partitionBy()
    rows = rows.withColumns({
        "before": F.coalesce(F.sum("limit").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
        "rest": F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing)),
        "budget": F.least(share * F.sum("source_size").over(whole), F.sum("limit").over(whole))})
    rows = rows.withColumn("level", F.max((F.col("budget") - F.col("before")) / F.col("rest")).over(whole))
    return rows.select("source", "source_size", F.least("limit", F.col("weight") * F.col("level")).alias("target"))


def _expected(size: Column, tilt: Column, mean: Column) -> Column:
    """Mean number of copies under the tilted law."""
    return MOST_COPIES / (1 + F.exp(-F.greatest(F.lit(-700.0), F.least(F.lit(700.0), tilt * size / mean))))


def _tilts(counts: DataFrame, targets: DataFrame) -> DataFrame:
    """Adds ``tilt`` and ``mean`` to ``targets``, so that expected words meet them.

    Newton steps are kept inside a bracket that every step narrows, so each source
    converges. A source whose target is its limit has every document twice.
    """
    means = counts.groupBy("source").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"))
    targets = targets.join(means, targets["source"].eqNullSafe(means["source"])).drop(means["source"])
    full = F.col("target") >= MOST_COPIES * F.col("source_size") * (1 - TOLERANCE)
    state = cut_lineage(targets.select("*", F.when(full, 1e9).otherwise(0.0).alias("tilt"), full.alias("done"),
                                       F.lit(-1e9).alias("low"), F.lit(1e9).alias("high")))
    while not state.filter("not done").isEmpty():
        open_ = state.filter("not done")
        both = counts.withColumnRenamed("source", "s").join(open_, F.col("s").eqNullSafe(F.col("source")))
        rate = _expected(F.col("size"), F.col("tilt"), F.col("mean"))
        words = F.col("size") * F.col("n")
        sums = both.groupBy("s").agg(F.sum(words * rate).alias("got"), F.sum(
            words * rate * (1 - rate / MOST_COPIES) * F.col("size") / F.col("mean")).alias("slope"))
        state_next = state.join(sums, F.col("source").eqNullSafe(F.col("s")) & ~F.col("done"), "left")
        over = F.col("got") > F.col("target")
        low, high = F.when(over, F.col("low")).otherwise(F.col("tilt")), F.when(over, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - (F.col("got") - F.col("target")) / F.col("slope")
        wide = F.when(over, F.least(2 * F.col("tilt"), F.lit(-1.0))).otherwise(F.greatest(2 * F.col("tilt"), F.lit(1.0)))
        between = F.when((low > -1e9) & (high < 1e9), (low + high) / 2).otherwise(wide)
        good = (F.abs(F.col("got") - F.col("target")) <= TOLERANCE * F.col("source_size")) | (high - low <= 1e-12)
        newton = F.when((F.col("slope") > 0) & (step > low) & (step < high) & (F.abs(step) <= F.abs(wide) + 4), step).otherwise(between)
        moved = F.col("got").isNotNull()
        newer = cut_lineage(state_next.select(
            *[c for c in targets.columns],
            F.when(moved & ~good, newton).otherwise(F.col("tilt")).alias("tilt"),
            F.when(moved, good).otherwise(F.lit(True)).alias("done"),
            F.when(moved, low).otherwise(F.col("low")).alias("low"), F.when(moved, high).otherwise(F.col("high")).alias("high")))
        release(state)
        state = newer
    return state.select(*targets.columns, "tilt")


def _steps(draw: Column, size: Column) -> Column:
    """The shifts from which a document is taken once and twice."""
    expected = _expected(size, F.col("tilt"), F.col("mean"))
    return F.array(*[F.lit(float(k)) - expected - draw for k in range(1, MOST_COPIES + 1)])


def _draw(key: Column) -> Column:
    return F.pmod(key, F.lit(1 << 40)) / float(1 << 40)


def _shifts(rows: DataFrame, tilts: DataFrame) -> DataFrame:
    """Adds ``shift`` to ``tilts``: documents are taken for every step up to it."""
    steps = rows.withColumnRenamed("source", "s").join(tilts, F.col("s").eqNullSafe(F.col("source"))).select(
        "source", "target", "size", F.explode(_steps(_draw(F.col("row_key")), F.col("size"))).alias("step"))
    found = tilts.select("source", "target", F.lit(-3.0).alias("low"), F.lit(0.0).alias("before"))
    width = 6.0
    for _ in range(2):
        width /= BINS
        inside = steps.select(F.col("source").alias("s"), "size", "step").join(found, F.col("s").eqNullSafe(F.col("source")))
        place = F.floor((F.col("step") - F.col("low")) / width)
        bins = inside.withColumn("bin", place).filter((place >= 0) & (place < BINS)).groupBy("source", "target", "low", "before", "bin").agg(
            F.sum("size").alias("words"))
        upto = F.col("before") + F.sum("words").over(Window.partitionBy("source").orderBy("bin"))
        # The first bin that reaches the target holds the shift.
        bins = bins.withColumn("upto", upto).filter(F.col("upto") >= F.col("target") - 1e-6)
        best = bins.groupBy("source").agg(F.min(F.struct("bin", "low", "upto", "words", "target")).alias("b"))
        found = cut_lineage(best.select("source", F.col("b.target").alias("target"), (F.col("b.low") + F.col("b.bin") * width).alias("low"),
                                        (F.col("b.upto") - F.col("b.words")).cast("double").alias("before"), F.col("b.upto").alias("upto")))
    # Stop before or after the last bin, whichever is nearer.
    after = F.abs(F.col("upto") - F.col("target")) <= F.abs(F.col("before") - F.col("target"))
    ends = found.select(F.col("source").alias("s"), (F.col("low") + F.when(after, width).otherwise(0.0)).alias("shift"))
    return tilts.join(ends, F.col("source").eqNullSafe(F.col("s")), "left").drop("s").withColumn("shift", F.coalesce("shift", F.lit(0.0)))


def _plan(docs: DataFrame, weights: tuple[float, ...], share: float) -> tuple[DataFrame, DataFrame]:
    rows = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("row_key")))
    counts = cut_lineage(rows.groupBy("source", "size").agg(F.count("*").alias("n")))
    sizes = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    tilts = _tilts(counts, source_targets(sizes, weights, share))
    return rows, cut_lineage(_shifts(rows, tilts))


def _copies(key: Column, size: Column) -> Column:
    return F.size(F.filter(_steps(_draw(key), size), lambda step: step < F.col("shift"))).cast("int")


def mixture(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """How often each document is taken: doc_id, size (words), source_size, target, copies and taken (words).

    Equal input gives equal output. Documents without words are taken at no cost
    and count nothing. Rows that repeat doc_id and text are taken equally often.
    """
    rows, sources = _plan(docs, weights, share)
    both = rows.withColumnRenamed("source", "s").join(sources, F.col("s").eqNullSafe(F.col("source")))
    both = both.withColumn("copies", _copies(F.col("row_key"), F.col("size")))
    return both.select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """The documents that the mix takes, with ``copies``, how often.

    If the documents have a column of that name already, it stays and the new one is
    mix_copies, with mix_ put before it again for as long as that is taken too.
    """
    name = "copies"
    while name in docs.columns:
        name = f"mix_{name}"
    _, sources = _plan(docs, weights, share)
    sources = sources.select(F.col("source").alias("s"), "tilt", "mean", "shift")
    rows = docs.select(F.struct("*").alias("row")).join(sources, F.col("row.source").eqNullSafe(F.col("s")))
    copies = _copies(F.xxhash64("row.doc_id", "row.text"), word_count(F.col("row.text")))
    return rows.withColumn("n", copies).filter("n > 0").select(
        *[F.col("row")[c].alias(c) for c in docs.columns], F.col("n").alias(name))
