"""Quality rules for documents: fixed limits on word statistics, then robust outliers.

Texts that pass the fixed limits are compared with their own language and source.
The statistics of a text form a vector, transformed to be roughly normal. For each
group, the minimum covariance determinant is approached by concentration steps:
keep the three quarters of rows nearest to the current centre, take their mean and
covariance, repeat. A text is rejected when its squared Mahalanobis distance from
the robust centre exceeds the cutoff. All of it runs as DataFrame aggregations over
one small row of statistics per text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.session import cut_lineage, release

LEAST_WORDS, MOST_REPEATED_PERCENT = 50, 50
#: Squared distances of clean texts follow a chi-square law with a heavy tail; this is far beyond it.
CUTOFF = 60.0
CORE_SHARE, STEPS, GROUP_ROWS = 0.75, 4, 200
#: Standard deviations are taken as at least this, since most texts have no symbol or repeat at all.
LEAST_DEVIATION = 0.05

SPACES = " \t\n\x0b\x0c\r"
FEATURES = ("word_length", "symbols", "repeated_lines", "repeated_words", "capitals")


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, lang, source) -> counts for each row.

    Words are runs of characters other than the six ASCII white-space characters.
    n_words; word_chars: code points in words; n_symbols: characters of
    ``#*$%&|<>``; n_dup_lines: lines with a word that equal an earlier line;
    n_repeat_words: words inside three-word windows that occur twice or more.
    A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "lang", "source", text.alias("text"), F.trim(text, F.lit(SPACES)).alias("trimmed"))
    without = lambda c, chars: F.length("text") - F.length(F.translate(c, chars, ""))
    lines = F.filter(F.split("text", "\n"), lambda x: F.trim(x, F.lit(SPACES)) != "")
    rows = rows.select(
        "doc_id", "text_hash", "lang", "source",
        F.length("text").alias("n_chars"),
        without(F.col("text"), "#*$%&|<>").cast("long").alias("n_symbols"),
        without(F.col("text"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ").cast("long").alias("n_capitals"),
        lines.alias("lines"),
        F.when(F.col("trimmed") == "", F.array().cast("array<string>")).otherwise(F.split("trimmed", r"[ \t-\r]+")).alias("words"))
    rows = rows.select(
        "doc_id", "text_hash", "lang", "source", "n_chars", "n_symbols", "n_capitals",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") < 3, F.array().cast("array<bigint>")).otherwise(F.transform(
            F.sequence(F.lit(2), F.greatest(F.lit(2), F.size("words") - 1)),
            lambda i: F.xxhash64(F.col("words")[i - 2], F.col("words")[i - 1], F.col("words")[i]))).alias("windows"))
    ordered = F.sort_array(F.transform("windows", lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
    rows = rows.withColumn("ordered", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), ordered)).drop("windows")
    same = lambda a, b: F.coalesce(a["hash"] == b["hash"], F.lit(False))
    twice = F.filter("ordered", lambda x, i: same(x, F.get("ordered", i - 1)) | same(x, F.get("ordered", i + 1)))
    rows = rows.withColumn("twice", F.sort_array(F.transform(twice, lambda x: x["at"]))).drop("ordered")
    covered = F.aggregate(
        F.transform("twice", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("twice", i + 1) - at, F.lit(3)))),
        F.lit(0).cast("long"), lambda n, x: n + x)
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("twice")


def _features(rows: DataFrame) -> DataFrame:
    """Square roots spread small shares; repeats stay plain, since short texts often have one."""
    share = lambda n, of: F.col(n) / F.greatest(F.col(of), F.lit(1))
    return rows.withColumns({
        "word_length": 2 * F.log1p(F.col("word_chars") / F.greatest("n_words", F.lit(1))),
        "symbols": 2 * F.sqrt(share("n_symbols", "n_chars")), "repeated_lines": share("n_dup_lines", "n_words"),
        "repeated_words": share("n_repeat_words", "n_words"), "capitals": F.sqrt(share("n_capitals", "n_chars"))})


def _distance(rows: DataFrame) -> DataFrame:
    """Adds ``distance``, squared, from columns mean_i and the Cholesky factor's chol_i_j."""
    for i, name in enumerate(FEATURES):
        rest = F.col(name) - F.col(f"mean_{i}")
        for k in range(i):
            rest = rest - F.col(f"chol_{i}_{k}") * F.col(f"part_{k}")
        rows = rows.withColumn(f"part_{i}", rest / F.col(f"chol_{i}_{i}"))
    parts = [F.col(f"part_{i}") for i in range(len(FEATURES))]
    return rows.withColumn("distance", sum((p * p for p in parts[1:]), parts[0] * parts[0])).drop(*(f"part_{i}" for i in range(len(FEATURES))))


def _shape(core: DataFrame, spread: Column | None = None) -> DataFrame:
    """Mean and Cholesky factor of each group's covariance."""
    size = len(FEATURES)
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    out = core.groupBy("group").agg(
        *[F.avg(name).alias(f"mean_{i}") for i, name in enumerate(FEATURES)],
        *[F.avg(F.col(FEATURES[i]) * F.col(FEATURES[j])).alias(f"cov_{i}_{j}") for i, j in pairs])
    out = out.withColumns({f"cov_{i}_{j}": F.col(f"cov_{i}_{j}") - F.col(f"mean_{i}") * F.col(f"mean_{j}")
                           + (LEAST_DEVIATION ** 2 if i == j else 0) for i, j in pairs})
    for j in range(size):
        square = F.col(f"cov_{j}_{j}")
        for k in range(j):
            square = square - F.col(f"chol_{j}_{k}") * F.col(f"chol_{j}_{k}")
        out = out.withColumn(f"chol_{j}_{j}", F.sqrt(F.greatest(square, F.lit(LEAST_DEVIATION ** 2 / 4))))
        for i in range(j + 1, size):
            cross = F.col(f"cov_{i}_{j}")
            for k in range(j):
                cross = cross - F.col(f"chol_{i}_{k}") * F.col(f"chol_{j}_{k}")
            out = out.withColumn(f"chol_{i}_{j}", cross / F.col(f"chol_{j}_{j}"))
    return out.drop(*(f"cov_{i}_{j}" for i, j in pairs))


def _groups(rows: DataFrame) -> DataFrame:
    """A group for each row: language and source, or all rows of groups too small to estimate."""
    sizes = rows.filter("not base_failed").groupBy("lang", "source").count().filter(F.col("count") >= GROUP_ROWS).select(
        F.col("lang").alias("l"), F.col("source").alias("s"), F.xxhash64("lang", "source").alias("own"))
    known = F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s"))
    return rows.join(sizes, known, "left").withColumn("group", F.coalesce("own", F.lit(0).cast("long"))).drop("l", "s", "own")


def judged(docs: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """One row of statistics per document (doc_id, text_hash: XXH64 of the text) with base_failed, distance and kept.

    base_failed: fewer than 50 words, or over half of the words repeat. Others are
    kept unless they are outliers among their language and source; sources with
    under 200 such texts in a language are judged together.
    """
    rows = text_statistics(docs).withColumn(
        "base_failed", (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    rows = cut_lineage(rows)
    rows = cut_lineage(_features(_groups(rows)))
    sound = rows.filter("not base_failed")
    # Start from the rows near the medians in every single statistic.
    middle = sound.groupBy("group").agg(*[F.percentile_approx(n, 0.5, 1000).alias(f"mid_{i}") for i, n in enumerate(FEATURES)])
    near = sum((F.pow(F.col(n) - F.col(f"mid_{i}"), 2) for i, n in enumerate(FEATURES)), F.lit(0.0))
    measured = sound.join(middle, "group").withColumn("distance", near)
    shape = None
    for _ in range(STEPS):
        bound = measured.groupBy("group").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("bound"))
        newer = cut_lineage(_shape(measured.join(bound, "group").filter("distance <= bound")))
        if shape is not None:
            release(shape)
        shape = newer
        measured = _distance(sound.join(shape, "group"))
    # The core understates the spread: scale distances so that their median is that of the chi-square law.
    size = len(FEATURES)
    scale = measured.groupBy("group").agg(
        F.greatest(F.lit(1.0), F.percentile_approx("distance", 0.5, 1000) / (size * (1 - 2 / (9 * size)) ** 3)).alias("scale"))
    placed = _distance(rows.join(shape, "group", "left")).join(scale, "group", "left")
    distance = F.col("distance") / F.col("scale")
    return placed.select(
        "doc_id", "text_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(distance <= cutoff, F.lit(True))).alias("kept"), distance.alias("distance"))


def keep_sound(docs: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """``docs`` without the rows that :func:`judged` rejects."""
    verdicts = judged(docs, cutoff).filter("not kept").select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).distinct()
    same = docs["doc_id"].eqNullSafe(verdicts["id"]) & (F.xxhash64(docs["text"]) == verdicts["hash"])
    return docs.join(verdicts, same, "left_anti")
