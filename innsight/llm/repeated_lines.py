"""Passages that repeat across or within documents, found by winnowing over line hashes.

1. Lines with words are hashed. From each line, the shortest run of lines that
   holds ``least_words`` words is one gram.
2. Of all grams that start within the same stretch of words, the smallest hash is
   a fingerprint. Any run of ``sure_words`` words holds at least one, and equal
   runs select equal fingerprints.
3. A fingerprint's first place is the smallest (document, line). Every later place
   is matched with the first one only, and the match is extended line by line both
   ways. Each fingerprint carries the lines around it as far as the next
   fingerprint can be, so no document is joined with another.
4. Matched lines of the later places are deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAST_WORDS, SURE_WORDS = 45, 50


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _fingerprints(docs: DataFrame, least_words: int, sure_words: int) -> DataFrame:
    lines = docs.select("doc_id", _row_key().alias("row_key"), F.posexplode(F.split("text", "\n")).alias("line", "content"))
    bare = F.btrim("content", F.lit(" \t\r\f\x0B"))
    lines = lines.select("doc_id", "row_key", "line", F.xxhash64("content").alias("hash"),
                         F.size(F.split(bare, r"[ \t\r\f\x0B]+")).alias("words"), (bare != "").alias("full"))
    lines = lines.filter("full").drop("full")
    doc = Window.partitionBy("row_key", "doc_id")
    # Rows that repeat both doc_id and text count once.
    lines = lines.withColumn("above", F.lag("line").over(doc.orderBy("line"))).filter("above is null or above < line").drop("above")
    # A longer line counts as sure_words, so that the lines after it stay in reach.
    lines = lines.withColumn("words", F.least("words", F.lit(sure_words)))
    lines = lines.withColumn("start", F.sum("words").over(doc.orderBy("line")) - F.col("words"))
    by_start = doc.orderBy("start")
    gram = by_start.rangeBetween(0, least_words - 1)
    before, after = by_start.rangeBetween(-sure_words, -1), by_start.rangeBetween(1, 2 * sure_words)
    lines = (
        lines.withColumn("run", F.collect_list("hash").over(gram))
        .withColumn("held", F.max(F.col("start") + F.col("words")).over(gram) - F.col("start"))
        .withColumn("left", F.collect_list(F.struct("hash", "line")).over(before))
        .withColumn("right", F.collect_list(F.struct("hash", "line")).over(after)))
    grams = lines.withColumn("gram", F.when(F.col("held") >= least_words, F.xxhash64("run")))
    least = F.min(F.struct(F.col("gram").isNull().alias("short"), "gram", "line"))
    chosen = grams.withColumn("chosen", least.over(by_start.rangeBetween(0, sure_words - least_words))["line"])
    picked = F.array_contains(F.collect_set("chosen").over(by_start.rangeBetween(least_words - sure_words, 0)), F.col("line"))
    return chosen.filter(F.col("gram").isNotNull()).withColumn("picked", picked).filter("picked").select(
        "doc_id", "row_key", "gram", "line",
        F.reverse("left").alias("left"), F.col("right").alias("right"))


def _equal_lines(a: Column, b: Column) -> Column:
    """How many leading entries of two arrays are equal."""
    same = F.transform(F.arrays_zip(a.alias("a"), b.alias("b")), lambda x: F.coalesce(x["a"] == x["b"], F.lit(False)))
    at = F.array_position(same, False)
    return F.when(at == 0, F.size(same)).otherwise(at - 1).cast("int")


def repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS, sure_words: int = SURE_WORDS) -> DataFrame:
    """Runs of lines that an earlier document, or an earlier place of the same one, also has.

    Returns doc_id, row_key (XXH64 of doc_id and text), first and last (line
    numbers from 0, one row per run, runs of a document don't touch). Every run of
    ``sure_words`` words or more that repeats is found, none under ``least_words``.
    Documents come in order of doc_id, those without one first. Rows that repeat
    both doc_id and text count as one document.
    """
    prints = _fingerprints(docs, least_words, sure_words)
    place = F.struct("doc_id", "row_key", "line", F.col("left.hash").alias("left"), F.col("right.hash").alias("right"))
    first = prints.groupBy("gram").agg(F.count("*").alias("places"), F.min(place).alias("origin")).filter("places > 1")
    later = prints.join(first, "gram").filter(
        ~(F.col("doc_id").eqNullSafe(F.col("origin.doc_id")) & (F.col("row_key") == F.col("origin.row_key")) & (F.col("line") == F.col("origin.line"))))
    later = later.withColumn("up", _equal_lines(F.col("left.hash"), F.col("origin.left"))).withColumn(
        "down", _equal_lines(F.col("right.hash"), F.col("origin.right")))
    runs = later.select(
        "doc_id", "row_key",
        F.when(F.col("up") > 0, F.element_at("left.line", F.greatest("up", F.lit(1)))).otherwise(F.col("line")).alias("first"),
        F.when(F.col("down") > 0, F.element_at("right.line", F.greatest("down", F.lit(1)))).otherwise(F.col("line")).alias("last"))
    doc = Window.partitionBy("row_key", "doc_id").orderBy("first", "last")
    reached = F.max("last").over(doc.rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.withColumn("fresh", F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int"))
    runs = runs.withColumn("run", F.sum("fresh").over(doc))
    return runs.groupBy("doc_id", "row_key", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def _cut(docs: DataFrame, least_words: int, sure_words: int) -> DataFrame:
    """Each row of ``docs`` as a struct, its text without later repeats, and the number of removed lines."""
    runs = repeated_lines(docs, least_words, sure_words).groupBy("row_key").agg(
        F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs"))
    rows = docs.select(F.struct("*").alias("row"), _row_key().alias("row_key"))
    marked = rows.join(runs, "row_key", "left").withColumn("lines", F.split("row.text", "\n"))
    stops = F.concat("runs", F.array(F.struct(F.size("lines").alias("first"), F.size("lines").alias("last"))))
    marked = marked.withColumn("stops", F.when(F.col("runs").isNotNull(), stops))
    kept = F.flatten(F.transform("stops", lambda s, i: F.slice(
        F.col("lines"), F.when(i == 0, 1).otherwise(F.col("stops")[i - 1]["last"] + 2).cast("int"),
        F.greatest(F.lit(0), s["first"] - F.when(i == 0, 0).otherwise(F.col("stops")[i - 1]["last"] + 1)).cast("int"))))
    removed = F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"] + 1)
    return marked.select(
        "row", F.when(F.col("runs").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n")).alias("left"),
        F.coalesce(removed, F.lit(0).cast("long")).alias("removed"))


def without_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS, sure_words: int = SURE_WORDS) -> DataFrame:
    """``docs`` with later repeats of passages cut out of ``text``, and removed_lines, their number.

    All other columns stay as they are, but for one named removed_lines, which is
    replaced. A document that consists of repeats keeps its row with an empty text;
    null texts stay null.
    """
    columns = [F.col("left").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "removed_lines"]
    return _cut(docs, least_words, sure_words).select(*columns, F.col("removed").alias("removed_lines"))


def drop_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS, sure_words: int = SURE_WORDS) -> DataFrame:
    """``docs`` with later repeats of passages cut out of ``text`` and n_chars counted again.

    Documents of which no word is left go; those without repeats stay as they are.
    Every other column keeps its values, whatever its name.
    """
    new = {"text": F.col("left")}
    if "n_chars" in docs.columns:
        counted = F.length("left").cast(docs.schema["n_chars"].dataType)
        new["n_chars"] = F.when(F.col("removed") == 0, F.col("row")["n_chars"]).otherwise(counted)
    rest = _cut(docs, least_words, sure_words).filter((F.col("removed") == 0) | F.col("left").rlike(r"[^ \t-\r]"))
    return rest.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
