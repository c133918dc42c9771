"""Licence notices in texts, by a trained paragraph classifier.

Long lines that end inside a sentence are joined with the next one into paragraphs. A
logistic regression over words and word pairs learns licence families from the
notices below and from short ones that name a licence after a granting phrase, and an
unknown class from a bounded sample of the corpus. A prediction counts when its
probability exceeds what ordinary paragraphs reach and when a template confirms it:
most word pairs of one of the family's notices, or a granting phrase and the family's
name. Paragraphs that neither can confirm are not classified.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Common notices of each licence family.
NOTICES = {
    "mit": ["Released under the MIT License.", "This project is licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "apache": ["Licensed under the Apache License, Version 2.0.", "Distributed under the Apache License 2.0.",
               "You may not use this file except in compliance with the License. You may obtain a copy of the License at apache.org"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.", "Distributed under the GNU General Public License.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"],
    "bsd": ["Released under the BSD License.", "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "all-rights-reserved": ["All rights reserved."],
}
#: Words that identify each family, as regular expressions.
NAMES = {
    "mit": ["mit licen[cs]e", "hereby granted free of charge"],
    "apache": ["apache licen[cs]e", "apache 2", "except in compliance with the licen[cs]e"],
    "gpl": ["general public licen[cs]e", "gnu [al]?gpl", "[al]?gpl ?v?[23]"],
    "bsd": ["bsd licen[cs]e", "bsd [234] clause", "[234] clause bsd", "source and binary forms"],
    "mpl": ["mozilla public licen[cs]e", "mpl 2"],
    "cc-by": ["cc by", "commons attribution"],
    "cc-by-nc": ["cc by nc", "commons attribution non ?commercial"],
    "cc-by-sa": ["cc by sa", "commons attribution share ?alike"],
    "all-rights-reserved": ["all rights reserved"],
}
#: Phrases that grant or refuse rights.
GRANTS = ["(licen[cs]ed|released|distributed|available|published|provided|shared) under", "under the terms", "subject to the terms", "governed by",
          "hereby granted", "are permitted", "except in compliance", "all rights reserved"]
#: Short notices to learn from: each of these before each name.
OPENINGS = ["Licensed under", "Released under", "Distributed under", "This software is available under the terms of", "Published under"]
SHORT_NAMES = {
    "mit": ["the MIT License", "the MIT licence"], "apache": ["the Apache License", "the Apache License 2.0"],
    "gpl": ["the GNU General Public License", "the GNU GPL v3", "GPL v2"], "bsd": ["the BSD License", "the BSD 3-Clause License"],
    "mpl": ["the Mozilla Public License", "the MPL 2.0"], "cc-by": ["CC BY 4.0", "Creative Commons Attribution"],
    "cc-by-nc": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial"], "cc-by-sa": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike"],
}
#: Sentences that speak of licences without granting one.
OTHERS = ["The driver's license was renewed last year.", "A fishing licence is required here.", "He reserved all rights to the story, she said.",
          "The general public is welcome.", "The license plate was lost.", "Version 2.0 was released under pressure.",
          "The talk compared the MIT License with the Apache License.", "Many people find the General Public License hard to read."]
SAMPLE_PARAGRAPHS = 2000
#: Shorter lines, such as headings, are not taken for wrapped ones.
LEAST_WRAPPED = 40
LEAST_PROBABILITY, LEAST_OVERLAP = 0.5, 0.8


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^a-z0-9]+"), lambda w: w != "")


def _pairs(words: Column) -> Column:
    """Consecutive word pairs; none for fewer than two words."""
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))),
                      lambda a, b: F.concat_ws(" ", a, b))


def _says(phrases: list[str]) -> str:
    """A pattern for any of the phrases, whatever stands between their words."""
    return r"(?i)\b(?:" + "|".join(x.replace(" ?", "[^a-z0-9]*").replace(" ", "[^a-z0-9]+") for x in phrases) + r")\b"


def _may_overlap(notices: list[list[str]]) -> str:
    """A pattern that every lower-case text with enough word pairs of a notice matches.

    Such a text lacks so few of the pairs that it holds one of any larger choice of them;
    the longest are chosen, as they are rare elsewhere.
    """
    chosen = set()
    for pairs in notices:
        distinct = sorted(set(pairs), key=lambda pair: (-len(pair), pair))
        chosen.update(distinct[: len(distinct) - math.ceil(LEAST_OVERLAP * len(distinct)) + 1])
    return "(?<![a-z0-9])(?:" + "|".join(sorted(chosen)).replace(" ", "[^a-z0-9]+") + ")(?![a-z0-9])"


def _paragraphs(docs: DataFrame) -> DataFrame:
    """doc_id, line (of the paragraph's start, from 0) and text of the paragraphs of each text."""
    numbered = F.array_join(F.transform(F.split("text", "\n"), lambda x, i: F.concat(i.cast("string"), F.lit("\x01"), x)), "\n")
    joined = F.regexp_replace(numbered, rf"(?<![\s\x01])(?<![.!?:][^\w\s\x01]{{0,8}})[ \t\r]*+\n(?<=[^\n\x01]{{{LEAST_WRAPPED}}}\n)\d+\x01(?=[^\S\n]*\S)", " ")
    parts = docs.select("doc_id", F.explode(F.split(joined, "\n")).alias("part")).withColumn("part", F.split("part", "\x01", 2))
    return parts.select("doc_id", F.col("part")[0].cast("int").alias("line"), F.col("part")[1].alias("text"))


def _with_terms(rows: DataFrame) -> DataFrame:
    rows = rows.withColumn("words", _words(F.col("text")))
    return rows.withColumn("pairs", _pairs(F.col("words")))


def _notices(spark) -> DataFrame:
    rows = [(k, text, True) for k, family in enumerate(NOTICES) for text in NOTICES[family]]
    rows += [(k, f"{opening} {name}.", False) for k, family in enumerate(NOTICES) for name in SHORT_NAMES.get(family, []) for opening in OPENINGS]
    return _with_terms(spark.createDataFrame(rows, "label int, text string, template boolean")).coalesce(1)


def _model(notices: DataFrame, ordinary: DataFrame):
    """The fitted classifier and the family probability that ordinary paragraphs stay under."""
    unknown = F.lit(len(NOTICES))
    spark = notices.sparkSession
    others = _with_terms(spark.createDataFrame([(x,) for x in OTHERS], "text string"))
    rows = notices.select(F.col("label").cast("double"), "words", "pairs", F.lit(20.0).alias("weight")).unionByName(
        others.select(unknown.cast("double").alias("label"), "words", "pairs", F.lit(20.0).alias("weight"))).unionByName(
        ordinary.select(unknown.cast("double").alias("label"), "words", "pairs", F.lit(1.0).alias("weight")))
    rows = rows.withColumn("terms", F.concat("words", "pairs")).coalesce(1).cache()
    steps = [HashingTF(inputCol="terms", outputCol="features", numFeatures=1 << 14, binary=True),
             LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=25, family="multinomial")]
    model = Pipeline(stages=steps).fit(rows)
    best = F.array_max(F.slice(vector_to_array("probability"), 1, len(NOTICES)))
    usual = model.transform(rows.filter("weight = 1")).agg(F.percentile_approx(best, 0.999)).first()[0] or 0.0
    rows.unpersist()
    return model, max(LEAST_PROBABILITY, usual)


def licence_notices(docs: DataFrame, sample_paragraphs: int = SAMPLE_PARAGRAPHS) -> DataFrame:
    """Paragraphs that state a licence: doc_id, line (the first, from 0), family, probability, overlap.

    overlap is the share of a known notice's word pairs that the paragraph holds; it may
    be low where a granting phrase and the licence's name confirm the family. Null and
    empty texts have none. Rows that repeat a document repeat its notices.
    """
    spark = docs.sparkSession
    notices = _notices(spark).cache()
    known = [(r.label, r.pairs) for r in notices.filter("template").collect()]
    named = _says([x for names in NAMES.values() for x in names])
    # No text that a template or a name can confirm fails this test.
    possible = F.col("text").rlike(named) | F.lower("text").rlike(_may_overlap([pairs for _, pairs in known]))
    lines = _paragraphs(docs.filter(possible)).filter(possible)
    ordinary = docs.filter("text is not null").select(F.xxhash64("text").alias("key"), F.substring_index("text", "\n", -1).alias("text"))
    # About five times the sample, evenly spread, before the smallest keys are taken.
    ordinary = ordinary.filter(F.pmod("key", F.lit(max(1, docs.count() // (5 * sample_paragraphs)))) == 0)
    ordinary = ordinary.filter(~F.lower("text").rlike("licen[cs]e|rights|copyright|permission")).orderBy("key").limit(sample_paragraphs)
    model, bound = _model(notices, _with_terms(ordinary.select("text")))
    notices.unpersist()
    lines = _with_terms(lines).withColumn("terms", F.concat("words", "pairs"))
    scored = model.transform(lines).withColumn("chances", F.slice(vector_to_array("probability"), 1, len(NOTICES)))
    scored = scored.withColumn("probability", F.array_max("chances"))
    scored = scored.withColumn("label", (F.array_position("chances", F.col("probability")) - 1).cast("int"))
    share = [F.when(F.col("label") == label, F.size(F.array_intersect("pairs", F.array(*map(F.lit, ps)))) / len(set(ps))) for label, ps in known]
    names = F.array(*map(F.lit, NOTICES))
    found = scored.withColumn("overlap", F.greatest(*share, F.lit(0.0)))
    by_name = F.lit(False)
    for label, family in enumerate(NOTICES):
        by_name = by_name | ((F.col("label") == label) & F.col("text").rlike(_says(NAMES[family])))
    confirmed = (F.col("overlap") >= LEAST_OVERLAP) | (F.col("text").rlike(_says(GRANTS)) & by_name)
    return found.filter((F.col("probability") > bound) & confirmed).select(
        "doc_id", "line", names[F.col("label")].alias("family"), "probability", "overlap")
