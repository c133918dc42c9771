"""Filtering jobs keep the values of every column, whatever its name. All texts are made up for the tests."""

from __future__ import annotations

import pytest

from innsight.llm import mixing, near_duplicates, repeated_lines

NAMES = ["text_hash", "removed_lines", "copies", "row", "left", "runs", "n", "s", "component_id", "row_key"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, f"text number {k} with some words of its own", "src", *[f"{name} {k}" for name in NAMES]) for k in range(6)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in NAMES))


@pytest.mark.parametrize("job", [near_duplicates.drop_near_duplicates, repeated_lines.drop_repeated_lines])
def test_rows_stay_as_they_are(docs, job):
    assert sorted(job(docs).collect()) == sorted(docs.collect())


def test_the_mix_names_its_count_anew(docs):
    got = mixing.mixed_documents(docs)
    assert got.columns == [*docs.columns, "mix_copies"]
    assert got.select(*docs.columns).exceptAll(docs).count() == 0


def test_line_ends_are_no_words(spark):
    passage = "\r\n".join([f"\t w{k} x{k} y{k} z{k} " for k in range(10)])  # 40 words
    longer = passage + "\r\n" + " ".join(f"v{k}" for k in range(12)) + "\r\n"
    rows = spark.createDataFrame([(1, passage), (2, "own\r\n" + passage), (3, longer), (4, "new\r\n" + longer + "end")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in repeated_lines.without_repeated_lines(rows).collect()}
    assert got[2] == "own\r\n" + passage and got[3] == longer
    assert [line for line in got[4].split("\n") if line.strip()] == ["new\r", "end"]
