"""Licence notices in wordings that the classifier has not learnt from. The texts around them are made up for the tests."""

from __future__ import annotations

from innsight.llm import licences

WORDINGS = {
    "My tool is licensed under the MIT license, see below.": "mit",
    "This package is provided under the BSD licence.": "bsd",
    "// This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0. If a copy of the MPL was not distributed with this\n"
    "// file, You can obtain one at https://mozilla.org/MPL/2.0/.": "mpl",
    "Redistribution and use in source and binary forms, with or without\r\nmodification, are permitted provided that the conditions\nbelow are met:": "bsd",
    "# Licensed under the Apache License, Version 2.0 (the \"License\");\n# you may not use this file except in compliance with the License.": "apache",
    "The photographs are shared under CC BY-SA 3.0.": "cc-by-sa",
}
PLAIN = ["The speaker read the General Public License aloud to a tired audience.", "We met at the MIT campus and talked about a driving licence.",
         "", " \n\n", None, "\x01\n\x01 mit", "He reserved all rights to the story."]


def test_wordings(spark):
    rows = [(k, f"A first line.\n\n{text}\n\nThe end.") for k, text in enumerate(WORDINGS)] + [(100 + k, text) for k, text in enumerate(PLAIN)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string")  # one row twice
    got = sorted((r.doc_id, r.line, r.family) for r in licences.licence_notices(docs).collect())
    assert got == sorted([*((k, 2, family) for k, family in enumerate(WORDINGS.values())), (0, 2, "mit")])


def test_a_notice_after_a_closed_sentence_stands_alone(spark):
    rows = [(1, "He asked them whether it was all theirs (it was not.)\nAll rights reserved."), (2, "One more line of text that ends with marks.###\nAll rights reserved.")]
    got = sorted((r.doc_id, r.line) for r in licences.licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(1, 1), (2, 1)]


def test_a_notice_without_the_licences_name(spark):
    text = "You may not use this file unless in compliance with the License. You may obtain a copy of the License at apache.org"
    got = licences.licence_notices(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [(r.doc_id, r.line, r.family) for r in got] == [(1, 0, "apache")] and got[0].overlap >= licences.LEAST_OVERLAP


def test_no_documents(spark):
    assert licences.licence_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0
