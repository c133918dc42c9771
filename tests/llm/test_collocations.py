"""Collocations against brute-force counts. All texts here are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from innsight.llm import collocations

FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _expected(rows, least, top):
    f = Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(FOLD)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                f.update((lang or "und", *words[k:k + size]) for k in range(len(words) - size + 1))
    total = Counter()
    for (lang, *words), n in f.items():
        total[lang] += n * (len(words) == 1)
    candidates = {p: n for p, n in f.items() if len(p) > 2 and n >= least}
    out = []
    for (lang, *words), a in candidates.items():
        longer = [n for (other, *w), n in candidates.items() if other == lang and len(w) > len(words)
                  and any(w[k:k + len(words)] == words for k in range(len(w) - len(words) + 1))]
        if any(100 * n >= 50 * a for n in longer):
            continue
        cuts = [(1_000_000 * a * a // (f[lang, *words[:k]] * f[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        out.append((lang, " ".join(words), a, f[lang, *words[:k]], f[lang, *words[k:]], total[lang], score))
    out.sort(key=lambda r: (r[0], -r[6], -r[2], r[1].encode()))
    ranks = Counter()
    ranked = []
    for r in out:
        ranks[r[0]] += 1
        if ranks[r[0]] <= top:
            ranked.append((r[0], ranks[r[0]], *r[1:]))
    return ranked


def _texts():
    rng = random.Random(2)
    words = "made Up über 東京 words of a test x the The in".split(" ")
    rows = []
    for k in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\n", " , "]) for _ in range(rng.randint(0, 60)))
        if k % 3 == 0:
            text += " a fixed passage of seven more odd terms ends here "
        rows.append((text, rng.choice(["en", "fr", None, "und"])))
    return rows + [(None, "en"), ("", None), ("   ", "xx"), ("of the " * 20_000, "en")] + rows[:5]


def test_collocations_equal_brute_force(spark):
    rows = _texts()
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "text string, lang string, w1 string, n int").repartition(3)
    for least, top in ((10, 2000), (4, 25)):
        got = sorted(tuple(r)[:9] for r in collocations.collocations(docs, least=least, top=top).drop("run_words").select(
            "lang", "rank", "phrase", "a", "l", "r", "n", "score").collect())
        assert got == sorted(_expected(rows, least, top))


def test_runs_have_the_length_of_their_passage(spark):
    docs = spark.createDataFrame([("one made up passage that never changes its words. free words", "en")] * 12
                                 + [("free words", "en")] * 3, "text string, lang string")
    got = {r.phrase: r.run_words for r in collocations.collocations(docs).collect()}
    assert got["one made up"] == got["changes its words"] == 9
    assert got["free words"] == 2


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
