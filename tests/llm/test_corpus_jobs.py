"""Corpus jobs against brute force on small rows. All texts, keys and pages here are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from innsight.llm import (context_tree, decontamination, licences, mixing, near_duplicates, page_text, preferences,
                          quality_rules, repeated_lines, secret_scan)

SPACE = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice("alpha beta gamma delta omega é東京 über kappa sigma tau rho".split()) + str(rng.randrange(60)) for _ in range(n)]


def _texts() -> dict[int, str | None]:
    """Copies, near copies, shared passages, and odd rows: null, empty, blank, short and very long."""
    base, texts = _words(1, 300), {}
    for k in range(12):
        words = list(base)
        words[20 * k] = "changed"
        texts[k] = " ".join(words)
    texts |= {20: texts[0], 21: texts[0].upper(), 22: None, 23: "", 24: " \n\t", 25: "one two", 26: "One\nTWO", 27: " ".join(_words(2, 30000))}
    passage = " ".join(_words(3, 70))
    texts |= {30 + k: " ".join(_words(40 + k, 90)) + "\n" + passage + "\nend" for k in range(6)}
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "abc"[i % 3] if i % 5 else None, None) for i, t in _texts().items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_equal_brute_force(docs, empty):
    sets = {}
    for i, text in _texts().items():
        w = re.findall(SPACE, (text or "").translate(FOLD))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 85 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs, percent=85).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def _variants(count: int, seed: int) -> list[str]:
    """One text with up to five words replaced, left out or added, some of them alike."""
    rng, base = random.Random(seed), _words(7, 150)
    texts = []
    for k in range(count):
        words = list(base)
        for _ in range(rng.randrange(6)):
            at = rng.randrange(len(words))
            words[at: at + rng.randrange(2)] = [rng.choice((f"new{rng.randrange(10**6)}", "usual"))] * (rng.random() < 0.8)
        texts.append(" ".join(words[: rng.choice((150, 150, 150, rng.randrange(90, 150)))]))
    return texts


def _links(sets: list[np.ndarray], percent: int) -> set[tuple[int, int]]:
    shared = lambda a, b: len(np.intersect1d(a, b, assume_unique=True))
    return {(i, j) for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2)
            if 100 * shared(a, b) >= percent * (len(a) + len(b) - shared(a, b))}


@pytest.mark.parametrize("percent", [60, 80, 85, 95])
def test_near_copies_share_a_leading_difference(percent):
    hub, *sets = [near_duplicates.shingle_set(t.encode()) for t in [" ".join(_words(7, 150)), *_variants(250, 3)]]
    sets = [s for s in sets if len(s) != len(hub) or (s != hub).any()]
    keys, leading, linked = zip(*(near_duplicates.differences(s, hub, percent) for s in sets))
    apart = [len(np.setxor1d(s, hub)) for s in sets]
    for i, j in _links(sets, percent):
        if linked[i] and linked[j]:
            continue
        common = np.intersect1d(keys[i], keys[j])
        assert len(common)
        a, b = (int(np.searchsorted(keys[k], common[0])) for k in (i, j))
        assert a < leading[i] or b < leading[j]
        unlike = apart[i] + apart[j] - 2 * min(apart[i] - a, apart[j] - b)
        assert (100 + percent) * unlike <= (100 - percent) * (len(sets[i]) + len(sets[j]))


def test_variants_of_one_text_are_not_all_compared(spark, monkeypatch):
    texts, met = _variants(600, 4), []
    meetings = near_duplicates._meetings

    def counted(*args):
        met.append(meetings(*args).count())
        return meetings(*args)

    monkeypatch.setattr(near_duplicates, "_meetings", counted)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(rows, percent=85).collect()}
    want = {i: i for i in range(len(texts))}
    for i, j in _links([near_duplicates.shingle_set(t.encode()) for t in texts], 85):
        a, b = sorted((want[i], want[j]))
        want = {k: a if v == b else v for k, v in want.items()}
    assert got == want
    # The first pass compares every member of the 25 bands' groups with one leader.
    assert sum(met[1:]) < 10 * len(texts)


def test_near_duplicates_keep_one_of_repeated_rows(spark):
    text = " ".join(_words(5, 50))
    rows = spark.createDataFrame([(1, text, "x"), (1, text, "x"), (None, text, "x"), (2, "other words", "x")], "doc_id long, text string, node string")
    kept = near_duplicates.drop_near_duplicates(rows)
    assert kept.columns == rows.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 2]


def test_contamination_equals_brute_force(spark, docs, empty):
    items = [(1, " ".join(_words(3, 25))), (2, "one TWO"), (3, None), (4, ""), (5, " ".join(_words(99, 20))), (6, " ".join(_words(1, 300)[100:115]))]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(FOLD))
    expected = {}
    for i, text in _texts().items():
        w, hit, names = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            for k in range(max(1, len(p) - 9) if p else 0):
                window = p[k:k + 10]
                for at in range(len(w) - len(window) + 1):
                    if w[at] == window[0] and w[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        names.add(str(item))
        expected[i] = (len(w), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in decontamination.contamination(docs, benchmark).collect()}
    assert got == expected
    clean = {r.doc_id for r in decontamination.remove_contaminated(docs, benchmark).collect()}
    assert clean == {i for i, x in expected.items() if not x[4]}
    assert decontamination.contamination(empty, benchmark).count() == 0
    assert decontamination.contamination(docs, benchmark.limit(0)).filter("contaminated").count() == 0


def test_repeated_passages_are_cut_from_later_documents(docs, empty):
    got = {r.doc_id: r for r in repeated_lines.without_repeated_lines(docs).collect()}
    texts = _texts()
    assert got[30].text == texts[30] and got[30].removed_lines == 0
    for k in range(31, 36):
        lines = texts[k].split("\n")
        assert got[k].text.split("\n")[0] == lines[0] and lines[1] not in got[k].text
    assert got[20].text == "" and got[22].text is None and got[25].text == texts[25]
    assert repeated_lines.without_repeated_lines(empty).count() == 0


def test_short_lines_after_a_long_one_are_cut_with_it(spark):
    passage = "\n".join([" ".join(_words(70, 20)), " ".join(_words(71, 130)), " ".join(_words(72, 12)), "the end"])
    rows = spark.createDataFrame([(1, passage), (2, passage), (3, "own start\n" + passage + "\nown end")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in repeated_lines.without_repeated_lines(rows).collect()}
    assert got == {1: passage, 2: "", 3: "own start\nown end"}


def test_repeated_rows_lose_passages_of_earlier_documents(spark):
    passage = "\n".join(" ".join(_words(80 + k, 9)) for k in range(12))
    rows = spark.createDataFrame([(1, "first\n" + passage), *[(2, "second\n" + passage + "\nend")] * 2], "doc_id long, text string")
    got = sorted((r.doc_id, r.text, r.removed_lines) for r in repeated_lines.without_repeated_lines(rows).collect())
    assert got == [(1, "first\n" + passage, 0), (2, "second\nend", 12), (2, "second\nend", 12)]


def test_quality_statistics_and_outliers(spark, docs, empty):
    got = {r.doc_id: r for r in quality_rules.judged(docs).collect()}
    for i, text in _texts().items():
        w = re.findall(SPACE, text or "")
        windows, repeated = Counter(zip(w, w[1:], w[2:])), set()
        for k in range(len(w) - 2):
            if windows[tuple(w[k:k + 3])] > 1:
                repeated.update((k, k + 1, k + 2))
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert got[i].base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
    assert quality_rules.judged(empty).count() == 0
    sound = [(k, " ".join(_words(k, 80)), "en", "s", 0) for k in range(250)]
    junk = [(900 + k, " ".join(x + "$$#" for x in _words(900 + k, 80)), "en", "s", 0) for k in range(10)]
    kept = {r.doc_id for r in quality_rules.keep_sound(spark.createDataFrame(sound + junk, SCHEMA)).collect()}
    assert kept == set(range(250))


def test_mix_meets_targets(spark, empty):
    rows = [(k, " ".join(["w"] * (k % 90 + 1)), "en", ["a", "b", "c", None][k % 4 if k % 3 else 0], 0) for k in range(2000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mixing.mixture(docs)
    sums = got.join(docs.select("doc_id", "source"), "doc_id").groupBy("source").agg(
        F.sum("taken").alias("taken"), F.max("target").alias("target"), F.sum("size").alias("size"), F.max("copies").alias("copies")).collect()
    assert abs(sum(r.target for r in sums) - 1.5 * sum(r["size"] for r in sums)) < 1e-3
    for r in sums:
        assert r.target <= 2 * r["size"] + 1e-6 and r.copies <= 2 and abs(r.taken - r.target) <= 100
    assert got.exceptAll(mixing.mixture(docs)).count() == 0
    assert mixing.mixture(empty).count() == 0


def test_secret_patterns_and_model(spark):
    code = hashlib.sha1(b"made up").hexdigest()  # made-up credentials
    text = f'é secret: token: abcdefgh\nAPI_KEY="{code}" AKIA{"Z" * 16} password=abc'
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in secret_scan.secret_spans(rows).collect()}
    at = text.index("API_KEY")
    assert (got[1].n_assign, got[1].n_access, got[1].n_hex) == (1, 1, 1)
    assert got[1].base.startswith(f"assign:{at}:{at + 9 + 40},hex:{at + 9}:")
    assert got[2].base == got[3].spans == ""


def test_random_field_learns_a_shape_without_a_pattern():
    keys = [hashlib.sha1(str(k).encode()).hexdigest() for k in range(60)]  # made-up keys
    weights = secret_scan.fit([f"{' '.join(_words(k, 12))} token = \"{key}\" and then more" for k, key in enumerate(keys)])
    unseen = f"use passkey = \"{keys[0].upper()}\" and go"
    assert not secret_scan.pattern_spans(unseen)
    spans = list(secret_scan._model_spans(unseen, weights))
    assert any(unseen[a:b].find(keys[0].upper()) >= 0 for a, b, _ in spans)


def test_secrets_of_letters_only_under_other_names(spark):
    texts = {"We wrote it down. pwd: CorrectHorseBattery was it": "CorrectHorseBattery", "passphrase: correcthorsestaple": "correcthorsestaple",
             "Authorization: Bearer abcdefghijklmnopq": "abcdefghijklmnopq",
             "Everything here is plain prose, dear author: thank you.": None}  # made-up credentials
    rows = [(k, text) for k, text in enumerate(texts)]
    got = {r.doc_id: r for r in secret_scan.secret_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for (k, text), secret in zip(rows, texts.values()):
        if secret:
            assert got[k].base == "" and got[k].spans.startswith("model:") and got[k].spans.endswith(f":{text.index(secret) + len(secret)}")
    assert got[3].spans == ""


def test_decoding_equals_brute_force():
    rng = np.random.default_rng(3)
    for n in (1, 2, 4, 7):
        score, move = rng.normal(size=(n, 3)), rng.normal(size=(3, 3))
        paths = [p for p in itertools.product(range(3), repeat=n) if all(b != 2 or a for a, b in zip((0, *p), p))]
        value = lambda p: sum(score[range(n), p]) + sum(move[a, b] for a, b in zip((0, *p), (*p, 0)))
        assert tuple(secret_scan.decoded(score, move)) == max(paths, key=value)


def test_text_scores(docs, empty):
    got = {r.doc_id: r for r in context_tree.text_scores(docs).collect()}
    words = {i: [*re.findall(SPACE, (t or "").translate(FOLD)), "\0"] for i, t in _texts().items()}
    counts = Counter(w for i, ws in words.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in ws)
    total = sum(counts.values())
    for i, ws in words.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0
    assert context_tree.text_scores(empty).count() == 0


def test_context_tree_equals_brute_force():
    text = ("abracadabra é " * 3 + "abrakadabra bar cab " * 2).encode()
    data = [(bytes(7) + text + b"\0")[k: k + 8][::-1] for k in range(len(text) + 1)]  # own byte, then its context, the latest first
    log_kt = lambda z, o: math.lgamma(z + 0.5) + math.lgamma(o + 0.5) - math.lgamma(z + o + 1) - math.log(math.pi)

    def node(rows, depth, level, asked):
        """Log probability of the decisions in rows, and the chance of a one after the context asked for."""
        ones = sum(r[0] >> (7 - level) & 1 for r in rows)
        own, estimate = log_kt(len(rows) - ones, ones), (ones + 0.5) / (len(rows) + 1)
        if depth == 7:
            return own, estimate
        below = {c: node([r for r in rows if r[depth + 1] == c], depth + 1, level, asked) for c in {r[depth + 1] for r in rows} | {asked[depth + 1]}}
        both = np.logaddexp(own, sum(x[0] for x in below.values())) - math.log(2)
        share = math.exp(own - math.log(2) - both)
        return both, share * estimate + (1 - share) * below[asked[depth + 1]][1]

    asked = [data[9], data[30], data[-1], data[40]]
    keys, times = np.unique(context_tree.contexts(text), return_counts=True)
    branches = context_tree.Branches(keys, times)
    costs = branches.costs(context_tree.top_weights(*branches.evidence()))
    for row in asked:
        ones = [node([r for r in data if r[0] >> (8 - k) == row[0] >> (8 - k)], 0, k, row)[1] for k in range(8)]
        want = sum(math.log10(one if row[0] >> (7 - k) & 1 else 1 - one) for k, one in enumerate(ones))
        got = costs[np.searchsorted(keys, context_tree.contexts(text)[data.index(row)])]
        assert got == pytest.approx(want, abs=1e-6)


def test_context_tree_is_a_distribution():
    text = " ".join(_words(5, 400)).encode()
    seen, times = np.unique(context_tree.contexts(text), return_counts=True)
    keys = np.unique((seen[:50, None] >> 8 << 8 | np.arange(256, dtype=np.uint64)).ravel())
    every = np.union1d(keys, seen)
    counts = np.zeros(len(every), np.int64)
    counts[np.searchsorted(every, seen)] = times
    branches = context_tree.Branches(every, counts)
    costs = branches.costs(context_tree.top_weights(*branches.evidence()))
    assert np.allclose((10.0 ** costs[np.searchsorted(every, keys)]).reshape(-1, 256).sum(axis=1), 1, atol=1e-6)


def test_text_scores_use_long_contexts(spark):
    rng = random.Random(1)
    text = lambda: "".join(f"{d}.....{d}" for d in (rng.choice("12345678") for _ in range(300)))
    got = context_tree.text_scores(spark.createDataFrame([(k, text()) for k in range(40)], "doc_id long, text string")).filter("held_out").collect()
    # One digit of each pair is free, the other follows from the one six bytes before.
    assert got and all(r.score > -300 * math.log10(8) * 1.2 for r in got)


def test_main_text_of_pages(spark):
    page = ("<html><head><title>t</title></head><body><header>Top</header><nav><a>Menu</a></nav><div class='cookie-notice'>Accept</div>"
            "<div class='post-{0}'><h1>Title &amp; more</h1><p>First <b>part</b>\n of it<br>here.<p>Second part of the long text {0}.</div>"
            "<div id=comments><p>Nice!</p></div><script>x='<p>no</p>'</script><footer>End</footer></body></html>")
    rows = [(k, f"http://h.example/{k}", page.format(k)) for k in range(5)] + [(9, None, None), (10, "http://h.example/x", "<p>only this"), (11, "bad", "")]
    got = {r.page_id: r for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3].text == "Title & more\nFirst part of it here.\nSecond part of the long text 3."
    assert got[9].text == got[11].text == "" and got[10].text == "only this" and got[10].n_chars == 9


@pytest.mark.parametrize("around, inner", [("article", "body"), ("div class=post", "body"), ("div class=x", "body"), ("div class=x", "content")])
def test_main_text_keeps_what_stands_beside_the_body_container(spark, around, inner):
    body = "<h1>Headline</h1><p>Standfirst.</p><div class=" + inner + ">" + "<p>A long paragraph of the article.</p>" * 20 + "</div><p>Written by A. Author.</p>"
    page = "<html><body><nav>Menu</nav><" + around + ">" + body + "</" + around.split()[0] + "><div class=sidebar>Other news</div></body></html>"
    rows = spark.createDataFrame([(k, f"http://h.example/{k}", page) for k in range(3)], "page_id long, url string, html string")
    want = "\n".join(["Headline", "Standfirst.", *["A long paragraph of the article."] * 20, "Written by A. Author."])
    assert {r.text for r in page_text.main_text(rows).collect()} == {want}


def test_licence_notices(spark, docs):
    rows = docs.select("doc_id", "text").unionByName(spark.createDataFrame(
        [(100, "x y z\nReleased under the MIT License."), (101, "The driver's license was renewed."), (102, "All rights reserved.")], "doc_id long, text string"))
    assert {(r.doc_id, r.line, r.family) for r in licences.licence_notices(rows).collect()} == {(100, 1, "mit"), (102, 0, "all-rights-reserved")}


def test_preference_examples(spark):
    turn = lambda role, text: {"role": role, "text": text}  # made-up chats
    start = [turn("user", "Hi"), turn("assistant", "Hello"), turn("user", "Why?")]
    rows = [(1, [*start, turn("assistant", "Because.")], [*start, turn("assistant", "No.")]), (2, start, start), (3, None, start)]
    kind = "array<struct<role: string, text: string>>"
    got = {r.pair_id: r for r in preferences.preference_examples(spark.createDataFrame(rows, f"pair_id long, chosen {kind}, rejected {kind}")).collect()}
    assert got[1].prompt_turns == 3 and got[1].usable and got[1].prompt.count("<|end|>") == 3
    assert [(t.text, t.learn) for t in got[1].chosen] == [("<|assistant|>\nBecause.<|end|>\n", True)]
    assert not got[2].usable and got[3].prompt == "" and not got[3].usable
