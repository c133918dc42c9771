"""Secrets in texts: fixed patterns, and a conditional random field that adds to them.

The field is a linear chain over white-space separated tokens with the states
outside, begin and inside. Its features are a token's shape, its neighbours and
how much of the text looks like code. It learns from spans that the patterns find in
a bounded sample of texts and from made-up secrets of letters only under names that the
patterns lack, so that it also tags secrets that no pattern describes. Viterbi decoding
runs over every token of every text, for many texts side by side.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts with a pattern match, and as many without, that the field learns from.
SAMPLE_TEXTS = 1000
#: They are looked for among about so many texts, spread evenly over the corpus.
SEARCHED_TEXTS = 1_000_000
KINDS = ("assign", "access", "hex", "model")
_ASSIGN = re.compile(r"(?ai:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
_ACCESS, _HEX = re.compile(r"AKIA[A-Z0-9]+"), re.compile(r"[0-9a-f]{24,}")
_ANY = r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_NAMES = re.compile(r"(?ai:(?<![a-z])pass(?:word|wd|phrase|code|key)?(?![a-z])|pwd|secret|token|api_?key|[a-z][_-]key|auth(?!or|entic)|bearer|credential)")
#: Made-up secrets to learn from: each of these names before each value.
TAUGHT_NAMES = ("pwd:", "pwd =", "PWD=", "passphrase:", "passphrase =", "passcode:", "credentials:", "auth:", "Authorization: Bearer", "ssh-key =")
TAUGHT_VALUES = ("BlueLampRiver", "greenteapotladder", "\"windowcandle\"", "qwertzuiopasdfghjklyxcvbn", "quietmoon,", "copperfinch", "silentmaple")
#: Sentences with such names, or with colons, that hold no secret.
HARMLESS = ("She forgot the passphrase and the password again.", "The bearer of this letter may pass.", "Author: somebody unknown, written yesterday.",
            "Please note: everything closes tomorrow afternoon.", "Their credentials were excellent, and the secret remained one.",
            "Ingredients: strawberries, buttermilk and cinnamon.")
#: Each made-up text counts as so many of the corpus, which may hold secrets that nobody marked.
TAUGHT_WEIGHT = 5.0
#: Windows without a secret that are learned from; each stands for its share of all.
PLAIN_WINDOWS = 2000
SHAPES, FEATURES = 64, 64 * 3 + 4
#: Texts are decoded together up to about so many tokens; a longer one is decoded alone.
TOKENS_AT_ONCE = 500_000


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all pattern matches, by start and then kind."""
    spans = []
    if "=" in text or ":" in text:
        spans += [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _shape(token: str) -> int:
    """Length class, and whether there are digits, letters, a credential's name and a mark of assignment."""
    core = token.strip("\"'.,;:!?()[]{}<>#*$%&|")
    size = 0 if len(core) < 8 else 1 if len(core) < 16 else 2 if len(core) < 32 else 3
    plain = core.isalpha()
    digits, letters = not plain and any(map(str.isdigit, core)), plain or any(map(str.isalpha, core))
    named = len(core) < 20 and bool(_NAMES.search(core))
    return size | digits << 2 | letters << 3 | named << 4 | (("=" in token) or token.endswith(":")) << 5


class _Shapes(dict):
    """Shapes of the tokens met so far, by their bytes."""

    def __missing__(self, token: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        shape = _shape(token.decode("utf-8", "surrogatepass"))
        if len(token) < 64:
            self[token] = shape
        return shape


def _features(text: str, shapes: _Shapes) -> np.ndarray:
    """Feature numbers of every token: its own shape, the previous, the next, and the text's share of code."""
    tokens = text.encode("utf-8", "surrogatepass").split()  # bytes split at ASCII white space, as _WORD does
    own = np.fromiter(map(shapes.__getitem__, tokens), np.int64, len(tokens))
    share = np.count_nonzero(own & 0b100100) / max(1, len(own))
    dense = (share > 0.02) + (share > 0.1) + (share > 0.5)
    before, after = np.concatenate(([0], own[:-1])), np.concatenate((own[1:], [0]))
    return np.stack((own, SHAPES + before[: len(own)], 2 * SHAPES + after[: len(own)], np.full(len(own), 3 * SHAPES + dense)), axis=1)


def _taught() -> list[tuple[str, list[tuple[int, int, str]]]]:
    """Made-up texts with the spans of their secrets."""
    secrets = [(f"{start}{name} {value}{end}", [(len(start), len(f"{start}{name} {value}"), "assign")])
               for name in TAUGHT_NAMES for value in TAUGHT_VALUES for start, end in (("Then set ", " and go on."), ("", ""))]
    return secrets + [(text, []) for text in HARMLESS for _ in TAUGHT_VALUES]


def fit(texts: list[str], steps: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Emission (feature, state) and transition weights by gradient ascent on the conditional likelihood."""
    marked, plain, shapes = [], [], _Shapes()
    for text, spans, worth in [*((text, pattern_spans(text), 1.0) for text in texts), *((*pair, TAUGHT_WEIGHT) for pair in _taught())]:
        features, last, at = _features(text, shapes), None, 0
        labels = np.zeros(len(features), int)
        for k, m in enumerate(_WORD.finditer(text) if spans else ()):
            while at < len(spans) and spans[at][1] <= m.start():
                at += 1
            hit = spans[at] if at < len(spans) and spans[at][0] < m.end() else None
            labels[k] = 0 if hit is None else 2 if last is not None and hit[0] < last[1] else 1
            last = hit
        for k in range(0, len(labels), 16):
            (marked if worth > 1 or labels[k: k + 16].any() else plain).append((features[k: k + 16], labels[k: k + 16], worth))
    every = -(-len(plain) // PLAIN_WINDOWS) or 1
    chains = marked + plain[::every]
    weight = np.array([w for _, _, w in marked] + [float(every)] * (len(chains) - len(marked)))
    emission, transition = np.zeros((FEATURES, 3)), np.zeros((3, 3))
    longest = max(len(y) for _, y, _ in chains)
    x, y, mask = np.zeros((len(chains), longest, 4), int), np.zeros((len(chains), longest), int), np.zeros((len(chains), longest), bool)
    for k, (f, labels, _) in enumerate(chains):
        x[k, : len(labels)], y[k, : len(labels)], mask[k, : len(labels)] = f, labels, True
    speed = [np.full(emission.shape, 1e-6), np.full(transition.shape, 1e-6)]
    known = np.eye(3)[y]
    for _ in range(steps):
        score = np.exp(np.clip(emission[x].sum(axis=2), -30, 30))
        move = np.exp(transition)
        ahead, behind = np.ones_like(score), np.ones_like(score)
        ahead[:, 0] = score[:, 0] / score[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, longest):
            step = (ahead[:, t - 1] @ move) * score[:, t]
            ahead[:, t] = np.where(mask[:, t, None], step / step.sum(axis=1, keepdims=True), ahead[:, t - 1])
        pairs = np.zeros((3, 3))
        for t in range(longest - 2, -1, -1):
            step = (behind[:, t + 1] * score[:, t + 1]) @ move.T
            behind[:, t] = np.where(mask[:, t + 1, None], step / step.sum(axis=1, keepdims=True), behind[:, t])
            joint = ahead[:, t, :, None] * move * (score[:, t + 1] * behind[:, t + 1])[:, None, :]
            joint /= joint.sum(axis=(1, 2), keepdims=True)
            real = known[:, t, :, None] * known[:, t + 1, None, :]
            pairs += ((real - joint) * (mask[:, t + 1] * weight)[:, None, None]).sum(axis=0)
        state = ahead * behind
        state /= state.sum(axis=2, keepdims=True)
        gap = (known - state) * (mask * weight[:, None])[:, :, None]
        slope = np.stack([np.bincount(x.ravel(), np.repeat(gap[:, :, k].ravel(), 4), FEATURES) for k in range(3)], axis=1)
        for weights, g, s in ((emission, slope, speed[0]), (transition, pairs, speed[1])):
            g = g / weight.sum() - 1e-4 * weights
            s += g * g
            weights += 0.3 * g / np.sqrt(s)
    return emission, transition


def decoded(score: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """The likeliest states (Viterbi) of a chain with outside before and after it, from each token's score by state.

    The chain is cut into pieces that advance together. Each piece is first followed from
    every state that may precede it; then the pieces are linked in order, which gives the
    same path as one pass from end to end.
    """
    move = transition.copy()
    move[0, 2] = -np.inf  # inside follows begin or inside only
    width = int(np.sqrt(len(score))) + 1
    pieces = len(score) // width + 1
    steps = np.zeros((pieces * width, 3))
    steps[: len(score)], steps[len(score):, 1:] = score, -np.inf
    steps = np.ascontiguousarray(steps.reshape(pieces, width, 3).transpose(1, 2, 0))
    reach = np.where(np.eye(3, dtype=bool)[:, :, None], 0.0, np.full((3, 3, pieces), -np.inf))
    for step in steps:
        reach = (reach[:, :, None] + move[None, :, :, None]).max(axis=1) + step
    best = np.full((3, pieces + 1), -np.inf)
    best[0, 0] = 0
    for k in range(pieces):
        best[:, k + 1] = (best[:, k, None] + reach[:, :, k]).max(axis=0)
    now, back = best[:, :-1], np.empty((width, 3, pieces), np.int8)
    for t, step in enumerate(steps):
        ways = now[:, None] + move[:, :, None]
        back[t], now = ways.argmax(axis=0), ways.max(axis=0) + step
    entry = np.repeat(np.arange(3)[:, None], pieces, axis=1)
    for came in back[::-1]:
        entry = np.take_along_axis(came, entry, axis=0)
    state, last = np.empty(pieces, np.int64), int(best[:, -1].argmax())
    for k in range(pieces - 1, -1, -1):
        state[k], last = last, int(entry[last, k])
    path, each = np.empty((width, pieces), np.int8), np.arange(pieces)
    for t in range(width - 1, -1, -1):
        path[t], state = state, back[t, state, each]
    return path.T.ravel()[: len(score)]


def _tagged(texts: list[str], weights: tuple[np.ndarray, np.ndarray], shapes: _Shapes) -> Iterator[list[tuple[int, int, str]]]:
    """The field's spans in each text."""
    emission, transition = weights
    ends, scores, waiting = [], [], 0
    apart = np.array([[0.0, -np.inf, -np.inf]])  # between two texts the chain is outside
    for k, text in enumerate(texts):
        scores += [emission[_features(text, shapes)].sum(axis=1), apart]
        ends.append(len(scores[-2]))
        waiting += ends[-1]
        if waiting < TOKENS_AT_ONCE and k + 1 < len(texts):
            continue
        states, at = decoded(np.concatenate(scores), transition), 0
        for same, n in zip(texts[k + 1 - len(ends): k + 1], ends):
            yield _spans(same, states[at: at + n])
            at += n + 1
        ends, scores, waiting = [], [], 0


def _spans(text: str, states: np.ndarray) -> list[tuple[int, int, str]]:
    if not states.any():
        return []
    spans = []
    for m, state in zip(_WORD.finditer(text), states.tolist()):
        if state == 1:
            spans.append((m.start(), m.end(), "model"))
        elif state == 2:
            spans[-1] = (spans[-1][0], m.end(), "model")
    return spans


def _model_spans(text: str, weights: tuple[np.ndarray, np.ndarray]) -> list[tuple[int, int, str]]:
    return next(_tagged([text], weights, _Shapes()))


def _scan(batches: Iterator[pa.RecordBatch], weights: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    join = lambda spans: ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)
    shapes = _Shapes()
    for batch in batches:
        counts, base, everything = [], [], []
        texts = [text or "" for text in batch["text"].to_pylist()]
        for text, tagged in zip(texts, _tagged(texts, weights, shapes)):
            found = pattern_spans(text)
            more = [s for s in tagged if not any(a < s[1] and s[0] < b for a, b, _ in found)]
            counts.append([sum(s[2] == kind for s in found) for kind in KINDS[:3]])
            base.append(join(found))
            everything.append(join(sorted([*found, *more], key=lambda s: (s[0], KINDS.index(s[2])))))
        columns = [pa.array([c[k] for c in counts], pa.int64()) for k in range(3)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns, pa.array(base, pa.string()), pa.array(everything, pa.string())],
                                         ["doc_id", "n_assign", "n_access", "n_hex", "base", "spans"])


def secret_spans(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """``docs`` (doc_id, text) -> doc_id, counts of each pattern, base and spans.

    base and spans list kind:start:end, joined by commas: those of the patterns, and
    those with the field's added. Ends are exclusive; positions are code points. A
    null text counts as empty. Model spans never overlap pattern spans.
    """
    spread = max(1, docs.count() // SEARCHED_TEXTS)
    texts = docs.filter("text is not null").select("text", F.xxhash64("text").alias("key")).filter(
        F.pmod("key", F.lit(spread)) == 0).withColumn("hit", F.col("text").rlike(_ANY))
    sample = []
    for wanted in ("hit", "not hit"):
        chosen = texts.filter(wanted).orderBy("key").limit(sample_texts)
        sample += [r.text for r in chosen.collect()]
    weights = docs.sparkSession.sparkContext.broadcast(fit(sample))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _scan(batches, weights.value),
        f"doc_id {kind}, n_assign long, n_access long, n_hex long, base string, spans string")


def secret_report(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """:func:`secret_spans` with the SHA-256 of ``base`` in place of it."""
    found = secret_spans(docs, sample_texts)
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"), "spans")
