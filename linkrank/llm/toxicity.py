"""Toxic spans and document scores from a linear-chain conditional random field.

Each word is in one of two states, plain or toxic.  Words speak for a state
through their own form and their first letters; a transition matrix lets
neighbours agree.  The field is trained on words labelled from documents: a word
of a toxic document counts as toxic if its form or beginning hardly occurs in
clean ones.  Forward-backward marginals give the toxic spans of any text, and
their mass gives its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkrank.llm.words import Words, find_words, slices

#: A word begins with so many bytes that may mark it, besides its whole form.
HEADS = (4, 6)
FILTER_BITS = 20
#: Log likelihood that a form must gain from the labels; among a million forms few reach it by chance.
CHANCE = 12.0


@dataclass
class Field:
    """A trained field: sorted form hashes with weights, bias, log transitions and score curve."""

    forms: np.ndarray
    weights: np.ndarray
    bias: float
    moves: np.ndarray
    curve: tuple[float, float]

    def leaning(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Per word the log potential of the toxic state, and whether any known form speaks."""
        score, known = np.full(len(words.hashes), self.bias), np.zeros(len(words.hashes), bool)
        maybe = np.zeros(1 << FILTER_BITS, bool)
        maybe[(self.forms & np.uint64(len(maybe) - 1)).astype(np.int64)] = True
        for hashes in forms_of(words):
            at = np.flatnonzero(maybe[(hashes & np.uint64(len(maybe) - 1)).astype(np.int64)])
            place = np.minimum(np.searchsorted(self.forms, hashes[at]), max(len(self.forms) - 1, 0))
            hit = self.forms[place] == hashes[at] if len(self.forms) else np.zeros(0, bool)
            score[at[hit]] += self.weights[place[hit]]
            known[at[hit]] = True
        return score, known


def forms_of(words: Words) -> list[np.ndarray]:
    """Hashes of each word's form and beginnings, each kind in a space of its own."""
    return [hashes ^ np.uint64(kind) for kind, hashes in enumerate((words.hashes, *words.heads))]


def marginals(leaning: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many texts side by side.

    ``first`` bounds the texts in ``leaning``.  Returns each word's probability
    of the toxic state and the expected counts of the four transitions.
    """
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = first[:-1][order], sizes[order]
    longest = int(sizes[0]) if len(sizes) else 0
    running = np.searchsorted(-sizes, -np.arange(longest), "left")  # texts longer than k
    potential, step = np.exp(np.clip(leaning, -30, 30)), np.exp(moves)
    ahead = np.empty((2, len(leaning)))
    for k in range(longest):
        at = starts[: running[k]] + k
        if k:
            a, b = ahead[0, at - 1], ahead[1, at - 1]
            plain, toxic = a * step[0, 0] + b * step[1, 0], a * step[0, 1] + b * step[1, 1]
        else:
            plain = toxic = np.ones(len(at))
        toxic = toxic * potential[at]
        total = plain + toxic
        ahead[0, at], ahead[1, at] = plain / total, toxic / total
    found, counts = np.empty(len(leaning)), np.zeros((2, 2))
    plain, toxic = np.ones(len(sizes)), np.ones(len(sizes))
    for k in range(longest - 1, -1, -1):
        n = running[k]
        at = starts[:n] + k
        if k + 1 < longest and (m := running[k + 1]):
            u, v = plain[:m].copy(), toxic[:m] * potential[at[:m] + 1]
            pairs = np.array([[ahead[i, at[:m]] * step[i, j] * (u, v)[j] for j in (0, 1)] for i in (0, 1)])
            counts += (pairs / pairs.sum((0, 1))).sum(2)
            a, b = step[0, 0] * u + step[0, 1] * v, step[1, 0] * u + step[1, 1] * v
            plain[:m], toxic[:m] = a / (a + b), b / (a + b)
        p, q = ahead[0, at] * plain[:n], ahead[1, at] * toxic[:n]
        found[at] = q / (p + q)
    return found, counts


def _mass(found: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text, the summed probability of its toxic words."""
    sums = np.r_[0, np.cumsum(np.where(found >= 0.5, found, 0))]
    return sums[first[1:]] - sums[first[:-1]]


def _windows(words: Words, label: np.ndarray, at: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word places of windows around ``at`` within their texts, and the windows' bounds."""
    text = words.text_of()[at]
    low, high = np.maximum(at - reach, words.first[text]), np.minimum(at + reach + 1, words.first[text + 1])
    bounds = np.r_[0, np.cumsum(high - low)]
    places = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - low, high - low)
    return places, bounds, label[places]


def fit(texts: pa.Array, toxic: np.ndarray, most_forms: int = 20_000, rounds: int = 60, windows: int = 6000, reach: int = 8) -> Field:
    """Train a field on documents labelled as a whole."""
    words = find_words(texts, blanks=PUNCTUATION, heads=HEADS)
    text, n_toxic = words.text_of(), int(toxic.sum())
    n_clean = len(toxic) - n_toxic
    none = Field(np.zeros(0, np.uint64), np.zeros(0), -20.0, np.zeros((2, 2)), (float(np.log((n_toxic + 0.5) / (n_clean + 0.5))) if n_toxic and n_clean else -4.0, 0.0))
    if not n_toxic or not n_clean or not 0 < toxic[text].sum() < len(text):
        return none
    forms, odds = [], []
    before = np.r_[np.uint64(0), words.hashes[:-1]]
    before[words.first[:-1][np.diff(words.first) > 0]] = 0
    for hashes in forms_of(words):
        # Copies of a document repeat its neighbours too, so each neighbour counts once.
        form, kind = _distinct_uses(hashes, before, toxic[text])
        form, inverse = np.unique(form, return_inverse=True)
        bad = np.bincount(inverse, kind, len(form))
        good = np.bincount(inverse, 1 - kind, len(form))
        share = toxic[text].mean()
        lean = np.log((bad + 0.1) / share) - np.log((good + 0.5) / (1 - share))
        expected = (bad + good) * share
        gain = bad * np.log(np.maximum(bad, 1e-9) / expected) + good * np.log(np.maximum(good, 1e-9) / (bad + good - expected))
        keep = (lean > 2) & (gain > CHANCE)
        forms.append(form[keep])
        odds.append(lean[keep])
    forms, odds = np.concatenate(forms), np.concatenate(odds)
    best = np.argsort(-odds, kind="stable")[:most_forms]
    best = best[np.argsort(forms[best])]
    field = Field(forms[best], odds[best], 0.0, np.zeros((2, 2)), (0.0, 1.0))
    if not len(best):
        return none
    _, known = field.leaning(words)
    labels = (known & (toxic[text] == 1)).astype(np.float64)

    rng = np.random.default_rng(0)
    hits = np.flatnonzero(known)
    at = np.r_[rng.permutation(hits)[:windows], rng.integers(0, len(text), windows // 4)]
    places, bounds, wanted = _windows(words, labels, at, reach)
    part = Words(words.hashes[places], words.heads[:, places], places, places, bounds)
    rows, columns = [], []
    for hashes in forms_of(part):
        place = np.minimum(np.searchsorted(field.forms, hashes), len(field.forms) - 1)
        hit = np.flatnonzero(field.forms[place] == hashes)
        rows.append(hit)
        columns.append(place[hit])
    rows, columns = np.concatenate(rows), np.concatenate(columns)
    inner = np.ones(len(places), bool)
    inner[bounds[1:] - 1] = False
    state = wanted.astype(int)
    seen = np.bincount(state[:-1][inner[:-1]] * 2 + state[1:][inner[:-1]], minlength=4).reshape(2, 2)

    # Gradient ascent on the labelled windows' likelihood, step sizes by past gradients.
    theta = np.r_[np.zeros(len(field.forms)), -3.0, np.zeros(4)]
    past = np.full(len(theta), 1e-3)
    for _ in range(rounds):
        lean = theta[-5] + np.bincount(rows, theta[columns], len(places))
        found, moved = marginals(lean, bounds, theta[-4:].reshape(2, 2))
        missing = wanted - found
        slope = np.r_[np.bincount(columns, missing[rows], len(field.forms)), missing.sum(), (seen - moved).ravel()] - 0.05 * theta
        past += slope**2
        theta += 0.7 * slope / np.sqrt(past)
    field = Field(field.forms, theta[:-5], float(theta[-5]), theta[-4:].reshape(2, 2), (0.0, 1.0))

    x = np.log1p(document_mass(field, words)[0])
    a, b = -2.0, 2.0
    for _ in range(50):  # Newton steps of a logistic curve, held back a little
        p = 1 / (1 + np.exp(-(a + b * x)))
        w = p * (1 - p) + 1e-6
        h = np.array([[w.sum() + 1, (w * x).sum()], [(w * x).sum(), (w * x * x).sum() + 1]])
        da, db = np.linalg.solve(h, [(toxic - p).sum() - a, ((toxic - p) * x).sum() - b])
        a, b = a + np.clip(da, -1, 1), b + np.clip(db, -1, 1)
    field.curve = (float(a), float(b))
    return field


def _distinct_uses(hashes: np.ndarray, before: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Form and document kind of each distinct (form, word before it, kind)."""
    order = np.lexsort((before, hashes, kind))
    h, b, k = hashes[order], before[order], kind[order]
    new = np.r_[True, (h[1:] != h[:-1]) | (b[1:] != b[:-1]) | (k[1:] != k[:-1])]
    return h[new], k[new]


def document_mass(field: Field, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Per text the mass of its toxic words; per word its probability, 0 in texts without a known form."""
    lean, known = field.leaning(words)
    any_known = np.r_[0, np.cumsum(known)]
    texts = np.flatnonzero(any_known[words.first[1:]] > any_known[words.first[:-1]])
    sizes = np.diff(words.first)[texts]
    bounds = np.r_[0, np.cumsum(sizes)]
    places = np.arange(bounds[-1]) + np.repeat(words.first[:-1][texts] - bounds[:-1], sizes)
    found = np.zeros(len(lean))
    found[places] = marginals(lean[places], bounds, field.moves)[0]
    return _mass(found, words.first), found


#: Bytes of text scored at a time; a worker needs some thirty times as much memory.
SLICE = 1 << 22
#: ASCII without letters and digits.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_toxic: int = 1000, most_clean: int = 2000) -> Field:
    """Train on at most so many toxic and clean labelled documents, chosen by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``toxic``; null labels and null texts are left
    out.  Without documents of both kinds every text gets one low score.
    """
    by_hash = F.xxhash64("doc_id")
    chosen = [labels.where((F.col("toxic") == kind) & F.col("doc_id").isNotNull()).select("doc_id", "toxic").distinct().orderBy(by_hash, "doc_id").limit(most) for kind, most in ((1, most_toxic), (0, most_clean))]
    sample = F.broadcast(chosen[0].unionAll(chosen[1]))  # bounded by the two limits
    found = docs.select("doc_id", "text").where("text IS NOT NULL").join(sample, "doc_id").orderBy("doc_id", "text").select("text", "toxic").toArrow()
    return fit(found["text"].combine_chunks() if len(found) else pa.array([], pa.string()), found["toxic"].to_numpy().astype(np.int64))


def score_toxicity(docs: DataFrame, field: Field, with_text: bool = False) -> DataFrame:
    """Score every ``text``: ``doc_id``, ``score`` (0 to 1) and ``spans`` of toxic words.

    Spans are (start, end) in bytes of the UTF-8 text.  A null or empty text has
    no spans and the lowest score; other columns are left out, but for ``text``
    itself where ``with_text`` asks for it.
    """

    kept = ["doc_id", "text"] if with_text else ["doc_id"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, most_bytes=SLICE)):
            words = find_words(batch.column(1), blanks=PUNCTUATION, heads=HEADS)
            mass, found = document_mass(field, words)
            toxic = np.r_[False, found >= 0.5, False]
            new_text = np.zeros(len(toxic), bool)
            new_text[words.first] = True
            begin = np.flatnonzero(toxic[1:-1] & (~toxic[:-2] | new_text[: len(found)]))
            end = np.flatnonzero(toxic[1:-1] & (~toxic[2:] | new_text[1 : len(found) + 1]))
            text = np.searchsorted(words.first, begin, "right") - 1
            from_bytes = words.text_starts[text]
            spans = pa.StructArray.from_arrays([pa.array(words.starts[begin] - from_bytes), pa.array(words.ends[end] - from_bytes)], ["start", "end"])
            bounds = pa.array(np.searchsorted(begin, words.first).astype(np.int32))
            curve = 1 / (1 + np.exp(-(field.curve[0] + field.curve[1] * np.log1p(mass))))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(curve), pa.ListArray.from_arrays(bounds, spans)], [*kept, "score", "spans"])

    schema = StructType([*docs.select(*kept).schema, *StructType.fromDDL("score double, spans array<struct<start: bigint, end: bigint>>")])
    return docs.select("doc_id", "text").mapInArrow(score, schema)
