"""Language-model scores from an n-gram trie in compact memory-mapped files.

The trie knows every word, every pair and every run of three neighbouring words
of its training texts.  A shard holds the words of one range of hashes as an
Elias-Fano sequence with their counts.  Rising pointers, Elias-Fano too, lead from
each word to its successors and from each of these to theirs.  A successor is kept
as a hash, which is searched for inside its own context only, and a one-byte code
of its smoothed probability.

The probability of a word mixes three estimates: after the two words before it,
after one, and alone.  Each seen count is lowered by a discount, and what that
frees goes to the shorter context.

Followers of very frequent words and pairs are spread over salted entries of their
own, so no shard grows with one word or pair.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.elias_fano import EliasFano
from linkrank.llm.stores import read_arrays, write_arrays
from linkrank.llm.words import find_words, mixed, slices
from linkrank.storage import durable

START, END = np.uint64(1), np.uint64(2)
#: Bits of a context's hash: those that name its shard, and the rest, kept there.
#: A pair's key in its shard has 64 bits, so each doubling of the shards gives the
#: follower's hash a bit.  An infrequent word then has so few followers that an
#: unseen one is taken for a seen one less than once in 500 times.  A word that
#: makes up a share s of all tokens stays below s / 32, over its salted entries.
#: The third word of a run has 32 bits; among n known ones an unseen one is taken
#: for one of them n times in 2^32.
CONTEXT_BITS = 44
#: A word or pair is frequent from this share of all tokens.
FREQUENT = 1 / 1000
#: Text scored at once, which bounds a task's memory.
SCORED_BYTES = 1 << 22


class Chances:
    """Probabilities as one-byte codes: equal steps of their logarithm, never too high."""

    def __init__(self, steps: float):
        self.steps = steps
        self.values = 2.0 ** (-np.arange(256) / steps)

    @classmethod
    def down_to(cls, least: float) -> Chances:
        """Steps, at most 64 for each halving, of which 255 reach ``least``."""
        return cls(min(64.0, 255 / max(-np.log2(least), 1)))

    def code(self, chances: np.ndarray) -> np.ndarray:
        return np.clip(np.ceil(-self.steps * np.log2(chances) - 1e-9), 0, 255).astype(np.uint8)


def discount_of(counts: np.ndarray) -> float:
    """What to take off each count, from how many occur once and twice."""
    once, twice = int((counts == 1).sum()), int((counts == 2).sum())
    return min(max(once / max(once + 2 * twice, 1), 0.1), 0.99)


def in_shard(context: np.ndarray, bits: int) -> np.ndarray:
    """What a shard keeps of its contexts' hashes, as it and all others share ``bits`` bits."""
    return (context << np.uint64(bits)) >> np.uint64(64 - CONTEXT_BITS + bits)


def follower(after: np.ndarray, bits: int) -> np.ndarray:
    """The rest of a pair's key: as much of the second word's hash as there is room for."""
    return mixed(after) >> np.uint64(CONTEXT_BITS - bits)


def third(after: np.ndarray) -> np.ndarray:
    """What is kept of the last word of a run of three; 0 stands for no word."""
    return np.maximum(mixed(after) >> np.uint64(32), np.uint64(1)).astype(np.uint32)


def salted(context: np.ndarray, after: np.ndarray, bits: int) -> np.ndarray:
    """The entry of a frequent context for followers whose hashes begin alike."""
    return mixed(mixed(context ^ np.uint64(0xD6E8FEB86659FD93)) + (after >> np.uint64(64 - bits)))


def pair_of(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """One hash for two neighbouring words."""
    return mixed(mixed(before) + after)


def place_in(values: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Where each asked value stands in a sorted array, or -1."""
    if not len(values):
        return np.full(len(asked), -1)
    at = np.minimum(np.searchsorted(values, asked), len(values) - 1)
    return np.where(values[at] == asked, at, -1)


def neighbours(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token with the one before it, end marks included, and the texts' bounds."""
    words = find_words(texts)
    n = len(words.first) - 1
    before = np.insert(words.hashes, words.first[:-1], np.full(n, START))
    return before, np.insert(words.hashes, words.first[1:], np.full(n, END)), words.first + np.arange(n + 1)


class Runs(NamedTuple):
    """Entry, follower and next word's code of runs of words, and the frequent context of each (-1: none)."""

    entry: np.ndarray
    after: np.ndarray
    then: np.ndarray
    owner: np.ndarray
    hot: np.ndarray

    @classmethod
    def of(cls, before: np.ndarray, after: np.ndarray, first: np.ndarray, words: np.ndarray, pairs: np.ndarray, bits: int) -> Runs:
        """One run per token, with the word before and the word after it.

        What follows a frequent pair is kept apart, by runs that come last;
        ``hot`` has the tokens that these start from.
        """
        goes_on = np.ones(len(after), bool)
        goes_on[first[1:] - 1] = False
        following = np.r_[after[1:], END]
        of_pair = np.where(goes_on, place_in(pairs, pair_of(before, after)), -1)
        hot = np.flatnonzero(of_pair >= 0)
        then = np.where(goes_on & (of_pair < 0), third(following), np.uint32(0))
        of_word = place_in(words, before)
        entry = np.where(of_word >= 0, salted(before, after, bits), before)
        return cls(
            np.r_[entry, salted(pairs[of_pair[hot]], following[hot], bits)],
            np.r_[after, following[hot]],
            np.r_[then, np.zeros(len(hot), np.uint32)],
            np.r_[of_word, len(words) + of_pair[hot]],
            hot,
        )


@dataclass
class Model:
    """Where the shards lie, and what all texts need: totals, and counts and freed mass of frequent words, then pairs."""

    files: list[str]
    bits: int
    words: np.ndarray
    pairs: np.ndarray
    counts: np.ndarray
    kept_back: np.ndarray
    n_tokens: int
    n_distinct: int


def _frequent(texts: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """Words and pairs that reach ``FREQUENT`` of all tokens, and the number of tokens.

    Each reaches that share in some part of the texts; each part names those it
    sees, at most 1 / FREQUENT of either.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0):
                before, after, _ = neighbours(part.column(0))
                for size, hashes in ((1, after), (2, pair_of(before, after))):
                    found, n = np.unique(hashes, return_counts=True)
                    often = n >= FREQUENT * len(after)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(often.sum(), size, np.int32)), pa.array(found[often].view(np.int64)), pa.array(n[often])], ["size", "hash", "n"])
                yield pa.RecordBatch.from_arrays([pa.array([0], pa.int32()), pa.array([0]), pa.array([len(after)])], ["size", "hash", "n"])

    seen = durable(texts.mapInArrow(count, "size int, hash bigint, n bigint").groupBy("size", "hash").agg(F.sum("n").alias("n")))
    total = (seen.where("size = 0").agg(F.sum("n")).first() or [0])[0] or 0
    rows = seen.where((F.col("size") > 0) & (F.col("n") >= total * FREQUENT / 2)).collect()  # 4 / FREQUENT at most
    words, pairs = (np.array([x.hash for x in rows if x.size == size], np.int64).view(np.uint64) for size in (1, 2))
    return np.unique(np.r_[words, START, END]), np.unique(pairs), total


def summed(keys: np.ndarray, last: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs in order, with the sums of their counts."""
    order = np.lexsort((last, keys))
    keys, last = keys[order], last[order]
    first = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (last[1:] != last[:-1])])
    return keys[first], last[first], np.add.reduceat(counts[order], first)


def train(docs: DataFrame, folder: str, shard_tokens: int = 1 << 21) -> Model:
    """Learn from every ``text`` of ``docs`` and write the trie to ``folder``, on shared storage.

    A null text is an empty one; other columns are not read.  Without any text
    the model is empty and gives every token the same probability.
    """
    texts = docs.select("text")
    frequent, frequent_pairs, total = _frequent(texts)
    bits = max(6, (total // shard_tokens).bit_length())
    next_bits = np.uint64(64 - CONTEXT_BITS + bits)

    def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sorted distinct runs with counts, cut by shard."""
        for batch in batches:
            for part in slices(batch, 0):
                runs = Runs.of(*neighbours(part.column(0)), frequent, frequent_pairs, bits)
                place = (runs.entry >> np.uint64(64 - bits)).astype(np.min_scalar_type((1 << bits) - 1))
                keys = (in_shard(runs.entry, bits) << next_bits) | follower(runs.after, bits)
                order = np.argsort(place, kind="stable")
                keys, then = keys[order], runs.then[order]
                cuts = np.r_[0, np.cumsum(np.bincount(place, minlength=1 << bits))]
                rows = []
                for shard, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                    if b > a:
                        distinct, last, n = summed(keys[a:b], then[a:b], np.ones(b - a, np.int64))
                        packed = EliasFano.of(distinct)
                        counts = n.astype(np.min_scalar_type(n.max()))
                        rows.append((shard, packed.n, packed.width, *(x.tobytes() for x in packed.parts()), last.tobytes(), counts.dtype.str, counts.tobytes()))
                # Which entry is salted for which frequent context, by the places that occur.
                hot = np.flatnonzero(runs.owner >= 0)
                entry, first = np.unique(runs.entry[hot], return_index=True)
                owners = runs.owner[hot][first]
                where = (entry >> np.uint64(64 - bits)).astype(np.int64)
                for shard in np.unique(where):
                    mine = where == shard
                    rows.append((int(shard), -1, 0, in_shard(entry[mine], bits).tobytes(), owners[mine].astype("<i4").tobytes(), b"", b"", "", b""))
                kinds = (pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.binary(), pa.string(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)], ["shard", "n", "width", "low", "high", "places", "last", "kind", "counts"])

    def build(table: pa.Table) -> pa.Table:
        shard, keys, last, counts, owner = table["shard"][0].as_py(), [], [], [], {}
        for _, n, width, low, high, places, then, kind, found in zip(*(x.to_pylist() for x in table.columns), strict=True):
            if n < 0:
                owner.update(zip(np.frombuffer(low, np.uint64).tolist(), np.frombuffer(high, "<i4").tolist(), strict=True))
            else:
                keys.append(EliasFano(n, width, np.frombuffer(low, "<u8"), np.frombuffer(high, "<u8"), np.frombuffer(places, "<u4"))[np.arange(n)])
                last.append(np.frombuffer(then, np.uint32))
                counts.append(np.frombuffer(found, kind).astype(np.int64))
        keys, last, run_counts = summed(np.concatenate(keys), np.concatenate(last), np.concatenate(counts))
        # Level by level: runs of three, pairs, words.
        pair_at = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        pairs, pair_counts = keys[pair_at], np.add.reduceat(run_counts, pair_at)
        words = pairs >> next_bits
        word_at = np.flatnonzero(np.r_[True, words[1:] != words[:-1]])
        words, totals, followers = words[word_at], np.add.reduceat(pair_counts, word_at), np.diff(np.r_[word_at, len(pairs)])
        goes_on = last > 0
        to_runs = np.r_[0, np.cumsum(goes_on)][np.r_[pair_at, len(keys)]]
        discounts = [discount_of(pair_counts), discount_of(run_counts[goes_on])]
        pair_chance = (pair_counts - discounts[0]) / np.repeat(totals, followers)
        run_chance = ((run_counts - discounts[1]) / np.repeat(pair_counts, np.diff(np.r_[pair_at, len(keys)])))[goes_on]
        freed = np.where(np.diff(to_runs) > 0, discounts[1] * np.diff(to_runs) / pair_counts, 1.0)
        coded = [(Chances.down_to(x.min(initial=1.0)), x) for x in (pair_chance, freed, run_chance)]

        owned = np.array([owner.get(x, -1) for x in words.tolist()])
        mine = np.flatnonzero(owned >= 0)
        levels = [EliasFano.of(x) for x in (words, np.r_[word_at, len(pairs)], to_runs)]
        successors = (pairs & ((np.uint64(1) << next_bits) - np.uint64(1))).astype("<u4" if next_bits <= 32 else "<u8")
        uri = f"{folder}/shard-{shard:06d}.trie"
        about = {"levels": [[x.n, x.width] for x in levels], "discounts": discounts, "steps": [x.steps for x, _ in coded]}
        write_arrays(uri, about, [*(x for level in levels for x in level.parts()), totals.astype(np.min_scalar_type(int(totals.max()))), successors, last[goes_on], *(x.code(chance) for x, chance in coded)])
        rows = [(uri, shard, -1, int(totals[owned < 0].sum()), float(len(words) - len(mine))), *((uri, shard, int(owned[i]), int(totals[i]), discounts[0] * int(followers[i])) for i in mine)]
        return pa.Table.from_pydict(dict(zip(("file", "shard", "owner", "n", "kept_back"), map(list, zip(*rows, strict=True)), strict=True)), pa.schema([("file", pa.string()), ("shard", pa.int32()), ("owner", pa.int32()), ("n", pa.int64()), ("kept_back", pa.float64())]))

    blobs = texts.mapInArrow(count_runs, "shard int, n bigint, width int, low binary, high binary, places binary, last binary, kind string, counts binary")
    built = durable(blobs.groupBy("shard").applyInArrow(build, "file string, shard int, owner int, n bigint, kept_back double"))
    files = [""] * (1 << bits)
    for row in built.select("file", "shard").distinct().collect():  # one per file
        files[row.shard] = row.file
    sums = {x.owner: x for x in built.groupBy("owner").agg(F.sum("n").alias("n"), F.sum("kept_back").alias("kept_back")).collect()}
    counts, kept_back = np.zeros(len(frequent) + len(frequent_pairs), np.int64), np.zeros(len(frequent) + len(frequent_pairs))
    for i, row in sums.items():
        if i >= 0:
            counts[i], kept_back[i] = row.n, row.kept_back
    of_words, light = counts[: len(frequent)], sums.get(-1)
    n_texts = int(of_words[frequent == START][0])
    distinct = int(light.kept_back if light else 0) + int(((of_words > 0) & (frequent != START)).sum()) + (n_texts > 0)
    of_words[frequent == END] = n_texts
    return Model(files, bits, frequent, frequent_pairs, counts, kept_back, int(of_words.sum() - n_texts) + (light.n if light else 0), distinct)


class Shard:
    """One mapped file of the trie."""

    def __init__(self, uri: str):
        about, arrays = read_arrays(uri)
        self.words, self.to_pairs, self.to_runs = (EliasFano(n, width, *arrays[3 * i : 3 * i + 3]) for i, (n, width) in enumerate(about["levels"]))
        self.counts, self.successors, self.last, self.pair_codes, self.freed_codes, self.run_codes = arrays[9:]
        self.discounts = about["discounts"]
        self.pair_chances, self.freed_chances, self.run_chances = (Chances(x).values for x in about["steps"])


@functools.lru_cache(maxsize=4096)
def shard(uri: str) -> Shard:
    return Shard(uri)


def _by_shard(model: Model, hashes: np.ndarray) -> Iterator[tuple[Shard, slice, np.ndarray]]:
    """Sorted hashes, shard by shard, with their places in its words (-1: unknown)."""
    cuts = np.searchsorted(hashes, np.arange(1 << model.bits, dtype=np.uint64) << np.uint64(64 - model.bits))
    for uri, a, b in zip(model.files, cuts, [*cuts[1:], len(hashes)], strict=True):
        if uri and b > a:
            part = shard(uri)
            yield part, slice(a, b), part.words.find(in_shard(hashes[a:b], model.bits))


def word_counts(model: Model, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Training count of each of sorted distinct words, and of its mass for unseen followers."""
    counts, kept_back = np.zeros(len(words), np.int64), np.zeros(len(words))
    for part, where, at in _by_shard(model, words):
        hit = np.flatnonzero(at >= 0)
        counts[where][hit] = part.counts[at[hit]]
        kept_back[where][hit] = part.discounts[0] * (part.to_pairs[at[hit] + 1] - part.to_pairs[at[hit]]).astype(np.int64)
    place = place_in(model.words, words)
    known = place >= 0
    counts[known], kept_back[known] = model.counts[place[known]], model.kept_back[place[known]]
    return counts, kept_back


def search_between(values: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted value stands in its own sorted stretch of ``values``, or -1."""
    low, end, high = low.copy(), high, high.copy()
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) >> 1
        less = values[middle] < wanted[open_]
        low[open_[less]] = middle[less] + 1
        high[open_[~less]] = middle[~less]
        open_ = open_[low[open_] < high[open_]]
    found = np.full(len(low), -1)
    inside = np.flatnonzero(low < end)
    inside = inside[values[low[inside]] == wanted[inside]]
    found[inside] = low[inside]
    return found


def look_up(model: Model, entry: np.ndarray, after: np.ndarray, then: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per run: the pair's discounted count, the chance of the next word, and the share left to shorter contexts."""
    order = np.argsort(entry)
    entry, wanted, then = entry[order], follower(after[order], model.bits), then[order]
    pair, run, freed = np.zeros(len(entry)), np.zeros(len(entry)), np.ones(len(entry))
    new = np.flatnonzero(np.r_[True, entry[1:] != entry[:-1]]) if len(entry) else np.zeros(0, int)
    repeats = np.diff(np.r_[new, len(entry)])
    for part, where, at in _by_shard(model, entry[new]):
        known = np.flatnonzero(at >= 0)
        times, at = repeats[where][known], at[known]
        starts = new[where][known]
        asked = np.repeat(starts - np.r_[0, np.cumsum(times)[:-1]], times) + np.arange(times.sum())
        low, high = (np.repeat(part.to_pairs[x].astype(np.int64), times) for x in (at, at + 1))
        place = search_between(part.successors, low, high, wanted[asked])
        hit = np.flatnonzero(place >= 0)
        place, asked, totals = place[hit], asked[hit], np.repeat(part.counts[at], times)[hit]
        pair[asked] = part.pair_chances[part.pair_codes[place]] * totals
        goes_on = np.flatnonzero(then[asked] > 0)
        place, asked = place[goes_on], asked[goes_on]
        freed[asked] = part.freed_chances[part.freed_codes[place]]
        place = search_between(part.last, part.to_runs[place].astype(np.int64), part.to_runs[place + 1].astype(np.int64), then[asked])
        hit = np.flatnonzero(place >= 0)
        run[asked[hit]] = part.run_chances[part.run_codes[place[hit]]]
    back = np.empty(len(order), np.int64)
    back[order] = np.arange(len(order))
    return pair[back], run[back], freed[back]


SCORES = "n_tokens bigint, n_known bigint, base_score double, score double"


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """Log10 probabilities of every whole ``text`` under the model, per ``doc_id``.

    ``base_score`` uses word counts alone, with one added to each; ``score``
    also uses the two words before.  Each text ends with an end token, which
    counts.  A null text is empty; repeated rows are scored alike, each on its
    own; other columns are left out.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most_bytes=SCORED_BYTES):
                before, after, first = neighbours(part.column(1))
                words, which = np.unique(np.r_[after, START], return_inverse=True)
                counts, kept_back = word_counts(model, words)
                counts_here, start = counts[which[:-1]], which[-1]
                alone = (counts_here + 1) / (model.n_tokens + model.n_distinct + 1)
                context_at = np.r_[start, which[:-2]] if len(which) > 1 else which[:0]
                context_at[first[:-1]] = start
                total = counts[context_at]

                runs = Runs.of(before, after, first, model.words, model.pairs, model.bits)
                pair, run, freed = look_up(model, runs.entry, runs.after, runs.then)
                n, owner = len(after), runs.owner[len(after) :]
                run[runs.hot] = pair[n:] / model.counts[owner]
                freed[runs.hot] = model.kept_back[owner] / model.counts[owner]
                after_one = np.where(total > 0, (pair[:n] + kept_back[context_at] * alone) / np.maximum(total, 1), alone)
                # What a token's run says is about the next token of its text.
                after_two = np.r_[0.0, run[: n - 1]] + np.r_[1.0, freed[: n - 1]] * after_one if n else after_one
                after_two[first[:-1]] = after_one[first[:-1]]

                known = np.r_[0, np.cumsum(counts_here > 0)]
                sums = [np.add.reduceat(np.log10(x), first[:-1]) for x in (alone, after_two)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(first)), pa.array(known[first[1:]] - known[first[:-1]]), *map(pa.array, sums)], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {SCORES}")
