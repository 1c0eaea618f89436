"""Document operators against plain Python on small rows, odd ones included."""

from __future__ import annotations

import bisect
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linkrank.llm import language_model
from linkrank.llm.elias_fano import EliasFano
from linkrank.llm.licenses import evaluate, postfix, scan_licenses
from linkrank.llm.mixing import mix_sources, words_taken
from linkrank.llm.groups import components
from linkrank.llm.near_duplicates import BANDS, ROWS, near_duplicates, plausible_pairs
from linkrank.llm.packing import OpenSequences, cut, pack_documents
from linkrank.llm.token_files import TokenFile, read_token_files, write_token_files
from linkrank.llm.tokens import TokenIds, tokenizer_file
from linkrank.llm.toxicity import fit_toxicity, marginals, score_toxicity
from linkrank.llm.words import find_words

SCHEMA = "doc_id bigint, text string, source string, start string, kept int, label string"
WORDS = [f"w{i}" for i in range(400)]


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def changed(text: str, seed: int, share: float) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"x{rng.integers(10**6)}" if rng.random() < share else w for w in text.split())


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    base = prose(1, 150)
    texts = [None, "", "  \t\n", "one", "One", "a b", "A  b\n", base, base.upper(), prose(2, 30000), "naïve \x00 ünï  code   end ", "x" * 300_000]
    texts += [changed(base, i, 0.02) for i in range(12)] + [changed(base, i, 0.3) for i in range(3)] + [prose(100 + i, 60) for i in range(30)]
    out = [(i * 3, text, ("a", "b", None, "ä")[i % 4], "s", 1, "l") for i, text in enumerate(texts)]
    return out + [out[7], (None, base, "a", "s", 1, "l")]  # a repeated row and one without an id


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_words_split_on_ascii_blanks_and_ignore_case():
    found = find_words(pa.array(["a B", None, "", "b", "\x00 x\tÀb", "a" * 600_000 + " b"]))
    assert found.first.tolist() == [0, 2, 2, 2, 3, 6, 8]
    assert found.hashes[1] == found.hashes[2] == found.hashes[7]
    assert len(set(found.hashes.tolist())) == 6


@pytest.mark.parametrize("values", [[], [0], [5], [0, 0, 0], [7, 7, 2**40], list(range(0, 900_000, 7)), [1] * 999 + [2**50]])
def test_elias_fano_gives_back_and_finds_values(values):
    packed = EliasFano.of(np.array(values, np.uint64))
    order = np.random.default_rng(0).permutation(len(values))
    assert packed[order].tolist() == [values[i] for i in order]
    assert packed.find(np.array(values, np.uint64)).tolist() == [bisect.bisect_left(values, x) for x in values]
    absent = np.array([3, 2**41, 2**60], np.uint64)
    assert packed.find(absent).tolist() == [-1, -1, -1]


def test_pieces_give_the_library_s_ids(rows):
    own = TokenIds(tokenizer_file(None))
    texts = [x[1] or "" for x in rows if len(x[1] or "") < 10**5] + [" ", "a  b", "a \n b\n", "\n a", "it's  5 \u0085 c", "x\x1c y", "a ", "a\t b<|endoftext|>", "a <|endoftext|> b"]
    assert [x.tolist() for x in own.encode(texts)] == [x.ids for x in Tokenizer.from_file(tokenizer_file(None)).encode_batch(texts, add_special_tokens=False)]


def test_random_texts_give_the_library_s_ids():
    rng = np.random.default_rng(0)
    parts = ["ab", "É", "'s", "'", ",", " ", " ", "  ", "7", "»", "\n", "\r\n", "\t", "Σ", "²", "語", "\u0301", "\0"]
    texts = ["".join(rng.choice(parts, 12)) for _ in range(3000)]
    library = Tokenizer.from_file(tokenizer_file(None))
    assert [x.tolist() for x in TokenIds(tokenizer_file(None), kept_bytes=20_000).encode(texts)] == [library.encode(x, add_special_tokens=False).ids for x in texts]


def test_a_word_is_encoded_once_whatever_follows_it():
    tokens = TokenIds(tokenizer_file(None))
    assert len(list(tokens.encode(["a word, word; word. word", "a word! word"]))) == 2
    assert sorted(tokens.known) == [" word", "!", ",", ".", ";", "a"]


def test_kept_ids_take_no_more_than_their_room():
    tokens = TokenIds(tokenizer_file(None), kept_bytes=1_000_000)
    for i in range(0, 300_000, 50_000):
        list(tokens.encode([" ".join(f"w{j}" for j in range(i, i + 50_000))]))
        assert tokens.known.nbytes() <= 1_000_000


def ids_of(text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_file(tokenizer_file(None))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_packing_places_every_token_once(docs, rows):
    pieces = pack_documents(docs, length=64).collect()
    by_sequence, by_doc = defaultdict(list), defaultdict(list)
    for x in pieces:
        by_sequence[x.sequence_id].append((x.offset, x.length))
        by_doc[x.doc_id].append((x.start, x.piece, np.frombuffer(x.ids, "<u4").tolist()))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    for doc_id, text, *_ in rows[3:12]:
        if doc_id != rows[7][0]:  # that row occurs twice
            assert [i for _, _, ids in sorted(by_doc[doc_id]) for i in ids] == ids_of(text)
    assert len(by_sequence) <= 1.05 * sum(x.length for x in pieces) / 64 + 3


def test_the_fullest_sequence_closes_first():
    open_ = OpenSequences(10, most_open=2)
    assert [open_.place(n) for n in (9, 6, 7)] == [(0, 0), (1, 0), (2, 0)]
    assert open_.place(1) == (2, 7)  # sequence 0 had one token of room but was closed
    assert cut(0, 4) == [] and cut(9, 4) == [(0, 1), (1, 4), (5, 4)] and cut(8, 4) == [(0, 4), (4, 4)]


def test_token_files_round_trip(docs, rows, scratch):
    files = write_token_files(docs.where("doc_id IS NOT NULL"), scratch("tokens"), file_tokens=20_000)
    found = sorted(read_token_files(files).collect(), key=lambda x: x.start)
    wanted = sorted((x for x in rows if x[0] is not None), key=lambda x: (x[0], x[1] or ""))
    assert [x.doc_id for x in found] == [x[0] for x in wanted]
    start = 0
    for got, (_, text, *_) in zip(found, wanted, strict=True):
        ids = np.frombuffer(got.ids, "<u4")
        assert got.start == start and zlib.crc32(got.ids) == zlib.crc32(np.array(ids_of(text), "<u4").tobytes())
        start += len(ids)
    first = TokenFile(files.orderBy("file").first().file)
    assert first.document(1).tolist() == ids_of(wanted[1][1])


def test_mix_meets_its_targets(docs, rows):
    taken = words_taken(*mix_sources(docs, block=64)).collect()
    assert len(taken) == len(rows)
    size = Counter()
    for _, text, source, *_ in rows:
        size[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    names = sorted((x for x in size if x is not None)) + [None]
    weight = dict(zip(names, [3, 1, 2, 3], strict=True))
    wanted, free, left = {}, set(names), 1.5 * sum(size.values())
    while True:  # give each its share, stop those above twice their size, share the rest again
        total = sum(weight[x] for x in free)
        over = {x for x in free if left * weight[x] / total > 2 * size[x]}
        if not over:
            wanted |= {x: left * weight[x] / total for x in free}
            break
        wanted |= {x: 2.0 * size[x] for x in over}
        left -= sum(2 * size[x] for x in over)
        free -= over
    got = Counter()
    for x in taken:
        assert x.taken <= 2 * x.size and x.source_size == size[x.source] and x.target == pytest.approx(wanted[x.source])
        got[x.source] += x.taken
    assert all(abs(got[x] - wanted[x]) <= 1 for x in names)
    again = words_taken(*mix_sources(docs.repartition(5), block=64)).collect()
    assert sorted(map(str, again)) == sorted(map(str, taken))


def brute_components(rows: list[tuple], width: int, percent: int) -> dict[int, int]:
    sets = defaultdict(set)
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        if doc_id is not None:
            sets[doc_id] |= {tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)} if words else set()
    links = [(i, j) for i in sets for j in sets if i < j and (n := len(sets[i] & sets[j])) and 100 * n >= percent * (len(sets[i]) + len(sets[j]) - n)]
    label, before = {i: i for i in sets}, None
    while label != before:
        before = dict(label)
        for i, j in links:
            label[i] = label[j] = min(label[i], label[j])
    return label


def test_near_duplicates_are_those_of_all_pairs(docs, rows):
    found = near_duplicates(docs, width=4).collect()
    wanted = brute_components(rows, 4, 80)
    assert len(found) == len(rows)
    assert {x.doc_id: x.component_id for x in found if x.doc_id is not None} == wanted
    assert all(x.kept == (x.doc_id == x.component_id or x.doc_id is None) for x in found)
    assert len(set(wanted.values())) < len(wanted) - 10


def test_large_groups_are_compared_in_blocks(spark):
    base = prose(7, 120)
    rows = [(i, changed(base, i, 0.04)) for i in range(600)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), width=4).collect()
    assert {x.doc_id: x.component_id for x in found} == brute_components(rows, 4, 80)


@pytest.mark.parametrize("before", [1, 2, 3, 40])
def test_a_pair_meets_behind_unlike_members_of_its_bands(spark, before):
    rng = np.random.default_rng(before)
    pair = rng.integers(3000, 5000, BANDS * ROWS)
    other = np.where(np.arange(BANDS * ROWS) % 30 == 7, pair + 1, pair)  # unlike in a few bands
    rows = [(10_000, 100, pair), (10_001, 100, other)]
    for i in range(BANDS * before):  # smaller ids that share one band each with both
        registers = rng.integers(3000, 5000, BANDS * ROWS)
        band = slice(i % BANDS * ROWS, (i % BANDS + 1) * ROWS)
        registers[band] = pair[band]
        rows.append((i, 100, registers))
    sets = spark.createDataFrame([(i, n, x.astype(np.uint16).tobytes()) for i, n, x in rows], "id bigint, n_shingles bigint, registers binary")
    found = {x.id: x.component for x in components(plausible_pairs(sets.repartition(3))).collect()}
    assert found == {10_000: 10_000, 10_001: 10_000}


def test_groups_of_several_blocks_hold_what_brute_force_links(spark):
    base = prose(7, 60)
    kinds = [changed(base, i, 0.02) for i in range(500)] + [changed(base, i, 0.06) for i in range(300)]
    rows = list(enumerate(kinds))
    found = {x.doc_id: x.component_id for x in near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), width=4).collect()}
    assert found == brute_components(rows, 4, 80)


def test_licence_phrases_and_expressions(spark):
    rows = [(1, "The MIT-License. mit license mit"), (2, None), (3, "GNU Lesser General Public License"), (4, "// SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND Apache-2.0 */"), (5, "summit license"), (6, "é mit\nlicense")]
    found = {x.doc_id: x for x in scan_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert found[1][1:6] == (6, 2, 1, 3, ["mit"])
    assert found[2][1:7] == (0, 0, None, None, [], []) and found[2].score == 0
    assert found[3].labels == ["gpl", "lgpl"] and found[3].named_labels == ["gpl"]
    assert found[4].labels == ["apache", "gpl", "mit"] and found[4].permissive and found[4].n_named == 0
    assert found[5].n_named == 0 and found[6].first_word == 1


@pytest.mark.parametrize(
    ("line", "labels"),
    [
        ("see the LICENSE file", set()), ("mitre-x", set()), ("MIT", {"mit"}), ("GPL-2.0-or-later WITH Classpath-exception-2.0 */", {"gpl"}), ("Apache-2.0 OR see", {"apache"}),
        ("(BSD-3-Clause AND Python-2.0)", {"bsd", "python-2.0"}), ("gpl-", set()), ("LicenseRef-Own.", {"licenseref-own"}), ("none", set()), ("EPL-2.0+", {"epl"}),
    ],
)
def test_only_licence_identifiers_give_labels(line, labels):
    assert evaluate(line)[0] == labels


def test_phrase_places_are_those_of_a_plain_search(spark):
    rng = np.random.default_rng(11)
    parts = ["MIT", "license", "apache", "License", "general", "public", "é", "x", "the"]
    texts = ["".join(w + rng.choice([" ", ", ", "-", "\n"]) for w in rng.choice(parts, rng.integers(0, 60))) for _ in range(200)]
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    named = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    for x in found:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[x.doc_id].lower())
        places = [(i, label) for i in range(len(words)) for phrase, label in named.items() if tuple(words[i : i + len(phrase)]) == phrase]
        want = (len(words), len(places), min(places, default=(None,))[0], max(places, default=(None,))[0], sorted({y for _, y in places}))
        assert (x.n_words, x.n_named, x.first_word, x.last_word, x.named_labels) == want
        assert set(x.named_labels) <= set(x.labels) and 0 <= x.score <= 1


def test_with_binds_tighter_than_and_than_or():
    assert postfix("a OR b AND c WITH d") == ["a", "b", "c", "d", "with", "and", "or"]
    assert evaluate("GPL-2.0 WITH Classpath-exception-2.0") == ({"gpl"}, False)
    assert evaluate("MIT OR") == evaluate("(MIT") == ({"mit"}, True)
    assert evaluate("") == (set(), False)


def test_marginals_are_those_of_all_taggings():
    lean, moves = np.array([0.3, -1.0, 2.0, 0.5]), np.array([[0.2, -0.4], [0.1, 0.9]])
    found, counts = marginals(lean, np.array([0, 3, 3, 4]), moves)
    weight = {}
    for tags in np.ndindex(2, 2, 2):
        weight[tags] = math.exp(sum(lean[:3] * tags) + moves[tags[0], tags[1]] + moves[tags[1], tags[2]])
    total = sum(weight.values())
    assert found[:3] == pytest.approx([sum(w for t, w in weight.items() if t[i]) / total for i in range(3)])
    assert found[3] == pytest.approx(1 / (1 + math.exp(-0.5)))
    assert counts[0, 1] == pytest.approx(sum(w * ((t[:2] == (0, 1)) + (t[1:] == (0, 1))) for t, w in weight.items()) / total)


def test_toxic_words_are_learnt_and_found(spark):
    # Made up for the test: "zork" and "blarg" stand for insults.
    rows = [(i, prose(i, 40) + (f" {('zork', 'blarg')[i % 2]} " if i % 4 == 0 else " ") + prose(i + 999, 20), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    field = fit_toxicity(table, table.where("doc_id < 300").select("doc_id", "toxic"))
    odd = spark.createDataFrame([(900, None), (901, ""), (902, "é Zork!")], "doc_id bigint, text string")
    found = {x.doc_id: x for x in score_toxicity(table.select("doc_id", "text").unionAll(odd), field).collect()}
    assert all((found[i].score >= 0.3) == bool(toxic) for i, _, toxic in rows)
    assert found[900].score == found[901].score < 0.3 and found[902].spans == [(3, 7)]
    text = rows[300][1]
    assert [text[a:b] for a, b in found[300].spans] == ["zork"]
    assert score_toxicity(table, fit_toxicity(table, table.where("toxic = 0"))).agg(F.max("score")).first()[0] < 0.3


def test_language_model_knows_counts_and_prefers_seen_pairs(docs, rows, scratch):
    model = language_model.train(docs.where("doc_id % 2 = 0"), scratch("model"))
    count = Counter()
    for doc_id, text, *_ in rows:
        if doc_id is not None and doc_id % 2 == 0:
            count.update([*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), "<end>"])
    total = sum(count.values())
    assert (model.n_tokens, model.n_distinct) == (total, len(count))
    found = {x.doc_id: x for x in language_model.score_texts(docs, model).collect()}
    for doc_id, text, *_ in rows[:-1]:
        tokens = [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), "<end>"]
        got = found[doc_id]
        assert (got.n_tokens, got.n_known) == (len(tokens), sum(count[x] > 0 for x in tokens))
        assert got.base_score == pytest.approx(sum(math.log10((count[x] + 1) / (total + len(count) + 1)) for x in tokens))
    assert found[24].score > found[24].base_score + 50  # a near copy of training texts


def test_few_unseen_followers_are_taken_for_seen_ones(spark, scratch):
    n = 60_000
    texts = [" ".join(f"often f{i}" for i in range(a, a + 1000)) for a in range(0, n, 1000)]
    model = language_model.train(spark.createDataFrame([(x,) for x in texts], "text string"), scratch("followers"))
    unseen = find_words(pa.array([" ".join(f"often u{i}" for i in range(n))])).hashes
    found, _, _ = language_model.look_up(model, language_model.salted(unseen[::2], unseen[1::2], model.bits), unseen[1::2], np.zeros(n, np.uint32))
    assert (found > 0).sum() <= 5


def test_coded_probabilities_are_close_and_never_too_high():
    chances = np.array([1, 0.999, 0.5, 0.01, 1e-6, 1e-12])
    coded = language_model.Chances.down_to(1e-12)
    got = coded.values[coded.code(chances)]
    assert got[0] == 1 and (got <= chances * 1.0001).all() and (got >= chances * 0.89).all()


class PlainModel:
    """The same probabilities from plain counts; only the discounts come from the trie's files."""

    def __init__(self, texts: list[list[str]], model: language_model.Model):
        self.model, self.taken = model, {}
        self.count, self.after = Counter(), {}
        for text in texts:
            words = ["<start>", *text, "<end>"]
            self.count.update(words[1:])
            for size in (1, 2):
                for i in range(len(words) - size):
                    self.after.setdefault(tuple(words[i : i + size]), Counter())[words[i + size]] += 1
        names = sorted(self.count - Counter(["<end>"] * self.count["<end>"]))
        self.hash = dict(zip(names, find_words(pa.array([" ".join(names)])).hashes, strict=True)) | {"<start>": language_model.START, "<end>": language_model.END}

    def discount(self, context: tuple[str, ...], word: str) -> float:
        m, h = self.model, [np.array([self.hash[x]]) for x in (*context, word)]
        whole = language_model.pair_of(*h[:2]) if len(context) == 2 else h[0]
        if whole[0] in (m.pairs if len(context) == 2 else m.words):
            entry, level = language_model.salted(whole, h[-1], m.bits), 0
        else:
            entry, level = (language_model.salted(h[0], h[1], m.bits) if h[0][0] in m.words else h[0]), len(context) - 1
        return language_model.shard(m.files[int(entry[0]) >> (64 - m.bits)]).discounts[level]

    def chance(self, context: tuple[str, ...], word: str) -> float:
        if not context:
            return (self.count[word] + 1) / (self.count.total() + len(self.count) + 1)
        seen, shorter = self.after.get(context), self.chance(context[1:], word)
        if not seen:
            return shorter
        if context not in self.taken:
            self.taken[context] = {x: self.discount(context, x) for x in seen}
        taken = self.taken[context]
        return (seen[word] - taken.get(word, 0) + sum(taken.values()) * shorter) / seen.total()


def test_language_model_scores_are_those_of_plain_counts(spark, scratch):
    rng = np.random.default_rng(5)
    texts = [[f"w{min(x, 3000)}" for x in rng.zipf(1.3, rng.integers(0, 120))] for _ in range(250)]
    table = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id bigint, text string").repartition(3)
    model = language_model.train(table.where("doc_id >= 50"), scratch("plain"))
    plain = PlainModel(texts[50:], model)
    assert len(model.pairs) and len(model.words) < len(plain.count)  # frequent and other contexts both occur
    context = next(x for x in plain.after if len(x) == 2 and len(plain.after[x]) > 3)
    assert sum(plain.chance(context, x) for x in [*plain.count, "unknown"]) == pytest.approx(1)
    for row in language_model.score_texts(table, model).collect():
        words = [*texts[row.doc_id], "<end>"]
        history = ["<start>", *words]
        wanted = sum(math.log10(plain.chance(tuple(history[max(0, i - 1) : i + 1]), x)) for i, x in enumerate(words))
        assert wanted - 0.03 * len(words) <= row.score <= wanted + 1e-6


def test_empty_tables_give_empty_results(spark, scratch):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    results = [pack_documents(none), near_duplicates(none), scan_licenses(none), score_toxicity(none, fit_toxicity(none, labels)), words_taken(*mix_sources(none)), read_token_files(write_token_files(none, scratch("none")))]
    results.append(language_model.score_texts(none, language_model.train(none, scratch("none"))))
    assert [x.count() for x in results] == [0] * len(results)
