"""Packing by plan: an exact round trip, full windows and the fit behind them."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from tokenizers import Tokenizer

from linkrank.llm.planned_packing import Piece, fillings, non_negative_fit, pack, pack_by_plan
from linkrank.llm.tokens import WordIds, tokenizer_file

FILE = tokenizer_file(None, "word_bpe_49k.json")
ODD = [
    None, "", " ", "\t\n", "It's DON'T 'start ''s 's'S", "a,b;c.d...'re »,« x», ²3 Ⅷ4", "Ét T̈ ẗ", "ΑΣ ΟΔΟΣ. İstanbul STRASSE ß",
    "日本語のテスト、テスト。", "café CAFÉ  two   blanks nbsp\x00nul\x1fsep", "<|endoftext|> x <|startoftext|>y", "<|EndOfText|>", "x" * 5000, "नी ऩ 가 가", "a_b __c__ 12ab34", "👍🏽 ok👍 👍ok",
]


def test_ids_are_those_of_the_tokenizer():
    rng = np.random.default_rng(0)
    parts = ["ab", "É", "s", "'", "'s", ",", " ", "  ", "7", "»", "ß", "_", "\n", "İ", "Ll", "²", "語"]
    texts = [x or "" for x in ODD] + ["".join(rng.choice(parts, 30)) for _ in range(500)]
    tokenizer = Tokenizer.from_file(FILE)
    for got, text in zip(WordIds(FILE, kept_bytes=20_000).encode(texts), texts, strict=True):
        assert got.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_fillings_are_all_ways_to_fill_a_window():
    want = {tuple(sorted(x, reverse=True)) for x in itertools.product(range(13), repeat=3) if sum(x) == 12}
    assert sorted((*x, 0, 0)[:3] for x in fillings(12, 12, 3)) == sorted(want)


@pytest.mark.parametrize("seed", range(5))
def test_fit_is_optimal(seed):
    rng = np.random.default_rng(seed)
    a, b = rng.standard_normal((12, 30))[:, : 8 + 5 * seed], rng.standard_normal(12)
    x = non_negative_fit(a, b)
    pull = a.T @ (b - a @ x)  # optimal iff nothing pulls an unused column up, or a used one anywhere
    assert (x >= 0).all() and pull.max() < 1e-7 and np.abs(pull[x > 0]).max(initial=0) < 1e-7


@pytest.mark.parametrize("sizes", [[], [1], [2048] * 3, [1025] * 50, [1] * 5000, [2047, 2, 1030], "prose"])
def test_windows_hold_every_token_once_and_are_full(sizes):
    if sizes == "prose":
        sizes = np.clip(np.random.default_rng(1).lognormal(5.5, 1, 20_000), 1, 2048).astype(int).tolist()
    windows = list(pack([Piece(i, 0, n) for i, n in enumerate(sizes)], 2048))
    held = [sum(x.size for x in w) for w in windows]
    short = [x for x in held if x < 2048]
    assert max(held, default=0) <= 2048 and len(set(short)) == len(short) and all(x & (x - 1) == 0 for x in short)
    pieces = sorted(x for w in windows for x in w)
    for row, own in itertools.groupby(pieces, lambda x: x.row):
        at = 0
        for piece in own:
            assert piece.start == at and piece.size > 0
            at += piece.size
        assert at == sizes[row]
    assert sum(held) == sum(sizes)
    if len(sizes) == 20_000:
        assert len(pieces) < 1.03 * len(sizes)  # few texts are cut


def test_packed_rows_give_the_texts_back(spark):
    rows = [(i, x, "x", 1) for i, x in enumerate([*ODD, "long " * 9000, "a b"])] + [(None, "no id", "x", 1), (17, "a b", "x", 1)]
    table = spark.createDataFrame(rows, "doc_id int, text string, ids string, length int").repartition(2)
    got = pack_by_plan(table, pool_tokens=4000).collect()
    tokenizer = Tokenizer.from_file(FILE)
    want = sorted((str(i), tuple([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])) for i, text, *_ in rows)
    texts, windows = {}, {}
    for x in got:
        ids = np.frombuffer(x.ids, "<u4").tolist()
        assert len(ids) == x.length
        texts.setdefault((x.doc_id, x.doc_tokens), []).append((x.start, ids))
        windows.setdefault(x.sequence_id, []).append((x.offset, x.length))
    twice = texts.pop((17, 3))
    assert twice == [(0, twice[0][1])] * 2
    back = [(str(i), tuple(itertools.chain.from_iterable(ids for _, ids in sorted(parts)))) for (i, _), parts in texts.items()] + [("17", tuple(twice[0][1]))] * 2
    assert sorted(back) == want
    for parts in windows.values():
        ends = list(itertools.accumulate(n for _, n in sorted(parts)))
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] & (ends[-1] - 1) == 0
    assert pack_by_plan(table.limit(0)).count() == 0


def test_kept_pieces_stay_within_their_size():
    # Texts without blanks, as in scripts that do not part words.
    tokens = WordIds(FILE, kept_bytes=1_000_000)
    texts = ["".join(chr(0x4E00 + (i * 7919 + j * 31) % 5000) for j in range(3000)) + " z" for i in range(1500)]
    for _ in tokens.encode([f"a {x}" for x in texts]):
        pass
    # At most the bound and the pieces of the last million characters, not all 4.5 million.
    assert sum(map(len, tokens.known)) < 1_500_000
