"""Token ids of whole texts, by a public tokenizer file.

Vocabularies split a text before every blank that follows a letter or mark, and
behind every word, and no token reaches over such a split.  The pieces between
splits repeat far more often than whole texts do, so each distinct piece goes
through the tokenizers library once per worker and its ids are kept, up to a
size.  Pieces are cut, looked up and replaced by their ids as Arrow columns,
with no Python object for each.  Texts that hold one of the vocabulary's added
tokens, such as an end mark, are encoded whole.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from linkrank.functions.tokens import WHITESPACE_CHARS_RE2 as WHITE

#: A blank between white space (or the end) on both sides: there, pieces depend on their neighbours.
BLANK_RUN = rf"[{WHITE}] (?:[{WHITE}]|\z)"

#: Letters in every version of Unicode's tables; others are not split behind.
LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f\u0391-\u03a1\u03a3-\u03c9\u0410-\u044f\u05d0-\u05ea"
#: A letter before ASCII other than letters and the blank: vocabularies always split there.
WORD_END = rf"([{LETTERS}])([\x01-\x1F\x21-\x40\x5B-\x60\x7B-\x7F])"
#: Marks that may join the letter before them into one character, which depends on the
#: letter's case, and the one capital whose small letter has such a mark.
MARKS = "[\u0130\u0300-\u036f]"

#: Characters whose pieces are held at once, and pieces that are encoded as one text.
TEXT_SIZE, GROUP = 1 << 21, 500


class Kept:
    """Distinct pieces and their ids."""

    def __init__(self, pieces: pa.Array, ids: np.ndarray, sizes: np.ndarray):
        self.pieces, self.ids, self.sizes = pieces, ids, sizes
        self.starts = np.cumsum(sizes) - sizes

    def __iter__(self) -> Iterator[str]:
        return iter(self.pieces.to_pylist())

    def __add__(self, more: Kept) -> Kept:
        return Kept(pa.concat_arrays([self.pieces, more.pieces]), np.concatenate([self.ids, more.ids]), np.concatenate([self.sizes, more.sizes]))

    def nbytes(self) -> int:
        return self.pieces.nbytes + self.ids.nbytes + self.sizes.nbytes + self.starts.nbytes

    def ids_at(self, places: np.ndarray) -> np.ndarray:
        """The ids of the pieces at ``places``, one after the other."""
        sizes = self.sizes[places]
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(self.starts[places] - ends + sizes, sizes) + np.arange(sizes.sum())]

    def only(self, places: np.ndarray) -> Kept:
        return Kept(self.pieces.take(pa.array(places)), self.ids_at(places), self.sizes[places])


class TokenIds:
    """Ids of texts under one tokenizer file, with no special tokens put around them."""

    #: Texts that are encoded whole, pieces that can be encoded together, and what then parts them.
    whole, plain, between = BLANK_RUN, f"^ [^{WHITE}]", ""

    def __init__(self, path: str, kept_bytes: int = 25_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        added = [re.escape(x.content) for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.alone = "|".join([self.whole, r"\x00", *(f"(?i:{x})" for x in added)])
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.marked = np.array([self._marks(self.tokenizer.id_to_token(i) or "") for i in range(self.tokenizer.get_vocab_size())])
        self.kept_bytes = kept_bytes
        self.known = self._kept([], [])

    def _kept(self, pieces: list[str] | pa.Array, ids: list[np.ndarray], sizes: np.ndarray | None = None) -> Kept:
        sizes = np.array([len(x) for x in ids], np.int64) if sizes is None else sizes
        return Kept(pa.array(pieces, pa.large_string()), np.concatenate([np.zeros(0, self.dtype), *ids]), sizes)

    def _marks(self, token: str) -> bool:
        """Whether a token begins a piece that is encoded together with others."""
        return "Ġ" in token

    def _sizes(self, ids: np.ndarray) -> np.ndarray:
        """The number of ids of each piece of a group."""
        return np.diff(np.flatnonzero(self.marked[ids]), append=len(ids))

    def _cut(self, texts: pa.Array) -> pa.Array:
        """The pieces of each text, which hold the blank before them."""
        texts = pc.replace_substring(texts, " ", "\0 ")
        return pc.split_pattern(pc.replace_substring_regex(texts, WORD_END, "\\1\0\\2"), "\0")

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, self.dtype) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: pa.Array) -> Kept:
        """The ids of distinct pieces; many are encoded as one text and told apart by marked tokens."""
        together = pc.match_substring_regex(pieces, self.plain)
        plain, others = pieces.filter(together), pieces.filter(pc.invert(together)).to_pylist()
        groups = pa.LargeListArray.from_arrays(pa.array([*range(0, len(plain), GROUP), len(plain)], pa.int64()), plain)
        found = self._kept(others, self._encode(others))
        ids, sizes = [], [np.zeros(0, np.int64)]
        for i, joined in enumerate(self._encode(pc.binary_join(groups, pa.scalar(self.between, pa.large_string())).to_pylist())):
            ids.append(joined)
            sizes.append(self._sizes(joined))
            if len(sizes[-1]) != len(groups[i]):  # letters that only newer Unicode tables know
                alone = self._encode(groups[i].as_py())
                ids[-1], sizes[-1] = np.concatenate(alone), np.array([len(x) for x in alone])
        return self._kept(plain, ids, np.concatenate(sizes)) + found

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text, as arrays of the narrowest type that holds the vocabulary."""
        first = 0
        while first < len(texts):  # few texts at a time, as their pieces take many times their room
            last, size = first, 0
            while last < len(texts) and size < TEXT_SIZE:
                size += len(texts[last])
                last += 1
            yield from self._encode_some(pa.array(texts[first:last], pa.large_string()))
            first = last

    def _encode_some(self, texts: pa.Array) -> Iterator[np.ndarray]:
        alone = pc.match_substring_regex(texts, self.alone)
        cut = self._cut(texts.filter(pc.invert(alone)))
        pieces = cut.flatten()
        found = pc.index_in(pieces, value_set=self.known.pieces)
        places = pc.fill_null(found, -1).to_numpy().astype(np.int64)
        if found.null_count:
            missing = pieces.filter(found.is_null())
            new = self._learn(missing.unique())
            places[places < 0] = len(self.known.pieces) + pc.index_in(missing, value_set=new.pieces).to_numpy()
            self.known += new
        ids = self.known.ids_at(places)
        bounds = np.concatenate([[0], np.cumsum(self.known.sizes[places])])[cut.offsets.to_numpy()].tolist()
        if self.known.nbytes() > self.kept_bytes:  # those that came up last are the likeliest to come again
            self.known = self.known.only(np.unique(places))
            if self.known.nbytes() > self.kept_bytes:
                self.known = self._kept([], [])
        whole = iter(self._encode(texts.filter(alone).to_pylist()))
        spans = zip(bounds, bounds[1:], strict=False)
        for by_itself in alone.to_pylist():
            yield next(whole) if by_itself else ids[slice(*next(spans))]


class WordIds(TokenIds):
    """Ids under a vocabulary of lower-cased words with word ends, which drops white space."""

    whole, plain, between = MARKS, r"^\p{L}+$", " "

    def _marks(self, token: str) -> bool:
        """Whether a token ends a word."""
        return token.endswith("</w>")

    def _sizes(self, ids: np.ndarray) -> np.ndarray:
        return np.diff(np.flatnonzero(self.marked[ids]) + 1, prepend=0)

    def _cut(self, texts: pa.Array) -> pa.Array:
        """The pieces of each text, without blanks and capitals of ASCII."""
        texts = pc.replace_substring(pc.ascii_lower(texts), " ", "\0")
        return pc.split_pattern(pc.replace_substring_regex(texts, WORD_END, "\\1\0\\2"), "\0")


@functools.lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The worker's word tokenizer for ``path``, kept between tasks."""
    return WordIds(path)


@functools.lru_cache(maxsize=2)
def token_ids(path: str) -> TokenIds:
    """The worker's tokenizer for ``path``, kept between tasks."""
    return TokenIds(path)


def tokenizer_file(path: str | None, name: str = "byte_bpe_50k.json") -> str:
    """``path``, or ``name`` in the folder that the environment's TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)
