"""Column-wise text helpers that run inside tasks: words, word hashes, shingles
and token ids of whole Arrow batches."""

from __future__ import annotations

import functools
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: ASCII white space, the characters that separate words
SPACES = " \t\n\x0b\x0c\r"
_SLICE_CHARS = 4_000_000
_CACHED_WORDS = 450_000


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut a batch so that each part holds a bounded number of characters (or
    one row), and give each part with its texts, null as the empty text."""
    texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + _SLICE_CHARS, side="right")))
        yield batch.slice(at, to - at), texts.slice(at, to - at)
        pa.default_memory_pool().release_unused()  # idle workers share an executor's memory
        at = to


def words(texts: pa.Array, lower: bool = True) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Words between ASCII white space: the distinct words, each word's place
    among them, and the bounds of each text's words."""
    parts = pc.ascii_split_whitespace(texts)
    flat, bounds = parts.flatten(), parts.offsets.to_numpy().astype(np.int64)
    bounds = bounds - bounds[0]
    flat = pc.ascii_lower(flat) if lower else flat
    filled = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    if not filled.all():  # white space at either end of a text gives an empty word
        bounds = np.concatenate([[0], np.cumsum(filled)])[bounds]
        flat = flat.filter(pa.array(filled))
    coded = flat.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), bounds


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a finalizer of a multiplicative hash)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_hashes(texts: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of every run of ``k`` words, repeats included, and the
    bounds of each text's hashes.  A text of fewer words gives one hash of its
    whole word sequence; one without words gives none."""
    distinct, codes, bounds = words(texts)
    own = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in distinct.to_pylist()), np.uint64, len(distinct))
    h = own[codes]
    n = np.diff(bounds)
    count = np.where(n >= k, n - k + 1, np.minimum(n, 1))
    out_bounds = np.concatenate([[0], np.cumsum(count)])
    if not len(h):
        return np.zeros(0, np.uint64), out_bounds
    rolled = np.zeros(len(h), np.uint64)
    for i in range(k):  # an order-sensitive sum over the k words from each position on
        rolled[: len(h) - i] = _mixed(rolled[: len(h) - i] + h[i:])
    starts = np.repeat(bounds[:-1] - out_bounds[:-1], count) + np.arange(out_bounds[-1])
    out = rolled[starts]
    for i in np.flatnonzero((n > 0) & (n < k)):
        x = np.full(1, n[i], np.uint64)
        for w in h[bounds[i]:bounds[i + 1]]:
            x = _mixed(x + w)
        out[out_bounds[i]] = x[0]
    return out, out_bounds


class _Letters(dict):
    """How a tokenizer rewrites each letter before it merges letters to tokens; a line
    break for a letter that it takes apart."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        written = self.tokenizer.normalizer.normalize_str(chr(code)) if self.tokenizer.normalizer else chr(code)
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(written) if self.tokenizer.pre_tokenizer else [(written, None)]
        self[code] = pieces[0][0] if len(pieces) == 1 else "\n"
        return self[code]


class WordEncoder:
    """Token ids of whole texts by a vocabulary that drops white space.

    White space then never affects a word's ids, so each distinct word is encoded once.
    The ids of known words are one Arrow column, in which whole batches are looked up; words
    that fall out of use leave it when it has grown too large.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        ids = lambda s: self.tokenizer.encode(s, add_special_tokens=False).ids
        if ids("a  b\n") != ids("a") + ids("b"):
            raise ValueError("this vocabulary encodes white space; words can't be encoded alone")
        self.mark_id, self.mark = next((i, t.content) for i, t in self.tokenizer.get_added_tokens_decoder().items())
        self.folds_case = ids("Word XYZ") == ids("word xyz")
        self.kind = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        # words of letters alone can usually go straight to the vocabulary's merges
        self.letters = _Letters(self.tokenizer)
        self.direct = all(ids(w) == self._merged(w.translate(self.letters)) for w in ("a", "word", "zebras", "naïve", "être", "größe"))
        self.splits = all(ids(f"{w}{end}") == ids(w) + ids(end) for w in ("word", "é") for end in (".", ",", "?!", "%*|"))
        self.words = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.large_list(pa.from_numpy_dtype(self.kind)))
        self.used = np.zeros(0, bool)

    def _merged(self, written: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(written)]

    def _encoded(self, new: pa.Array) -> pa.Array:
        """Lists of the ids of words, each encoded by itself."""
        ids, sizes, order, rest = [], [], [], []
        for i, w in enumerate(new.to_pylist()):
            if (self.direct and w.isalpha() and unicodedata.is_normalized("NFC", w)
                    and "\n" not in (written := w.translate(self.letters))):
                own = self._merged(written)
            elif "<" in w:  # may hold a special token itself
                own = self.tokenizer.encode(w, add_special_tokens=False).ids
            else:
                rest.append((i, w))
                continue
            ids += own
            sizes.append(len(own))
            order.append(i)
        flat, sizes = [np.array(ids, self.kind)], [np.array(sizes, np.int64)]
        for at in range(0, len(rest), 1000):  # many to a call, with a special token between them
            part = rest[at:at + 1000]
            own = np.array(self.tokenizer.encode(self.mark.join(w for _, w in part), add_special_tokens=False).ids, self.kind)
            cuts = np.flatnonzero(own == self.mark_id)
            flat.append(np.delete(own, cuts))
            sizes.append(np.diff(np.concatenate([[-1], cuts, [len(own)]])) - 1)
            order += [i for i, _ in part]
        return self._lists(np.concatenate(sizes), np.concatenate(flat)).take(pa.array(np.argsort(order), pa.int64()))

    @staticmethod
    def _lists(sizes: np.ndarray, flat: np.ndarray) -> pa.Array:
        return pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int64()), pa.array(flat))

    def _known(self, atoms: pa.Array) -> pa.Array:
        """Places of words that are encoded as a whole, after unknown ones have been added."""
        at = pc.index_in(atoms, self.words)
        if at.null_count:
            missing = at.is_null()
            new = pc.unique(atoms.filter(missing))
            first = len(self.words)
            self.words, self.ids = pa.concat_arrays([self.words, new]), pa.concat_arrays([self.ids, self._encoded(new)])
            self.used = np.concatenate([self.used, np.zeros(len(new), bool)])
            places = pc.add(pc.index_in(atoms.filter(missing), new), pa.scalar(first, pa.int32()))
            at = pc.replace_with_mask(at, missing, places)
        return at

    def _of_words(self, distinct: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Lists of ids, and which of them each word has.

        Punctuation behind a letter is a piece of its own, so "word," has the ids of "word"
        and ",", which other texts share."""
        if len(self.words) > _CACHED_WORDS:
            kept = pa.array(self.used & (self.used.sum() < _CACHED_WORDS // 2))
            self.words, self.ids = self.words.filter(kept), self.ids.filter(kept)
            self.used = np.zeros(len(self.words), bool)
        parts = pc.extract_regex(distinct, r"^(?s:(?P<core>.*[A-Za-zß-öø-ÿ])(?P<end>[.,!?%#*$&|]+))$")
        split = parts.is_valid() if self.splits else pa.array(np.zeros(len(distinct), bool))
        pairs, whole = parts.filter(split), pc.invert(split)
        core, end = (pc.struct_field(pairs, i).cast(pa.large_string()) for i in (0, 1))
        old = len(self.words)
        at = self._known(pa.concat_arrays([distinct.filter(whole), core, end])).to_numpy()
        self.used[at[at < old]] = True
        n, pairs = len(distinct) - len(core), len(core)
        joined = self.ids.take(pa.array(np.stack([at[n:n + pairs], at[n + pairs:]], 1).ravel()))
        lists = pa.concat_arrays([self.ids.take(pa.array(at[:n])), pa.LargeListArray.from_arrays(joined.offsets.take(
            pa.array(np.arange(0, 2 * pairs + 1, 2))), joined.values)])
        places = np.empty(len(distinct), np.int64)
        is_whole = whole.to_numpy(zero_copy_only=False)
        places[is_whole], places[~is_whole] = np.arange(n), np.arange(n, n + pairs)
        return lists, places

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and the bounds of each text's ids."""
        distinct, codes, bounds = words(texts, lower=self.folds_case)
        lists, places = self._of_words(distinct.cast(pa.large_string()))
        own = lists.take(pa.array(places[codes]))
        return own.values.to_numpy().astype(np.uint32), own.offsets.to_numpy()[bounds]


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker, kept between its tasks."""
    return WordEncoder(path)
