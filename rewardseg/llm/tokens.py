"""Token ids of whole texts, with every distinct word encoded once.

BPE tokenizers that drop white space give a text the ids of its words, one
after the other. Texts of a batch are therefore split into words by Arrow, only
distinct words are encoded, and NumPy puts their ids in the order of the texts.
This gives the same ids several times faster than encoding every text. Other
tokenizers encode whole texts.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

DEFAULT_FILE = "word_bpe_49k.json"
# Pieces of words that a Python worker remembers, and words that aren't split; about 80 MB each.
CACHE_SIZE = 500_000
# Texts of a batch are handled in portions of about this many bytes. Arrays for them
# take about 20 times as much.
PORTION_BYTES = 1 << 22

# How such tokenizers treat a text first.
_NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
# How they split words then.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# The same for words of ASCII and common Latin letters, which lower-casing maps one to one.
_PLAIN = r"\A[!-~À-ÖØ-öø-ÿ]*\z"
_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+"


def tokenizer_path(path: str | None = None) -> str:
    """The given file, or the default one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


class Runs(NamedTuple):
    """Runs of ids, one after the other in ``ids``, and how many each has."""

    ids: np.ndarray
    sizes: np.ndarray

    def take(self, index: np.ndarray) -> Runs:
        """The runs at these places, in this order."""
        sizes = self.sizes[index]
        shift = (np.cumsum(self.sizes) - self.sizes)[index] - (np.cumsum(sizes) - sizes)
        return Runs(self.ids[np.arange(int(sizes.sum())) + np.repeat(shift, sizes)], sizes)

    def joined(self, lists: pa.ListArray) -> Runs:
        """One run for each list, whose items are these runs."""
        ends = np.r_[0, np.cumsum(self.sizes)][lists.offsets.to_numpy() - lists.offsets[0].as_py()]
        return Runs(self.ids, np.diff(ends))


_NONE = Runs(np.zeros(0, "<u4"), np.zeros(0, np.int64))


class TextEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids, without special tokens."""

    def __init__(self, definition: str):
        """``definition``: the tokenizer's JSON text."""
        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        parsed = json.loads(definition)
        parts = (parsed.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        splits = parts[0].get("pattern") == {"Regex": _SPLIT} and parts[0].get("behavior") == "Removed"
        self._by_word = splits and (parsed.get("normalizer") or {}).get("normalizers") == _NORMALIZERS
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = map(chr, range(0xC0, 0x100))  # printable ASCII stands for itself
        self._letters = {ord(letter): byte_level.pre_tokenize_str(letter)[0][0] for letter in letters}
        self._pieces, self._words = _Encoded(self._encode_piece), _Encoded(self._whole)

    def encode(self, text: str) -> bytes:
        """The ids of a text."""
        return next(self.encode_all(pa.array([text], pa.string())))

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text; NULL has none."""
        if not self._by_word:
            yield from (np.array(self._whole(text.as_py() or ""), "<u4").tobytes() for text in texts)
            return
        ends, begin = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)), 0
        while begin < len(texts):
            before = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, before + PORTION_BYTES, side="right")))
            ids, sizes = self._portion(texts[begin:end])
            data, limits = memoryview(ids).cast("B"), np.r_[0, 4 * np.cumsum(sizes)].tolist()
            yield from (bytes(data[a:b]) for a, b in zip(limits[:-1], limits[1:], strict=True))
            begin = end

    def forget(self) -> None:
        """Free the memory of remembered words, for other tasks of this Python worker."""
        self._words.clear()
        self._pieces.clear()

    def _portion(self, texts: pa.Array) -> Runs:
        lists = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        words = lists.flatten().dictionary_encode()
        return self._encode_words(words.dictionary).take(words.indices.to_numpy()).joined(lists)

    def _encode_words(self, words: pa.Array) -> Runs:
        plain = pc.match_substring_regex(words, _PLAIN)
        for token in self._special:
            plain = pc.and_not(plain, pc.match_substring(words, token))
        lists = pc.split_pattern(pc.replace_substring_regex(pc.utf8_lower(words.filter(plain)), _PIECES, r"\0 "), " ")
        pieces = lists.flatten().dictionary_encode()
        split = self._pieces.runs(pieces.dictionary).take(pieces.indices.to_numpy()).joined(lists)
        whole = self._words.runs(words.filter(pc.invert(plain)))
        # Split words come first, then the others; each word takes its run from there.
        plain = plain.to_numpy(zero_copy_only=False)
        place = np.where(plain, np.cumsum(plain) - 1, len(split.sizes) + np.cumsum(~plain) - 1)
        return Runs(*map(np.concatenate, zip(split, whole, strict=True))).take(place)

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_piece(self, piece: str) -> list[int]:
        letters = piece if piece.isascii() else piece.translate(self._letters)
        return [token.id for token in self._model.tokenize(letters)]


class _Encoded(dict):
    """Remembers the ids of strings: maps each to the number of its run."""

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self._encode, self._runs = encode, _NONE

    def clear(self) -> None:
        super().clear()
        self._runs = _NONE

    def runs(self, texts: pa.Array) -> Runs:
        """The ids of each of these distinct strings."""
        if len(self) > CACHE_SIZE:
            self.clear()
        texts = texts.to_numpy(zero_copy_only=False).tolist()
        places = np.fromiter(map(self.get, texts, repeat(-1)), np.int64, len(texts))
        new = np.flatnonzero(places < 0)
        if len(new):
            places[new] = np.arange(len(self), len(self) + len(new))
            ids = [self._encode(texts[k]) for k in new.tolist()]
            added = Runs(np.fromiter(chain.from_iterable(ids), "<u4"), np.fromiter(map(len, ids), np.int64))
            self._runs = Runs(*map(np.concatenate, zip(self._runs, added, strict=True)))
            self.update((texts[k], place) for k, place in zip(new.tolist(), places[new].tolist(), strict=True))
        return self._runs.take(places)


_ENCODERS: dict[int, TextEncoder] = {}


def encoder_of(definition: str) -> TextEncoder:
    """The encoder for a tokenizer; a Python worker keeps it for later tasks."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = TextEncoder(definition)
    return _ENCODERS[key]
