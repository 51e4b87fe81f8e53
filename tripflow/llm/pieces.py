"""Splitting texts into the pieces that byte-level BPE vocabularies merge within.

The split is that of the pattern ``PATTERN``, worked out for a whole block of texts at once from
the class of each character and its neighbours.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

import numpy as np
import pyarrow as pa

#: Contractions, letters, digits and other signs, the last three with one blank before them;
#: of several blanks in a row, the last goes with what follows.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
SIGN, LETTER, DIGIT, WHITE = range(4)


@functools.cache
def character_classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": DIGIT}
    codes = range(sys.maxunicode + 1)
    classes = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], SIGN) for c in codes), np.uint8)
    classes[WHITE_SPACE] = WHITE
    return classes


def _characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each character of UTF-8 bytes begins, and its class."""
    classes = character_classes()
    if not (data > 127).any():
        return np.arange(len(data)), classes[data]
    at = np.flatnonzero((data & 0xC0) != 0x80)
    lead = data[at]
    kind = classes[lead]
    padded = np.append(data, np.zeros(3, np.uint8))
    wide = np.flatnonzero(lead > 127)
    first = lead[wide].astype(np.int32)
    tail = [padded[at[wide] + k].astype(np.int32) & 0x3F for k in (1, 2, 3)]
    code = np.select(
        [first < 0xE0, first < 0xF0],
        [(first & 0x1F) << 6 | tail[0], (first & 0x0F) << 12 | tail[0] << 6 | tail[1]],
        (first & 0x07) << 18 | tail[0] << 12 | tail[1] << 6 | tail[2],
    )
    kind[wide] = classes[np.minimum(code, sys.maxunicode)]
    return at, kind


def piece_offsets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each piece begins (one more entry than pieces), and the number of pieces before each text."""
    if not len(data):
        return np.zeros(1, np.int64), np.zeros(len(offsets), np.int64)
    at, kind = _characters(data)
    first = np.searchsorted(at, offsets[:-1][offsets[:-1] < len(data)])
    new_text = np.zeros(len(at) + 1, bool)
    new_text[first] = True
    new_text[-1] = True
    white = kind == WHITE
    blank_before = np.zeros(len(at), bool)
    blank_before[1:] = data[at[:-1]] == 0x20
    blank_before &= ~new_text[:-1]
    begins = new_text[:-1].copy()
    begins[1:] |= kind[1:] != kind[:-1]
    begins &= white | ~blank_before
    begins[:-1] |= white[:-1] & ~white[1:] & ~new_text[1:-1]

    quotes = np.flatnonzero(begins & (data[at] == 0x27))
    padded = np.append(data, np.zeros(2, np.uint8))
    for ending in CONTRACTIONS:
        fits = new_text[quotes + 1] == 0
        for k, byte in enumerate(ending, 1):
            fits &= padded[at[quotes] + k] == byte
        if len(ending) == 2:
            fits &= ~new_text[np.minimum(quotes + 2, len(at))]
        found = quotes[fits]
        begins[found + 1] = False
        after = found + 1 + len(ending)
        inside = after[after < len(at)]
        begins[inside[(kind[inside] == LETTER)]] = True
    starts = at[begins]
    return np.append(starts, len(data)), np.searchsorted(starts, offsets)


def distinct_pieces(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Each piece as an index into the distinct pieces, and these as text."""
    pieces = pa.Array.from_buffers(
        pa.string(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)]
    )
    coded = pieces.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary


def gather(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``pool[start : start + length]`` one after another."""
    before = np.cumsum(lengths) - lengths
    return pool[np.repeat(starts - before, lengths) + np.arange(lengths.sum())]
