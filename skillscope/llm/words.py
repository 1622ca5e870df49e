"""Words and word shingles of many texts at once, as 64-bit hashes.

A word is a run of letters, digits and marks, in lower case. White space,
punctuation and symbols of any script separate words, and in scripts that write no
spaces every character is a word. Hashes are computed with numpy over the UTF-8
bytes of a whole Arrow column, so no Python code runs per word or per text.
Arithmetic is modulo 2**64.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_RADIX = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of the splitmix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, base)]), dtype=np.uint64)


_INVERSE = np.uint64(pow(int(_RADIX), -1, 1 << 64))
_POWERS, _BACK = _powers(_RADIX, 1 << 18), _powers(_INVERSE, 1 << 18)


def _place_values(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors that weight ``n`` bytes by their place, and their inverses."""
    return (_POWERS, _BACK) if n <= len(_POWERS) else (_powers(_RADIX, n), _powers(_INVERSE, n))


def piece_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of each piece of a row of byte values, from its start to the next.
    Zeros at the end of a piece don't count."""
    powers, back = _place_values(len(values))
    return mix(np.add.reduceat(values * powers[: len(values)], starts) * back[starts])


_IS_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_BYTE = np.where(_IS_WORD, mix(np.arange(1, 257, dtype=np.uint64) * GOLDEN), np.uint64(0))

#: Of the characters with codes below 2**16: those that separate words, and those of scripts without spaces
#: (Thai and Lao, Burmese, Khmer, Japanese and Chinese).
_SEPARATES = np.array([unicodedata.category(chr(c))[0] in "PSZ" for c in range(1 << 16)])
_UNSPACED = np.zeros(1 << 16, bool)
for _low, _high in ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x31F0, 0x31FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F)):
    _UNSPACED[_low : _high + 1] = True
#: First bytes of the characters from U+0080 to U+00BF and from U+0800 to U+FFFF.
_LEADS = np.isin(np.arange(256), [0xC2, *range(0xE0, 0xF0)])


def _split_scripts(raw: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Take separators beyond ASCII out of ``inside``, the bytes that belong to
    words, and return where the characters of scripts without spaces begin and
    end."""
    at = np.flatnonzero(_LEADS[raw])
    if not len(at):
        return at
    size = np.where(raw[at] == 0xC2, 2, 3)
    code = np.where(size == 2, raw[at + 1], ((raw[at] & 15).astype(np.int64) << 12) | ((raw[at + 1] & 63).astype(np.int64) << 6) | (raw[at + size - 1] & 63))
    apart = _SEPARATES[code]
    for k in range(3):
        inside[at[apart & (size > k)] + k] = False
    alone = at[_UNSPACED[code] & ~apart]
    return np.union1d(alone, alone + 3)


def slices(texts: pa.Array | pa.ChunkedArray, max_bytes: int = 1 << 17, max_rows: int = 2000) -> Iterator[tuple[int, int]]:
    """Row ranges of a string column holding about ``max_bytes`` each, so that
    working memory follows the longest text and not the batch."""
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(size):
        before = size[start - 1] if start else 0
        end = int(np.searchsorted(size, before + max_bytes, side="right"))
        end = min(max(end, start + 1), start + max_rows)
        yield start, end
        start = end


def word_hashes(texts: pa.Array, stem: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """Hashes of all words of a string column, in order; the index of each
    text's first word (one more entry than texts); and, when ``stem`` is
    given, hashes of each word's first ``stem`` bytes. A null text has no
    words."""
    lower = pc.utf8_lower(pc.fill_null(texts, "")).cast(pa.large_string())
    if isinstance(lower, pa.ChunkedArray):
        lower = lower.combine_chunks()
    _, offsets, data = lower.buffers()
    at = np.frombuffer(offsets, np.int64)[lower.offset : lower.offset + len(lower) + 1]
    first, last = int(at[0]), int(at[-1])
    if first == last:
        none = np.zeros(0, np.uint64)
        return none, np.zeros(len(lower) + 1, np.int64), none if stem else None
    raw = np.frombuffer(data, np.uint8, last)[first:]
    at = at - first
    inside = _IS_WORD[raw]
    cuts = _split_scripts(raw, inside)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = np.concatenate([at[:-1], cuts])
    heads = heads[heads < len(raw)]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    if not len(starts):
        none = np.zeros(0, np.uint64)
        return none, np.zeros(len(lower) + 1, np.int64), none if stem else None
    # A byte counts by its place in the column; each sum is then moved back to
    # where it would stand if its word came first.
    powers, back = _place_values(len(raw))
    terms = np.zeros(len(raw) + 1, np.uint64)
    np.multiply(_BYTE[raw] * inside, powers[: len(raw)], out=terms[:-1])
    back = back[starts]
    bounds = np.searchsorted(starts, at)
    whole = mix(np.add.reduceat(terms, starts) * back)
    if not stem:
        return whole, bounds, None
    cuts = np.stack([starts, np.minimum(starts + stem, np.append(starts[1:], len(raw)))], axis=1).ravel()
    return whole, bounds, mix(np.add.reduceat(terms, cuts)[::2] * back)


def run_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words inside a text, the index of each
    run's first word, and the text it belongs to."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    runs = max(len(words) - size + 1, 0)
    if not runs:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    combined = np.zeros(runs, np.uint64)
    for k in range(size):
        combined = combined * _RADIX + words[k : k + runs]
    first = np.flatnonzero(text[:runs] == text[size - 1 :])
    return mix(combined[first]), first, text[first]


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and the text each belongs to. A
    text of fewer words (but not none) has one shingle of all its words."""
    hashes, _, owner = run_hashes(words, bounds, size)
    counts = np.diff(bounds)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if not len(short):
        return hashes, owner
    # A short text's words are weighted by position and summed.
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words)) - bounds[text]
    few = counts[text] < size
    totals = np.zeros(len(counts), np.uint64)
    np.add.at(totals, text[few], words[few] * _POWERS[place[few] + 1])
    return np.concatenate([hashes, mix(totals[short] + GOLDEN)]), np.concatenate([owner, short])
