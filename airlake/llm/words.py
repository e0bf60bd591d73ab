"""Hashes of all words of many texts at once, for operators that compare runs of words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airlake.llm.common import one_array, utf8_buffer

_CHUNK = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each bit of the result depends on every bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


BYTE_VALUES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _ODD)


def powers(base: int, count: int) -> np.ndarray:
    """The first powers of an odd ``base``, modulo 2**64."""
    out = np.full(max(count, 1), base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def place_factors(count: int, kind: int = 0) -> np.ndarray:
    """Odd factors for the first places of a sequence, without any pattern; each ``kind`` has its own.

    Sums of values times such factors tell sequences apart that sums over powers of one number may not, such as long
    regular ones in which two values are swapped.
    """
    return mix((np.arange(count, dtype=np.uint64) + np.uint64(1 + (kind << 40))) * _ODD) | np.uint64(1)


def hashed_words(raw: np.ndarray, at: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash and first byte of every word in ``raw``, which holds texts that begin at ``at``.

    ``letters`` maps a byte to the one it counts as, or to zero where it parts words.
    """
    found, begin = [(np.empty(0, np.uint64), np.empty(0, np.int64))], 0
    while begin < len(raw):
        end = min(begin + _CHUNK, len(raw))
        while end < len(raw):  # go on to the end of the word
            gap = np.flatnonzero(letters[raw[end : end + 4096]] == 0)
            end = min(end + (int(gap[0]) if len(gap) else 4096), len(raw))
            if len(gap):
                break
        data = letters[raw[begin:end]]
        word = data != 0
        first = word.copy()
        first[1:] &= ~word[:-1]
        texts = at[np.searchsorted(at, begin) : np.searchsorted(at, end)] - begin
        first[texts] = word[texts]
        index, starts = np.flatnonzero(word), np.flatnonzero(first)
        if len(starts):
            place = np.searchsorted(index, starts)
            lengths = np.diff(place, append=len(index))
            factor = place_factors(int(lengths.max()))
            values = BYTE_VALUES[data[index]] * factor[np.arange(len(index)) - np.repeat(place, lengths)]
            found.append((mix(np.add.reduceat(values, place)), starts + begin))
        begin = end
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def text_slices(batches: Iterable[pa.RecordBatch], most: int = 2 << 20) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of about ``most`` bytes of ``text``, with the bytes and where each text begins and the last ends."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(one_array(batch.column("text"))), 0).to_numpy(zero_copy_only=False)
        total, begin = np.cumsum(sizes, dtype=np.int64), 0
        while begin < batch.num_rows:
            done = int(total[begin - 1]) if begin else 0
            end = max(begin + 1, int(np.searchsorted(total, done + most, side="right")))
            rows = batch.slice(begin, end - begin)
            yield rows, *utf8_buffer(rows.column("text"))
            begin = end
