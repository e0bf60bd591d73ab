"""Token ids of whole texts, from a tokenizer file of the ``tokenizers`` library.

Byte-level BPE first cuts a text into words, then encodes each alone. Texts here are cut at places where
a word ends for certain, whatever stands around it; each different piece goes through the tokenizer once
and is then looked up by its hash.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from airlake.llm.words import BYTE_VALUES, mix, place_factors, text_slices

TOKENIZER_FILE = "byte_bpe_50k.json"

# Pieces kept with their ids in one worker process; about 20 MB. Frequent ones are soon learnt again.
_KEPT_PIECES = 500_000

_NEAR_BITS = 22

_OTHER, _LETTER, _MARK, _APOSTROPHE, _DIGIT, _SPACE, _NEWLINE, _LEAD = range(8)
_KINDS = np.zeros(256, np.uint8)
_KINDS[33:127] = [_LETTER if chr(c).isalpha() else _DIGIT if chr(c).isdigit() else _MARK for c in range(33, 127)]
_KINDS[[ord("'"), ord(" "), ord("\n")]] = _APOSTROPHE, _SPACE, _NEWLINE
# First bytes of characters from U+00C0 to U+07FF, none of which is white space.
_KINDS[0xC3:0xE0] = _LEAD
_SHOWN = np.isin(np.arange(8), [_LETTER, _MARK, _APOSTROPHE, _DIGIT, _LEAD])
_SHOWN_ASCII = np.isin(np.arange(8), [_LETTER, _MARK, _APOSTROPHE, _DIGIT])


def default_tokenizer_file() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def piece_starts(raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where pieces begin in texts that begin at ``at``.

    A piece begins at a space before a visible character, at a single line break between visible
    characters and after it, and between letters and other marks. An apostrophe may belong to the
    letters after it, so these stay together.
    """
    kind = _KINDS[raw]
    start = np.zeros(len(raw) + 1, bool)
    start[at] = True
    if len(raw) > 2:
        before, here, after = kind[:-2], kind[1:-1], kind[2:]
        shown = _SHOWN[after]
        line = (here == _NEWLINE) & _SHOWN_ASCII[before] & shown
        start[1:-2] |= ((here == _SPACE) & shown) | line
        start[2:-1] |= line
        left, right = kind[:-1], kind[1:]
        start[1:-1] |= ((left == _LETTER) & ((right == _MARK) | (right == _APOSTROPHE))) | ((left == _MARK) & (right == _LETTER))
    return np.flatnonzero(start[:-1])


class Encoder:
    """Encodes texts piece by piece and remembers the pieces' ids."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.leads = np.zeros(max(vocabulary.values()) + 1, bool)
        self.leads[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        # Strings that the tokenizer takes out of a text before it looks for words.
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.keys, self.entry = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.at, self.ids = np.zeros(1, np.int64), np.empty(0, np.uint32)
        # The piece last stored under each hash's first bits; spares most pieces the search among all keys.
        self.near_key, self.near_entry = np.zeros(1 << _NEAR_BITS, np.uint64), np.zeros(1 << _NEAR_BITS, np.int32)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _pieces(self, pieces: list[str]) -> list[np.ndarray]:
        """Ids of each piece. Those after a space are encoded many in one text, and ids that begin with a space part them."""
        out: list[np.ndarray] = [np.empty(0, np.uint32)] * len(pieces)
        spaced = [k for k, p in enumerate(pieces) if p[0] == " " and len(p) > 1 and " " not in p[1:]]
        single = np.ones(len(pieces), bool)
        for first in range(0, len(spaced), 20_000):
            some = spaced[first : first + 20_000]
            ids = np.concatenate(self._encode(["".join([pieces[i] for i in some[k : k + 200]]) for k in range(0, len(some), 200)]))
            starts = np.flatnonzero(self.leads[ids])
            if len(starts) == len(some) and starts[0] == 0:
                single[some] = False
                for k, part in zip(some, np.split(ids, starts[1:])):
                    out[k] = part
        rest = np.flatnonzero(single).tolist()
        for k, ids in zip(rest, self._encode([pieces[k] for k in rest])):
            out[k] = ids
        return out

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        found = self._pieces(pieces)
        number = len(self.at) - 1 + np.arange(len(found))
        self.at = np.concatenate([self.at, self.at[-1] + np.cumsum([len(f) for f in found])])
        self.ids = np.concatenate([self.ids, *found])
        place = np.searchsorted(self.keys, keys)
        self.keys, self.entry = np.insert(self.keys, place, keys), np.insert(self.entry, place, number)
        slot = (keys >> np.uint64(64 - _NEAR_BITS)).astype(np.int64)
        self.near_key[slot], self.near_entry[slot] = keys, number

    def _entries(self, keys: np.ndarray, starts: np.ndarray, lengths: np.ndarray, whole: bytes) -> np.ndarray:
        """The number of each piece among those stored; new ones are encoded first."""
        if len(self.keys) > _KEPT_PIECES:
            self._forget()
        slot = (keys >> np.uint64(64 - _NEAR_BITS)).astype(np.int64)
        entry = self.near_entry[slot].astype(np.int64)
        far = np.flatnonzero(self.near_key[slot] != keys)
        if len(far):
            wanted, first, piece = np.unique(keys[far], return_index=True, return_inverse=True)
            new = np.ones(len(wanted), bool)
            if len(self.keys):
                new = self.keys[np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)] != wanted
            if new.any():
                begin = starts[far[first[new]]]
                ends = begin + lengths[far[first[new]]]
                self._learn(wanted[new], [whole[a:b].decode() for a, b in zip(begin.tolist(), ends.tolist())])
            entry[far] = self.entry[np.searchsorted(self.keys, wanted)][piece]
        return entry

    def encode(self, raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of UTF-8 texts that begin at ``at`` in ``raw``, and where each text's ids begin and the last end."""
        if not len(raw):
            return np.empty(0, np.uint32), np.zeros(len(at), np.int64)
        whole = raw.tobytes()
        if any(token.encode() in whole for token in self.added):
            found = self._encode([whole[a:b].decode() for a, b in zip(at.tolist(), at[1:].tolist())])
            return np.concatenate(found), np.concatenate([[0], np.cumsum([len(f) for f in found])])
        starts = piece_starts(raw, at)
        lengths = np.diff(starts, append=len(raw))
        factor = place_factors(int(lengths.max()))
        values = BYTE_VALUES[raw] * factor[np.arange(len(raw)) - np.repeat(starts, lengths)]
        entry = self._entries(mix(np.add.reduceat(values, starts)), starts, lengths, whole)
        counts = self.at[entry + 1] - self.at[entry]
        ends = np.cumsum(counts)
        ids = self.ids[np.repeat(self.at[entry] - (ends - counts), counts) + np.arange(ends[-1])]
        return ids, np.concatenate([[0], ends])[np.searchsorted(starts, at)]


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The worker process's encoder for ``path``, which keeps its pieces from task to task."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]


def id_type(path: str, end_id: int) -> type:
    """The smallest unsigned number type, of 16 or 32 bits, that holds every id of the tokenizer file and ``end_id``."""
    return np.uint16 if max(len(encoder(path).leads) - 1, end_id) < 1 << 16 else np.uint32


def encoded_slices(batches: Iterable[pa.RecordBatch], path: str, end_id: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of rows with the ids of their ``text``, each ended by ``end_id``, and where each row's ids begin and the last end."""
    for rows, raw, at in text_slices(batches, 1 << 20):
        ids, cuts = encoder(path).encode(raw, at)
        yield rows, np.insert(ids, cuts[1:], end_id), cuts + np.arange(len(cuts))


def ids_column(ids: np.ndarray, cuts: np.ndarray) -> pa.ListArray:
    """Ids as an Arrow column of int lists that begin and end at ``cuts``."""
    return pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(ids.view(np.int32)))


def piece_crc32(ids: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """Unsigned CRC-32 of each run of ids between ``cuts``, as little-endian unsigned 32-bit integers."""
    data = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
    at = (4 * cuts).tolist()
    return pa.array([zlib.crc32(data[a:b]) for a, b in zip(at, at[1:])], pa.int64())


def ids_crc32(ids: Column) -> Column:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""

    def crc32(values: pd.Series) -> pd.Series:
        return values.map(lambda x: zlib.crc32(np.asarray(x, "<u4").tobytes()))

    return F.pandas_udf(crc32, "long")(ids)
