"""Benchmark decontamination: the words of documents that stand in passages of a test set.

Both sides are winnowed: of every run of overlapping 5-word grams that fills a 10-word window, the one with
the least hash is a fingerprint. So any shared span of 10 words has a shared fingerprint. Documents are
joined to the test set on fingerprints, and each hit is extended to the 10-word windows around it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlake.llm.common import DOC_KEY, same_key, with_doc_key
from airlake.llm.words import hashed_words, mix, powers, text_slices

WINDOW = 10
GRAM = 5
_RUN = WINDOW - GRAM + 1

# ASCII letters count in lower case; other ASCII characters but digits part words.
LETTERS = np.arange(256, dtype=np.uint8)
LETTERS[:128] = [ord(chr(b).lower()) if chr(b).isalnum() else 0 for b in range(128)]


def _runs(words: np.ndarray, size: int, base: int) -> np.ndarray:
    """A hash of the ``size`` words from each position on, as far as there are so many."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, np.uint64)
    for k, power in enumerate(powers(base, size)):
        total += words[k : k + count] * power
    return mix(total)


def _window_keys(words: np.ndarray, size: int) -> np.ndarray:
    return _runs(words, size, 0x94D049BB133111EB + 2 * size)


def _starts(cuts: np.ndarray, size: int) -> np.ndarray:
    """Whether ``size`` words from a position on lie in one text; ``cuts`` holds each text's first word."""
    last = np.repeat(cuts[1:], np.diff(cuts))[: max(0, int(cuts[-1]) - size + 1)]
    return np.arange(len(last)) + size <= last


def winnow(words: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the fingerprints of all texts with at least one window."""
    grams = _runs(words, GRAM, 0xBF58476D1CE4E5B9)
    begins = np.flatnonzero(_starts(cuts, WINDOW))
    least, where = grams[begins], begins.copy()
    for k in range(1, _RUN):
        other = grams[begins + k]
        lower = other <= least
        least, where = np.where(lower, other, least), np.where(lower, begins + k, where)
    where = np.unique(where)
    return where, grams[where]


class TestSet:
    """The fingerprints and windows of one block of test items, ready to look up."""

    __test__ = False

    def __init__(self, item_ids: list, texts: list[str | None]):
        raw, at = np.frombuffer("".join(t or "" for t in texts).encode(), np.uint8), np.cumsum([0, *(len((t or "").encode()) for t in texts)])
        words, first = hashed_words(raw, at, LETTERS)
        cuts = np.searchsorted(first, at)
        self.prints = np.unique(winnow(words, cuts)[1])
        self.filter = np.zeros(1 << 16, bool)
        self.filter[(self.prints >> np.uint64(48)).astype(np.int64)] = True
        lengths = np.diff(cuts)
        known = {}
        numbers = np.array([known.setdefault(i, len(known)) for i in item_ids], np.int64)
        self.items = list(known)
        self.sizes: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for size in sorted(set(np.minimum(lengths, WINDOW).tolist()) - {0}):
            here = _starts(cuts, size) & np.repeat(np.minimum(lengths, WINDOW) == size, lengths)[: max(0, len(words) - size + 1)]
            begins = np.flatnonzero(here)
            keys = _window_keys(words, size)[begins]
            pairs = np.unique(np.rec.fromarrays([keys, numbers[np.searchsorted(cuts, begins, side="right") - 1]]))
            unique, at_item = np.unique(pairs["f0"], return_index=True)
            self.sizes[size] = unique, np.append(at_item, len(pairs)), pairs["f1"].copy()

    def windows(self, words: np.ndarray, cuts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Sizes, positions in ``words`` and numbers of the windows that occur there."""
        for size, (keys, _, _) in self.sizes.items():
            inside = _starts(cuts, size)
            if size == WINDOW:
                where, prints = winnow(words, cuts)
                maybe = self.filter[(prints >> np.uint64(48)).astype(np.int64)]
                where = where[maybe][_find(self.prints, prints[maybe]) >= 0]
                begins = np.unique((where[:, None] - np.arange(_RUN)).ravel())
                begins = begins[(begins >= 0) & (begins < len(inside))]
                begins = begins[inside[begins]]
                found = np.zeros(len(begins), np.uint64)
                for k, power in enumerate(powers(0x94D049BB133111EB + 2 * size, size)):
                    found += words[begins + k] * power
                found = mix(found)
            else:  # items of few words have one window, shorter than any that winnowing covers
                begins = np.flatnonzero(inside)
                found = _window_keys(words, size)[begins]
            number = _find(keys, found)
            yield size, begins[number >= 0], number[number >= 0]


def _find(sorted_keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted key is, or -1."""
    if not len(sorted_keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(sorted_keys, wanted), len(sorted_keys) - 1)
    return np.where(sorted_keys[at] == wanted, at, -1)


def _lists(owner: np.ndarray, count: int, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(count + 1)).astype(np.int32)), values)


def _scan(test_set: TestSet, item_type: pa.DataType, keep_text: bool):
    """Look texts up in one block of the test set and add to what earlier blocks found."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = pa.array(test_set.items, item_type)
        for rows, raw, at in text_slices(batches):
            words, first = hashed_words(raw, at, LETTERS)
            cuts = np.searchsorted(first, at)
            n = rows.num_rows
            edges, owners, items = np.zeros(len(words) + 1, np.int64), [], []
            for size, begins, numbers in test_set.windows(words, cuts):
                np.add.at(edges, begins, 1)
                np.add.at(edges, begins + size, -1)
                _, at_item, listed = test_set.sizes[size]
                doc = np.searchsorted(cuts, begins, side="right") - 1
                pairs = np.unique(np.stack([doc, numbers], axis=1), axis=0)
                counts = np.diff(at_item)[pairs[:, 1]]
                step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                owners.append(np.repeat(pairs[:, 0], counts))
                items.append(listed[np.repeat(at_item[pairs[:, 1]], counts) + step])
            found = np.unique(np.stack([np.concatenate(owners), np.concatenate(items)], axis=1), axis=0) if owners else np.empty((0, 2), np.int64)
            item_lists = _lists(found[:, 0], n, ids.take(pa.array(found[:, 1])))
            if "spans" in rows.schema.names:
                spans = rows.column("spans")
                begins = cuts[np.repeat(np.arange(n), np.diff(spans.offsets.to_numpy()))] + spans.flatten().field("start").to_numpy()
                np.add.at(edges, begins, 1)
                np.add.at(edges, begins + spans.flatten().field("length").to_numpy(), -1)
                both = [list(dict.fromkeys(a + b)) for a, b in zip(rows.column("item_ids").to_pylist(), item_lists.to_pylist())]
                item_lists = pa.array(both, pa.list_(item_type))
            hit = np.cumsum(edges)[:-1] > 0
            new = hit.copy()
            new[1:] &= ~hit[:-1]
            inner = cuts[(cuts > 0) & (cuts < len(words))]
            new[inner] = hit[inner]
            begins = np.flatnonzero(new)
            lengths = np.add.reduceat(hit.astype(np.int64), begins) if len(begins) else begins
            doc = np.searchsorted(cuts, begins, side="right") - 1
            spans = pa.StructArray.from_arrays([pa.array(begins - cuts[doc]), pa.array(lengths)], ["start", "length"])
            passed = [c for c in rows.schema.names if c not in ("spans", "item_ids", "n_words") and (keep_text or c != "text")]
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in passed), pa.array(np.diff(cuts)), _lists(doc, n, spans), item_lists],
                [*passed, "n_words", "spans", "item_ids"],
            )

    return scan


def find_leaks(docs: DataFrame, items: DataFrame, block_chars: int = 32_000_000) -> DataFrame:
    """Find where passages of the test items (``item_id, text``) occur in whole documents.

    Words are runs of ASCII letters, digits and all other characters beyond ASCII, in lower case. Any 10
    consecutive words of an item count, and so does the whole of an item of fewer words. Returns the
    columns of ``docs`` but ``text`` and any named as follows, and ``n_words``, ``spans`` (first word and number of words of each
    stretch that test passages cover) and ``item_ids`` (all items found there, each once).

    The test set is looked up in blocks of about ``block_chars`` characters, which bounds what each
    worker holds (about 300 MB a block); an item lies whole in one block. Items or documents without
    words match nothing.
    """
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // block_chars
    span = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("length", T.LongType())]))
    results = [
        T.StructField("n_words", T.LongType()),
        T.StructField("spans", span),
        T.StructField("item_ids", T.ArrayType(items.schema["item_id"].dataType)),
    ]
    names = [f.name for f in results]
    out = docs.drop(*names)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").toArrow()
        test_set = TestSet(rows.column("item_id").to_pylist(), rows.column("text").to_pylist())
        last = block == blocks - 1
        passed = [f for f in out.schema.fields if f.name not in names and not (last and f.name == "text")]
        out = out.mapInArrow(_scan(test_set, rows.schema.field("item_id").type, not last), T.StructType([*passed, *results]))
    return out


def leak_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``.

    ``n_hit`` counts words within test passages, and ``items_sha256`` is over the ids of the items found,
    sorted as strings and joined by commas.
    """
    found = find_leaks(docs.select("doc_id", "text"), items)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["length"])
    names = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents in which a passage of ``items`` occurs, all columns kept."""
    keyed = with_doc_key(docs)
    leaks = find_leaks(keyed.select(*DOC_KEY, "text"), items).where(F.size("spans") > 0).select(*DOC_KEY).distinct()
    return keyed.join(leaks, same_key(keyed, leaks, DOC_KEY), "left_anti").select(*docs.columns)
