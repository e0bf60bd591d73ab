"""Line deduplication: drop lines that stand, up to one changed word, earlier in the corpus.

Lines are compared by a deletion neighbourhood: a line's variants are the line itself and the line without
each of its words. Lines within one changed, missing or added word of each other share a variant. As
variants are many, only lines that share their first or last half with another line emit them. Lines of few
words are compared as wholes only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.llm.common import DOC_KEY, one_array, stored, with_doc_key
from airlake.llm.words import hashed_words, mix, place_factors, text_slices

# From this length on, one changed word leaves a line at least 80 % alike. Shorter lines must be equal.
MIN_WORDS = 5

_WORDS = np.arange(256, dtype=np.uint8)
_WORDS[[9, 10, 11, 12, 13, 32]] = 0

# Bits of the filter of shared halves. A fuller filter lets more lines through, which costs time only.
_FILTER_BITS = 26


def _lines(batches: Iterable[pa.RecordBatch], least: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of documents with their words' hashes and, per line of ``least`` words or more, its document, number, and first and last word."""
    for rows, raw, at in text_slices(batches):
        words, first = hashed_words(raw, at, _WORDS)
        breaks = np.flatnonzero(raw == 10)
        filled = np.flatnonzero(np.diff(at))
        begins = np.concatenate([at[:-1][filled], breaks + 1])
        text = np.concatenate([filled, np.searchsorted(at, breaks, side="right") - 1])
        order = np.lexsort([begins, text])
        begins, text = begins[order], text[order]
        number = np.arange(len(text)) - np.searchsorted(text, text)
        low, high = np.searchsorted(first, begins), np.searchsorted(first, np.append(begins[1:], len(raw)))
        enough = high - low >= least
        yield rows, words, text[enough], number[enough], np.stack([low[enough], high[enough]], axis=1)


def _added(values: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])


def _hashes(words: np.ndarray, low: np.ndarray, high: np.ndarray, kind: int) -> np.ndarray:
    """A hash of the words from ``low`` to ``high``, for each pair of bounds."""
    count = high - low
    ends = np.cumsum(count)
    at = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - count, count)
    totals = _added(words[np.repeat(low, count) + at] * place_factors(int(count.max(initial=0)))[at])
    return mix(totals[ends] - totals[ends - count] + np.uint64(kind) * (count + 1).astype(np.uint64))


def _keys(words: np.ndarray, span: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each line and four of its halves.

    Lines of n and n + 1 words that differ by one word share a half of n words, so both lengths' halves are
    given.
    """
    low, high = span[:, 0], span[:, 1]
    sizes = (high - low) // 2, (high - low - 1) // 2
    halves = [half for m in sizes for half in (_hashes(words, low, low + m, 1), _hashes(words, high - m, high, 2))]
    return _hashes(words, low, high, 0), np.stack(halves, axis=1)


def _line_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per line that isn't blank: its place and the hashes of the line and, from ``MIN_WORDS`` words on, of its halves."""
    for rows, words, text, number, span in _lines(batches, 1):
        line, halves = _keys(words, span)
        short = span[:, 1] - span[:, 0] < MIN_WORDS
        taken = pa.array(text)
        yield pa.RecordBatch.from_arrays(
            [*(rows.column(c).take(taken) for c in DOC_KEY), pa.array(number.astype(np.int32)), pa.array(line.view(np.int64)), *(pa.array(k.view(np.int64), mask=short) for k in np.ascontiguousarray(halves.T))],
            [*DOC_KEY, "line_no", "line", "h1", "h2", "h3", "h4"],
        )


def _place() -> Column:
    """A number that puts lines in order: by ``doc_id``, those without one last, then by text hash and line."""
    return F.expr(
        f"coalesce(cast({DOC_KEY[0]} as decimal(19,0)), 9223372036854775808BD) * 4611686018427387904BD"
        f" + cast(({DOC_KEY[1]} & 2147483647) * 2147483648 + line_no as decimal(19,0))"
    ).cast("decimal(38,0)")


def _shared_halves(lines: DataFrame) -> np.ndarray:
    """A filter of fixed size that holds every half that two different lines share."""
    halves = lines.where("h1 is not null").select("line", F.explode(F.array_distinct(F.array("h1", "h2", "h3", "h4"))).alias("half"))
    shared = halves.groupBy("half").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a <> b")
    bit = F.shiftrightunsigned("half", 64 - _FILTER_BITS)
    sets = shared.groupBy(F.shiftright(bit, 6).cast("int").alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(half, {64 - _FILTER_BITS}) & 63 as int))")).alias("bits"))
    # At most 2**20 rows, however many lines there are.
    found = sets.toArrow()
    out = np.zeros(1 << (_FILTER_BITS - 6), np.int64)
    out[one_array(found.column("at")).to_numpy()] = one_array(found.column("bits")).to_numpy()
    return out.view(np.uint64)


def _candidates(shared: np.ndarray):
    """Lines with a shared half, with the hashes of their words; of equal lines in a slice, the first."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words, text, number, span in _lines(batches, MIN_WORDS):
            line, halves = _keys(words, span)
            bit = halves >> np.uint64(64 - _FILTER_BITS)
            wanted = np.flatnonzero((shared[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)).any(axis=1))
            ids = rows.column(DOC_KEY[0]).fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)[text[wanted]]
            order = wanted[np.lexsort([number[wanted], ids])]
            taken = order[np.sort(np.unique(line[order], return_index=True)[1])]
            runs = [words[a:b].tobytes() for a, b in span[taken].tolist()]
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c).take(pa.array(text[taken])) for c in DOC_KEY), pa.array(number[taken].astype(np.int32)), pa.array(line[taken].view(np.int64)), pa.array(runs, pa.binary())],
                [*DOC_KEY, "line_no", "line", "words"],
            )

    return find


def _variants(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The variants of each line, under two hashes.

    ``kind`` is 0 for a whole line, 1 for a line without one word, and 2 for the same with the word's
    position, so that lines which differ in one changed word meet apart from longer and shorter ones.
    """
    for batch in batches:
        for begin in range(0, batch.num_rows, 2000):
            rows = batch.slice(begin, 2000)
            runs = rows.column("words").to_pylist()
            words = np.frombuffer(b"".join(runs), np.uint64)
            count = np.array([len(r) // 8 for r in runs])
            high = np.cumsum(count)
            low = high - count
            owner = np.repeat(np.arange(len(runs)), count)
            at = np.arange(len(words))
            keys = []
            place = at - low[owner]
            for kind in (0, 1):
                factor = place_factors(int(count.max(initial=0)), kind)
                # Words behind the missing one move up by a place.
                totals, moved = _added(words * factor[place]), _added(words * factor[place - 1])
                whole = totals[high] - totals[low]
                less = totals[at] - totals[low[owner]] + moved[high[owner]] - moved[at + 1]
                placed = less + (place + 1).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
                keys.append(mix(np.concatenate([whole, less, placed])).view(np.int64))
            line = np.concatenate([np.arange(len(runs)), owner, owner])
            kind = np.repeat([0, 1, 2], [len(runs), len(owner), len(owner)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([rows.column("place").take(pa.array(line)), pa.array(keys[0]), pa.array(keys[1].astype(np.int32)), pa.array(kind)], ["place", "variant", "proof", "kind"])


def _near(keyed: DataFrame, lines: DataFrame) -> DataFrame:
    """Hashes of the lines that stand within one word of an earlier line."""
    key = ", ".join(f"{name} {keyed.schema[name].dataType.simpleString()}" for name in DOC_KEY)
    found = keyed.select(*DOC_KEY, "text").mapInArrow(_candidates(_shared_halves(lines)), f"{key}, line_no int, line long, words binary")
    first = found.groupBy("line").agg(F.min(F.struct(_place().alias("place"), "words")).alias("x")).select("line", "x.*")
    first = stored(first)
    variants = first.select("place", "words").mapInArrow(_variants, "place decimal(38,0), variant long, proof int, kind int")
    # Shuffled once: the search for the earliest and the join both read it. The filter drops nothing; without it
    # Spark would add one for the join alone, and shuffle twice.
    variants = variants.where("place is not null and variant is not null and proof is not null").repartition("variant", "proof")
    # A whole line and lines with one word more meet under the variant. The proof, another hash of the same
    # words, confirms that all words but one are equal, so the lines are at most one word apart.
    earliest = variants.groupBy("variant", "proof").agg(
        F.min(F.when(F.col("kind") == 0, F.col("place"))).alias("whole"),
        F.min(F.when(F.col("kind") > 0, F.col("place"))).alias("less"),
        F.max("place").alias("last"),
    )
    earliest = earliest.where("least(whole, less) < last").drop("last")
    met = variants.join(earliest, ["variant", "proof"])
    earlier = F.when(F.col("kind") == 1, F.col("whole")).otherwise(F.col("less"))
    places = met.where(earlier < F.col("place")).select("place").distinct()
    return first.select("line", "place").join(places, "place").select("line")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines to drop from each document: the columns of ``DOC_KEY`` and ``dropped``, line numbers from 0."""
    keyed = with_doc_key(docs.select("doc_id", "text"))
    key = ", ".join(f"{name} {keyed.schema[name].dataType.simpleString()}" for name in DOC_KEY)
    lines = stored(keyed.mapInArrow(_line_rows, f"{key}, line_no int, line long, h1 long, h2 long, h3 long, h4 long"))
    near = _near(keyed, lines)
    places = lines.select(*DOC_KEY, "line_no", "line", _place().alias("place"))
    firsts = places.groupBy("line").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    marked = firsts.join(near.withColumn("near", F.lit(True)), "line", "left").where("near or first < last")
    drops = places.join(marked.select("line", "first", "near"), "line").where("near or first < place")
    return drops.groupBy(*DOC_KEY).agg(F.collect_set("line_no").alias("dropped"))


def _without(text: Column, dropped: Column) -> Column:
    """``text`` without the lines of the numbers in ``dropped``; as it is where those are null.

    Whole texts stay out of Python, where a batch of them takes several times its size.
    """

    def kept(x: Column) -> Column:
        numbers = F.array_except(F.sequence(F.lit(0), F.size(x["lines"]) - 1), x["dropped"])
        return F.array_join(F.transform(numbers, lambda k: F.get(x["lines"], k)), "\n")

    # Held in an array of one, the text is split once and not for every line.
    held = F.array(F.struct(F.split(text, "\n").alias("lines"), dropped.alias("dropped")))
    return F.when(dropped.isNull(), text).otherwise(F.get(F.transform(held, kept), F.lit(0)))


def dedup_lines(docs: DataFrame, dropped: str | None = None) -> DataFrame:
    """``docs`` with each line kept where it stands first in the corpus, and dropped elsewhere.

    The first place is that of the least ``doc_id`` (documents without one come last), then the least
    line number. Lines are equal if their words are; words are parted by ASCII white space, and blank lines
    always stay. A line of 5 words or more also goes if it is within one changed, missing or added word of
    another such line that stands earlier, whether or not that one stays. A document that had such lines and loses every word stays with an empty
    or blank text. All columns of ``docs`` are kept; ``dropped`` names one to add, with the numbers of the
    lines taken out.
    """
    keyed = with_doc_key(docs)
    drops = repeated_lines(docs).withColumnsRenamed({c: f"{c}_d" for c in DOC_KEY} | {"dropped": "__dropped"})
    match = F.lit(True)
    for name in DOC_KEY:
        match = match & F.col(name).eqNullSafe(F.col(f"{name}_d"))
    # The lists are small beside the texts, which this join then needn't sort.
    joined = keyed.join(drops.hint("shuffle_hash"), match, "left").withColumn("text", _without(F.col("text"), F.col("__dropped")))
    added = [F.coalesce(F.array_sort("__dropped"), F.array().cast("array<int>")).alias(dropped)] if dropped else []
    return joined.select(*docs.columns, *added)
