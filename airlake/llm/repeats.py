"""Find stretches of a text that repeat with a fixed period, such as looping boilerplate, and collapse them.

Each text is named by its basic factors: every run of 1, 2, 4, 8, ... words gets a number, equal runs the same one,
made from the pair of numbers of its two halves. Where a factor occurs again no farther on than its own length, the
next occurrences form an arithmetic progression whose step is the period of that stretch. A stretch of such places with
one step is a whole repetition: it can't be extended, and the step is its smallest period. Each period belongs to
one factor length, so that no repetition is found twice. Factors that occur once are dropped before the next length,
which leaves little to do on ordinary texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlake.llm.common import one_array
from airlake.llm.words import text_slices

#: The fewest words in a repetition, and the fewest times its period must fit.
LEAST_WORDS = 24
LEAST_TIMES = 3

_RUNS = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")]))


def _numbered(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1].astype(np.int64)


def repetitions(words: np.ndarray, least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> np.ndarray:
    """Rows of ``start, length, period`` for each repetition in an array of word numbers, by start, then period.

    A repetition is a stretch of at least ``least_words`` words and ``least_times`` (3 or more) times its smallest
    period that neither neighbouring word extends. Give words that may be in none a number that occurs once.
    """
    if least_times < 3:
        raise ValueError("a period must fit three times at least")
    # Factors of this length find periods up to it: two occurrences lie within the shortest repetition.
    size = 1
    while size * 4 <= least_words:
        size *= 2
    found = []
    at, names, length = np.arange(len(words)), _numbered(words) if len(words) else words, 1
    while len(at) > 1:
        if length >= size:
            order = np.lexsort((at, names))
            here, then = at[order[:-1]], at[order[1:]]
            step = np.where(names[order[:-1]] == names[order[1:]], then - here, 0)
            fits = (step > (length // 2 if length > size else 0)) & (step <= length)
            begin, period = here[fits], step[fits]
            if len(begin):
                by_place = np.argsort(begin)
                begin, period = begin[by_place], period[by_place]
                new = np.ones(len(begin), bool)
                new[1:] = (np.diff(begin) != 1) | (np.diff(period) != 0)
                first = np.flatnonzero(new)
                last = np.append(first[1:], len(begin)) - 1
                span = begin[last] - begin[first] + length + period[first]
                found.append(np.stack([begin[first], span, period[first]], axis=1))
        # A longer factor occurs twice only if both of its halves do.
        again = np.bincount(names)[names] > 1
        at, names = at[again], names[again]
        second = np.searchsorted(at, at + length)
        second[second == len(at)] = 0
        whole = at[second] == at + length if len(at) else np.zeros(0, bool)
        at, names = at[whole], names[whole] * (names.max(initial=0) + 1) + names[second[whole]]
        names = _numbered(names) if len(names) else names
        length *= 2
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    runs = runs[(runs[:, 1] >= least_words) & (runs[:, 1] >= least_times * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapser(least_words: int, least_times: int, passed: list[str]):
    def collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, raw, at in text_slices(batches):
            texts = [raw[a:b].tobytes().split() for a, b in zip(at[:-1], at[1:])]
            sizes = np.array([len(t) for t in texts])
            # The words of all texts in one row, each text followed by a word of its own so that no repetition spans two.
            known: dict = {}
            row = np.array([known.setdefault(w, len(known)) for k, t in enumerate(texts) for w in (*t, k)], np.int64)
            starts = np.concatenate([[0], np.cumsum(sizes + 1)])
            runs = repetitions(row, least_words, least_times)
            owner = np.searchsorted(starts, runs[:, 0], side="right") - 1
            edge = np.zeros(len(row) + 1, np.int64)
            np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
            np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(edge)[:-1] == 0
            for k in np.unique(owner):
                texts[k] = [w for w, keep in zip(texts[k], kept[starts[k] :]) if keep]
            fields = [pa.array(runs[:, 0] - starts[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
            lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32()),
                pa.StructArray.from_arrays(fields, ["start", "length", "period"]),
            )
            text = pa.array([b" ".join(t).decode("utf-8", "surrogatepass") for t in texts], pa.string())
            yield pa.RecordBatch.from_arrays(
                [*(one_array(rows.column(c)) for c in passed), text, pa.array(sizes, pa.int64()), lists],
                [*passed, "text", "n_words", "runs"],
            )

    return collapse


def collapse_repeats(docs: DataFrame, least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> DataFrame:
    """``docs`` with every periodic stretch of words cut down to its first period.

    ``text`` becomes the kept words, parted by single spaces. Words are parted by ASCII white space. Added are ``n_words``
    of the whole text and ``runs``, an array of ``start, length, period`` in words that lists the repetitions
    by start, then period; columns of these names are replaced. A word goes if any repetition holds it after that
    repetition's first period. Null texts count as empty and give no words and no repetitions; repeated
    rows each give a row. Texts are handled one by one within a task, with no shuffle.
    """
    passed = [f for f in docs.schema.fields if f.name not in ("text", "n_words", "runs")]
    names = [f.name for f in passed]
    schema = T.StructType([*passed, T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("runs", _RUNS)])
    return docs.select(*(F.col(f"`{n}`") for n in names), "text").mapInArrow(_collapser(least_words, least_times, names), schema)


def repeat_report(docs: DataFrame) -> DataFrame:
    """What :func:`collapse_repeats` finds in each document (``doc_id, text``).

    Returns ``doc_id, n_runs``, then ``start, length, period`` and ``exponent_milli`` (a thousand times length by period,
    rounded down) of the repetition that repeats most often (the first of equals; null without one), and
    ``runs_sha256`` and ``collapsed_sha256`` over the list of repetitions and the collapsed text.
    """
    found = collapse_repeats(docs.select("doc_id", "text"))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))

    # length/period is compared as a product, since quotients may round to equal numbers.
    def oftener(best, run):
        more = best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
        return F.when(more, run).otherwise(best)

    top = F.aggregate("runs", F.lit(None).cast(_RUNS.elementType), oftener)
    return found.withColumn("top", top).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
