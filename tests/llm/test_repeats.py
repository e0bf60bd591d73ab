import hashlib
import random
import re

import numpy as np
import pytest

from airlake.llm.repeats import collapse_repeats, repeat_report, repetitions
from tests.llm.rows import ODD_TEXTS, documents, prose


def _expected(words, least_words=24, least_times=3):
    """Every repetition, by trying each period at each place."""
    n, runs = len(words), []
    for q in range(1, n // least_times + 1):
        i = 0
        while i + q < n:
            if words[i] != words[i + q]:
                i += 1
                continue
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            smaller = any(all(words[x] == words[x + p] for x in range(start, start + length - p)) for p in range(1, q))
            if length >= max(least_words, least_times * q) and not smaller:
                runs.append((start, length, q))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _collapsed(words, runs):
    gone = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


@pytest.mark.parametrize("least", [(24, 3), (12, 3), (3, 3), (7, 3), (30, 4)])
def test_repetitions_equal_brute_force(least):
    pick = random.Random(str(least))
    for _ in range(250):
        words = [pick.randrange(pick.choice([1, 2, 3, 50])) for _ in range(pick.randrange(20))]
        for _ in range(pick.randrange(4)):
            unit = [pick.randrange(pick.choice([2, 3, 50])) for _ in range(pick.randint(1, 20))]
            words += unit * pick.randint(1, 8) + unit[: pick.randrange(len(unit))] + [pick.randrange(3) for _ in range(pick.randrange(4))]
        words = words[:160]
        assert [tuple(r) for r in repetitions(np.array(words, np.int64), *least)] == _expected(words, *least)


def _texts():
    pick = random.Random(5)
    texts = [*ODD_TEXTS, "a b " * 12, "a b " * 11, "x " * 23 + "y", " ".join(["x"] * 24)]
    for n in range(40):
        words = prose(n, 60).split()
        loop = prose(100 + n, pick.randint(1, 12)).split() * pick.randint(2, 9)
        at = pick.randrange(len(words))
        texts.append("\t".join(words[:at] + loop + words[at:]))
    return texts


def test_report_equals_brute_force(spark):
    texts = _texts()
    rows = {r["doc_id"]: r for r in repeat_report(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for number, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        # A text of one repeated word is too long to try all periods: its repetition is plain to see.
        runs = [(0, len(words), 1)] if len(words) == 3000 else _expected(words)
        top = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        row = rows[number]
        assert row["n_runs"] == len(runs)
        assert (row["start"], row["length"], row["period"]) == top
        assert row["exponent_milli"] == (1000 * top[1] // top[2] if runs else None)
        listed = "".join("%d,%d,%d\n" % r for r in runs)
        assert row["runs_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert row["collapsed_sha256"] == hashlib.sha256(_collapsed(words, runs).encode()).hexdigest()


def test_other_columns_stay_and_clashing_ones_are_replaced(spark):
    docs = documents(spark, ["la " * 30 + "end", None])
    out = collapse_repeats(docs)
    assert sorted(out.columns) == sorted([*docs.columns, "runs"])
    rows = {r["doc_id"]: r for r in out.collect()}
    assert (rows[0]["text"], rows[0]["n_words"], rows[0]["source"]) == ("la end", 31, "web")
    assert (rows[1]["text"], rows[1]["n_words"], rows[1]["runs"]) == ("", 0, [])


def test_empty_table_and_repeated_rows(spark):
    docs = documents(spark, ["a " * 24] * 3, ids=[1, 1, None])
    assert collapse_repeats(docs.limit(0)).collect() == []
    assert [r["n_runs"] for r in repeat_report(docs).collect()] == [1, 1, 1]
