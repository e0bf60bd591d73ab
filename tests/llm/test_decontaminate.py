import hashlib
import random
import re

import pytest

from airlake.llm.decontaminate import drop_leaks, find_leaks, leak_report
from tests.llm.rows import ODD_TEXTS, documents, prose, swapped_pair

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def _words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _expected(texts, items):
    windows = {}
    for item, text in items:
        words = _words(text)
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k : k + 10]), set()).add(item)
    out = {}
    for number, text in enumerate(texts):
        words, hit, found = _words(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if own := windows.get(tuple(words[k : k + size])):
                    hit |= set(range(k, k + size))
                    found |= own
        joined = ",".join(sorted(map(str, found)))
        out[number] = (len(words), len(hit), len(found), hashlib.sha256(joined.encode()).hexdigest(), bool(hit))
    return out


def _case():
    pick = random.Random(2)
    items = [(n, prose(1000 + n, pick.randint(10, 60))) for n in range(40)]
    items += [(40, prose(1000, 60)), (41, "Only four WORDS here"), (42, None), (43, "..."), (44, "one"), (5, "né à-la 9 words or so: it is, yes")]
    texts = [*ODD_TEXTS]
    for n in range(80):
        parts = prose(n, 150).split(" ")
        passage = items[pick.randrange(len(items))][1] or ""
        words = passage.split(" ")
        cut = pick.randrange(len(words))
        parts[pick.randrange(len(parts)) : 0] = words[cut : cut + pick.choice([9, 10, 11, 30])]
        texts.append("; ".join(parts).upper() if n % 7 == 0 else " ".join(parts))
    return texts + [t for _, t in items], items


@pytest.mark.parametrize("block_chars", [32_000_000, 1500])
def test_leaks_equal_brute_force(spark, block_chars):
    texts, items = _case()
    expected = _expected(texts, items)
    table = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc_id"]: r for r in find_leaks(documents(spark, texts), table, block_chars).collect()}
    for number, (n_words, n_hit, n_items, _, _) in expected.items():
        row = found[number]
        assert (row["n_words"], sum(s["length"] for s in row["spans"]), len(row["item_ids"])) == (n_words, n_hit, n_items)
    if block_chars > 10**6:
        assert {r[0]: tuple(r)[1:] for r in leak_report(documents(spark, texts), table).collect()} == expected
        clean = drop_leaks(documents(spark, texts), table)
        assert {r["doc_id"] for r in clean.collect()} == {n for n, e in expected.items() if not e[4]}
        assert clean.columns == documents(spark, texts).columns


def test_every_shared_span_of_ten_words_is_found(spark):
    item = prose(77, 200)
    words = item.split()
    texts = [" ".join(["x", *words[k : k + 10], "y"]) for k in range(191)]
    rows = find_leaks(documents(spark, texts), spark.createDataFrame([("q", item)], "item_id string, text string")).collect()
    assert all([tuple(s) for s in r["spans"]] == [(1, 10)] for r in rows)


def test_long_regular_words_are_told_apart(spark):
    item, text = swapped_pair(1024)
    items = spark.createDataFrame([("q", item)], "item_id string, text string")
    found = {r["doc_id"]: r["contaminated"] for r in leak_report(documents(spark, [text, item]), items).collect()}
    assert found == {0: False, 1: True}


def test_empty_tables(spark):
    docs, items = documents(spark, ["a b", None]), spark.createDataFrame([], "item_id long, text string")
    assert [r["contaminated"] for r in leak_report(docs, items).collect()] == [False, False]
    assert drop_leaks(docs, items).count() == 2
    assert leak_report(docs.limit(0), spark.createDataFrame([(1, "a")], items.schema)).collect() == []
