import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from airlake.llm.simhash import block_choices, drop_near_duplicates, link_close, near_duplicates, simhash
from airlake.operators.components import connected_components
from tests.llm.rows import ODD_TEXTS, documents, prose


def _fingerprint(text, size=4):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lower = lower.replace(c, " ")
    words = [w for w in lower.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[k : k + size]) for k in range(max(1, len(words) - size + 1))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def _components(nodes, links):
    label = {n: n for n in nodes}

    def root(n):
        while label[n] != n:
            n = label[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        label[b] = a
    return {n: root(n) for n in nodes}


def _texts():
    pick = random.Random(3)
    texts = [*ODD_TEXTS, *(prose(n, 400) for n in range(30))]
    for n in range(60):
        words = texts[10 + n % 30].split(" ")
        words[pick.randrange(len(words))] = "edited"
        texts.append(" ".join(words))
    return texts + texts[12:16]


def test_fingerprints():
    assert [simhash(t, 4) for t in _texts()] == [_fingerprint(t) for t in _texts()]
    assert simhash(prose(1, 70_000), 4) == _fingerprint(prose(1, 70_000))


def _signed(n):
    return n - (1 << 64) if n >> 63 else n


def test_near_duplicates_equal_all_pairs(spark):
    texts = _texts()
    prints = [_fingerprint(t) for t in texts]
    close = [(a, b) for a, b in combinations(range(len(texts)), 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    component = _components(range(len(texts)), close)
    assert len(close) > 60
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_duplicates(documents(spark, texts)).collect()}
    assert got == {n: (f"{prints[n]:016x}", component[n]) for n in range(len(texts))}
    kept = drop_near_duplicates(documents(spark, texts)).collect()
    assert sorted(r["doc_id"] for r in kept) == sorted(set(component.values()))
    assert {r["n_words"] for r in kept} == {"clash"}


def _balls(pick, count, flips):
    """Fingerprints around few centres, many of them within the bound of each other."""
    out = []
    for _ in range(count):
        value = [0, 0xFFFF0000FFFF0000, 0x123456789ABCDEF0][pick.randrange(3)]
        for _ in range(pick.randrange(flips)):
            value ^= 1 << pick.randrange(64)
        out.append(value)
    return out


@pytest.mark.parametrize("flips", [3, 14, 40])
def test_tree_search_equals_all_pairs(flips):
    pick = random.Random(flips)
    values = np.unique(np.array([*_balls(pick, 700, flips), *(pick.getrandbits(64) for _ in range(300))], np.uint64))
    near = np.bitwise_count(values[:, None] ^ values) <= 4
    expected = _components(range(len(values)), zip(*map(np.ndarray.tolist, np.nonzero(np.triu(near, 1)))))
    got = link_close(values, 4)
    groups = {}
    for n, label in enumerate(got.tolist()):
        groups.setdefault(label, set()).add(expected[n])
    assert all(len(g) == 1 for g in groups.values()) and len(groups) == len(set(expected.values()))


@pytest.mark.parametrize("count", [100, 10**8, 10**11])
def test_linked_pairs_share_a_bucket(count):
    masks = block_choices(count, 4)
    pick = random.Random(1)
    for _ in range(500):
        apart = sum(1 << b for b in pick.sample(range(64), 4))
        assert any(not apart & m for m in masks)


def test_components_of_long_paths_and_stars(spark):
    pick = random.Random(5)
    names = pick.sample(range(-(10**6), 10**6), 400)
    links = [*zip(names[:150], names[1:150]), *((names[200], n) for n in names[201:]), (names[0], names[0])]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = _components([n for n in names if n not in names[150:200]], links)
    assert got == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_missing_ids_repeated_rows_and_empty_table(spark):
    docs = documents(spark, ["a b c d e", "a b c d e", "a b c d e", None, ""], [3, 3, None, None, None])
    rows = [(r["doc_id"], r["component_id"]) for r in near_duplicates(docs).collect()]
    assert sorted(map(str, rows)) == sorted(map(str, [(3, 3), (3, 3), (None, 3), (None, None), (None, None)]))
    assert drop_near_duplicates(docs).where(F.col("doc_id") == 3).count() == 1
    assert drop_near_duplicates(docs).count() == 2
    assert near_duplicates(docs.limit(0)).collect() == []
    assert drop_near_duplicates(docs.limit(0)).collect() == []
