import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from airlake.llm.resampling import ngram_crcs, resample
from tests.llm.rows import ODD_TEXTS, documents, prose

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def _features(text, longest):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return words, [" ".join(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]


def _expected(docs, target, longest=1, percent=10, buckets=10_000):
    """``doc_id: (n_features, weight, score, rank)``, worked out one document at a time."""

    def counts(texts):
        return Counter(crc32(f.encode()) % buckets for t in texts for f in _features(t, longest)[1])

    corpus, wanted = counts(t for _, t in docs), counts(target)
    s, t = sum(corpus.values()) + buckets, sum(wanted.values()) + buckets
    out, eligible = {}, []
    for doc_id, text in docs:
        words, features = _features(text, longest)
        weight = 0
        for b in (crc32(f.encode()) % buckets for f in features):
            weight += math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t)))
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc_id] = [len(features), weight, score, None]
        if len(words) >= 20:
            eligible.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(eligible)[: len(eligible) * percent // 100], 1):
        out[doc_id][3] = rank
    return out


def test_crcs_of_word_runs_equal_direct_ones():
    pick = random.Random(1)
    texts = [[bytes(pick.choices(range(97, 123), k=pick.choice([1, 5, 300, 70_000 if n == 3 else 2]))) for _ in range(n)] for n in range(12)]
    crcs, owners = ngram_crcs(texts, 4)
    found = Counter(zip(owners.tolist(), crcs.tolist()))
    assert found == Counter((k, crc32(b" ".join(t[i : i + n]))) for k, t in enumerate(texts) for n in range(1, 5) for i in range(len(t) - n + 1))
    assert len(ngram_crcs([[], []])[0]) == 0


@pytest.mark.parametrize("longest, percent", [(1, 10), (3, 45)])
def test_draw_equals_brute_force(spark, longest, percent):
    texts = [*ODD_TEXTS, *(prose(n, 10 + n).upper() for n in range(120)), prose(3, 19), prose(3, 20)]
    target = [prose(n, 50) for n in range(60, 70)] + [None, ""]
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    rows = resample(documents(spark, texts), wanted, longest=longest, percent=percent).collect()
    assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in rows} == _expected(list(enumerate(texts)), target, longest, percent)


def test_draw_favours_texts_like_the_target(spark):
    kinds = [" ".join(f"{'wanted' if n % 10 == 0 else 'other'}{(n * 7 + k) % 40}" for k in range(60)) for n in range(400)]
    target = spark.createDataFrame([(kinds[0],), (kinds[10],)], "text string")
    drawn = [r["doc_id"] for r in resample(documents(spark, kinds), target).collect() if r["rank"]]
    assert len(drawn) == 40 and np.mean([n % 10 == 0 for n in drawn]) > 0.95


def test_repeated_rows_and_empty_tables(spark):
    texts = [prose(1, 30)] * 50
    docs = documents(spark, texts, ids=[7] * 40 + [None] * 10)
    target = spark.createDataFrame([(prose(2, 30),)], "text string")
    assert sorted(r["rank"] for r in resample(docs, target, percent=50).collect() if r["rank"]) == [*range(1, 26)]
    assert resample(docs.limit(0), target).collect() == []
    assert {r["weight"] for r in resample(docs, target.limit(0)).collect()} != {0}
