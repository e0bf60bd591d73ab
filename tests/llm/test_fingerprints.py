import random
from collections import Counter

from pyspark.sql import functions as F

from airlake.llm.weighted_sampling import fingerprint_text, fingerprints, likeness
from tests.llm.rows import ODD_TEXTS, documents, prose


def _jaccard(a, b):
    a, b = Counter(a.lower().split()), Counter(b.lower().split())
    return sum((a & b).values()) / sum((a | b).values())


def test_share_of_equal_samples_estimates_weighted_jaccard(spark):
    pick = random.Random(6)
    words = [w for w in prose(1, 60).split()]
    texts = [" ".join(pick.choices(words[: pick.randint(5, 60)], k=200)) for _ in range(12)]
    prints = fingerprints(documents(spark, texts), samples=256)
    a, b = prints.select(F.col("doc_id").alias("a"), F.col("signature").alias("x")), prints.select(F.col("doc_id").alias("b"), F.col("signature").alias("y"))
    rows = a.join(b, F.col("a") < F.col("b")).select("a", "b", likeness(F.col("x"), F.col("y"))).collect()
    errors = [near - _jaccard(texts[a], texts[b]) for a, b, near in rows]
    assert len(errors) == 66
    assert max(map(abs, errors)) < 0.13
    assert abs(sum(errors) / len(errors)) < 0.02


def test_equal_texts_odd_texts_and_repeated_rows(spark):
    texts = [*ODD_TEXTS, prose(1, 50), prose(1, 50), "odd  one", "ODD one"]
    rows = fingerprints(documents(spark, texts)).select("doc_id", fingerprint_text(F.col("signature")).alias("f")).collect()
    found = {r["doc_id"]: r["f"] for r in rows}
    assert len(found) == len(texts)
    assert all(len(f) == 8 * 32 for f in found.values())
    assert found[0] == found[1]
    assert found[len(ODD_TEXTS)] == found[len(ODD_TEXTS) + 1]
    assert found[len(ODD_TEXTS) + 2] == found[len(ODD_TEXTS) + 3]

    docs = documents(spark, ["a b a", "a b a", "a b a", "c"], [1, 1, None, None])
    rows = fingerprints(docs).select("doc_id", fingerprint_text(F.col("signature")).alias("f")).collect()
    assert sorted(str(r["doc_id"]) for r in rows) == ["1", "1", "None", "None"]
    assert len({r["f"] for r in rows}) == 2
    assert fingerprints(docs.limit(0)).collect() == []
