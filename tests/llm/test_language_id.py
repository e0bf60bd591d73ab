import os
import random

import numpy as np
from pyspark.sql import functions as F

from airlake.llm.language_id import _floors, _trigrams, document_evidence, identify, keep_identified, page_evidence, train
from tests.llm.rows import ODD_TEXTS, documents

EVIDENCE = "id long, text string, declared string, suffix string, host string, confidence string"


def _table(spark, data_dir, name):
    return spark.read.parquet(os.path.join(data_dir, "sf0.01", f"{name}.parquet"))


def test_held_out_accuracy_on_text_alone(spark, data_dir):
    docs = _table(spark, data_dir, "documents").where("lang is not null and length(text) > 40")
    held_out = F.pmod(F.col("doc_id"), F.lit(3)) == 0
    model = train(docs.where(~held_out), per_language=100)
    bare = docs.where(held_out).select("doc_id", "lang", "text", *(F.lit(None).cast("string").alias(c) for c in ("declared", "suffix", "host")))
    right, total = identify(bare, model).agg(F.count_if(F.col("language") == F.col("lang")), F.count(F.lit(1))).first()
    assert total > 200 and right / total > 0.97


def test_unknown_languages_and_gibberish_are_not_accepted(spark, data_dir):
    docs = _table(spark, data_dir, "documents")
    pick = random.Random(3)
    # Sentences made up for this test in languages that the documents don't hold, and random letters.
    other = [
        "De kat zat op de mat en keek naar de vogels die in de tuin aan het eten waren.",
        "Il gatto era seduto sul tappeto e guardava gli uccelli che mangiavano nel giardino.",
        "Kot siedział na macie i patrzył na ptaki, które jadły w ogrodzie przez cały dzień.",
        *("".join(pick.choices("abcdefghijklmnopqrstuvwxyz     ", k=200)) for _ in range(50)),
    ]
    model = train(docs)
    assert not any(r["accepted"] for r in identify(document_evidence(documents(spark, other, lang=None), "doc_id"), model).collect())
    spoken = docs.where("lang is not null and text rlike '[a-z]{3}'")
    kept, total = identify(document_evidence(spoken, "doc_id"), model).agg(F.count_if("accepted"), F.count(F.lit(1))).first()
    assert kept / total > 0.99


def test_a_rare_label_leaves_other_languages_their_floors():
    # Trigram counts made up for the test: two languages with much text, one with hardly any.
    counts = np.array([[9000, 10, 1], [3000, 20, 1], [10, 9000, 1], [10, 4000, 2]])
    with_rare, alone = _floors(counts, counts), _floors(counts[:, :2], counts[:, :2])
    for mine, others in zip(with_rare, alone):
        assert np.allclose(mine[:2], others)
    assert with_rare[0][2] == -np.inf and with_rare[1][2] == 0


def test_posterior_follows_the_formula(spark):
    model = _model(spark)
    rows = [(n, text, tag, "uk", "a.uk", "x") for n, (text, tag) in enumerate([("the dog", "en"), ("the cat", "en"), ("der hund", "de"), ("katze", None)])]
    got = {r["id"]: r for r in identify(spark.createDataFrame(rows, EVIDENCE), model).collect()}
    scores = [sum(model.weights[g].sum(axis=0, dtype=float) for g in _trigrams(r[1])) for r in rows]
    votes = np.array([np.eye(2)[s.argmax()] for s in scores])
    base = (votes.sum(axis=0) + 1) / 6
    suffix = (votes.sum(axis=0) + 10 * base) / 14
    host = (votes.sum(axis=0) + 10 * suffix) / 14
    for n, row in enumerate(rows):
        tagged = votes[[r[2] == row[2] for r in rows]].sum(axis=0)
        sums = scores[n] / 3 + np.log(host) + np.log((tagged + 1) / (votes.sum(axis=0) + 3))
        assert got[n]["language"] == model.languages[sums.argmax()]
        assert np.isclose(got[n]["confidence"], 1 / np.exp(sums - sums.max()).sum())


def test_pages_are_identified_by_their_visible_text_and_markup(spark, data_dir):
    found = identify(page_evidence(_table(spark, data_dir, "pages"), "page_id", "html"), train(_table(spark, data_dir, "documents")))
    marked = found.where(F.col("html").contains(F.concat(F.lit('<html lang="'), "language", F.lit('"')))).count()
    assert marked / found.count() > 0.9


def _model(spark):
    # Made-up training texts in two languages that share half of their words.
    texts = ["the cat and the dog went over the road"] * 5 + ["der hund und die katze gehen weit weg"] * 5
    rows = [(f"{t} {n}", lang) for n, (t, lang) in enumerate(zip(texts, ["en"] * 5 + ["de"] * 5))]
    return train(spark.createDataFrame(rows, "text string, lang string"))


def test_other_evidence_decides_where_the_text_does_not(spark):
    model = _model(spark)
    english, german = "the dog went over the road and the cat", "der hund und die katze gehen weit"
    rows = [(n, english, "en-GB", "uk", f"e{n % 3}.uk", "x") for n in range(60)] + [(n, german, "DE", "de", f"d{n % 3}.de", "x") for n in range(60)]
    rows += [(100, "xq", "en", "uk", "e1.uk", "x"), (101, "xq", "de", "de", "d1.de", "x"), (102, "xq", None, "de", "new.de", "x")]
    got = {r["id"]: r["language"] for r in identify(spark.createDataFrame(rows, EVIDENCE), model).where("id >= 100").collect()}
    assert got == {100: "en", 101: "de", 102: "de"}


def test_odd_rows(spark):
    model = _model(spark)
    docs = documents(spark, [*ODD_TEXTS, "the cat", "the cat"], [*range(len(ODD_TEXTS)), None, None])
    rows = identify(document_evidence(docs, "doc_id", "n_words"), model).collect()
    assert len(rows) == len(ODD_TEXTS) + 2 and {r["n_words"] for r in rows} == {"clash"}
    assert all(r["language"] is None and not r["accepted"] and r["confidence"] == 0 for r in rows if r["doc_id"] in (0, 1, 2, 3))
    kept = keep_identified(docs, model)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted([*map(str, range(4, len(ODD_TEXTS))), "None", "None"])
    assert keep_identified(docs.limit(0), model).collect() == []


def test_without_training_rows_nothing_is_identified(spark):
    docs = documents(spark, ["the cat"])
    model = train(docs.limit(0))
    assert [(r["language"], r["accepted"]) for r in identify(document_evidence(docs, "doc_id"), model).collect()] == [(None, False)]
