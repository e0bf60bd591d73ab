import random

from airlake.llm.line_dedup import dedup_lines
from tests.llm.rows import ODD_TEXTS, documents, prose, swapped_pair


def _near(a, b):
    """Whether one changed, missing or added word turns ``a`` into ``b``."""
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def _expected(texts):
    earlier, short, out = [], [], {}
    for number, text in enumerate(texts):
        kept, dropped = [], []
        for k, line in enumerate((text or "").split("\n")):
            words = line.encode().split()
            if len(words) >= 5:
                if any(_near(words, e) for e in earlier):
                    dropped.append(k)
                else:
                    kept.append(line)
                earlier.append(words)
            elif words and words in short:
                dropped.append(k)
            else:
                kept.append(line)
                short.append(words)
        out[number] = (None if text is None else "\n".join(kept), dropped)
    return out


def _texts():
    pick = random.Random(4)
    lines = [line for n in range(25) for line in prose(n, 200).split("\n")]
    texts = [*ODD_TEXTS]
    for _ in range(60):
        chosen = []
        for line in pick.sample(lines, 6):
            words = line.split(" ")
            for _ in range(pick.choice([0, 0, 1, 1, 2])):
                at = pick.randrange(len(words))
                words[at : at + pick.choice([0, 1])] = pick.choice([[], ["new"], [words[at]]])
                words = words or ["gone"]
            chosen.append(" ".join(words))
        texts.append("\n".join(chosen))
    return texts


def test_equals_comparing_all_lines(spark):
    texts = _texts()
    docs = documents(spark, texts)
    got = dedup_lines(docs, dropped="gone")
    assert got.columns == [*docs.columns, "gone"]
    rows = {r["doc_id"]: (r["text"], r["gone"]) for r in got.collect()}
    expected = _expected(texts)
    assert sum(len(d) for _, d in expected.values()) > 50
    assert rows == expected


def test_short_lines_go_only_where_they_repeat_exactly(spark):
    # Made-up lines; the last text is a paragraph without white space.
    texts = ["All rights reserved.\n\nfirst", "All  rights reserved.\n\nAll rights", "这是一个没有空格的段落。", "这是一个没有空格的段落。\nnew"]
    rows = dedup_lines(documents(spark, texts), dropped="gone").orderBy("doc_id").collect()
    assert [r["gone"] for r in rows] == [[], [0], [], [0]]
    assert [r["text"] for r in rows] == [texts[0], "\nAll rights", texts[2], "new"]


def test_templates_that_differ_in_two_words_stay(spark):
    texts = [f"report {n} of the day was filed by clerk {n % 7} {n} at noon sharp" for n in range(300)]
    assert all(r["gone"] == [] for r in dedup_lines(documents(spark, texts), dropped="gone").collect())


def test_regular_lines_that_share_nothing_stay(spark):
    texts = [*swapped_pair(1024), *swapped_pair(2048, "one", "two", " ")]
    assert all(r["gone"] == [] for r in dedup_lines(documents(spark, texts), dropped="gone").collect())


def test_missing_ids_repeated_rows_and_empty_table(spark):
    line = "one line of more than five words"
    docs = documents(spark, [line, line, line, line + "\nend"], [4, 4, None, 9])
    rows = sorted((str(r["doc_id"]), r["text"]) for r in dedup_lines(docs).collect())
    assert rows == [("4", line), ("4", line), ("9", "end"), ("None", "")]
    assert dedup_lines(docs.limit(0)).collect() == []


def test_lines_are_taken_out_of_texts_within_spark(spark, capsys):
    texts = ["a line\n\n" * 3000, "\na line\nlast\n", None, ""]
    out = dedup_lines(documents(spark, texts))
    assert [r["text"] for r in out.orderBy("doc_id").collect()] == ["a line\n" + "\n" * 3000, "\nlast\n", None, ""]
    out.explain()
    assert "EvalPython" not in capsys.readouterr().out
