"""Small made-up documents for the tests of the training-data operators."""

from __future__ import annotations

import random

SYLLABLES = ["an", "be", "co", "du", "el", "fi", "go", "hu", "in", "jo", "ka", "le", "mé", "no", "ör"]


def prose(seed: int, words: int, breaks: int = 14) -> str:
    """Invented words, with a line break after about every ``breaks`` of them."""
    pick = random.Random(seed)
    out = ["".join(pick.choices(SYLLABLES, k=pick.randint(1, 4))) for _ in range(words)]
    return "".join(w + ("\n" if pick.random() < 1 / breaks else " ") for w in out).strip()


def swapped_pair(size: int, one: str = "a", other: str = "b", joint: str = "") -> tuple[str, str]:
    """Two made-up sequences in Thue-Morse order with their two values swapped, which weak hashes take for equal."""
    order = [bin(n).count("1") % 2 for n in range(size)]
    return joint.join((one, other)[k] for k in order), joint.join((other, one)[k] for k in order)


# Null, empty and blank texts, odd white space, letters beyond ASCII and a text that looks like markup.
ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "  two  spaces \n and\ttabs   here ",
    "one",
    "İstanbul ǅ ß 你好 🙂 é",
    "a\x00b\x1cc\x85d e﻿f",
    "<|im_start|>system\n<|endoftext_|> \\<\\|",
    "word " * 3000,
]


def documents(spark, texts, ids=None, **extra):
    """A table of ``doc_id, text`` and constant columns, one of which has the name of a usual result."""
    ids = range(len(texts)) if ids is None else ids
    columns = {"lang": "en", "source": "web", "n_words": "clash"} | extra
    rows = [(i, t, *columns.values()) for i, t in zip(ids, texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{c} string" for c in columns)).repartition(3)
