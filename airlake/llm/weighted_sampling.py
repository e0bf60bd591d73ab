"""Document fingerprints whose likeness is the weighted overlap of the documents' words.

Consistent weighted sampling draws, for each sample and each word of a document, gamma-distributed numbers
from a hash of the word, and picks the word for which they, together with its count, give the least value.
Two documents pick the same word at the same level with a probability of the sum of lesser counts over the
sum of greater ones: the generalised Jaccard similarity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 32
_MASK = (1 << 31) - 1


def _uniform(bits: Column, shift: int) -> Column:
    """31 of a hash's bits as a number above 0 and up to 1."""
    return (F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit(_MASK)) + 1) / float(1 << 31)


def _log(x: Column) -> Column:
    """The natural logarithm, within 1 % for x between exp(-11) and exp(11).

    It is 32 times that of the 32nd root, which is near 1. Spark's own function takes several times as long,
    and sampling needs three logarithms for every word and sample.
    """
    for _ in range(5):
        x = F.sqrt(x)
    return (1 - 2 / (x + 1)) * 64


def _sample(number: int) -> Column:
    """The value of one sample for a word (``term``, a hash) that occurs exp(``log_count``) times.

    With r and c from Gamma(2, 1), b uniform and t = floor(log count / r + b), the value is
    ln c - r (t - b + 1). It only depends on the word and on t, so documents whose counts lead to the same
    t share it.
    """
    first, second, third = (F.xxhash64("term", F.lit(3 * number + k)) for k in range(3))
    # Never zero, as both products can be 1.
    r = 1e-9 - _log(_uniform(first, 0) * _uniform(first, 32))
    c = 1e-9 - _log(_uniform(second, 0) * _uniform(second, 32))
    b = _uniform(third, 0)
    return _log(c) - r * (F.floor(F.col("log_count") / r + b) - b + 1)


def fingerprints(docs: DataFrame, *keep: str, samples: int = SAMPLES) -> DataFrame:
    """A fingerprint of every row's whole text: ``doc_id``, the columns ``keep`` and ``signature``, an array of ``samples`` numbers.

    Words are parted by white space and count in lower case, each with its number of occurrences. Equal texts
    have equal fingerprints; a null text is an empty one, whose only word is the empty one. Rows that repeat
    stay apart, and rows without ``doc_id`` get fingerprints too. Where ``docs`` is partitioned by ``doc_id``,
    nothing is shuffled; otherwise each document's different words are, as hashes with their counts.
    """
    words = F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+")
    row = ["doc_id", *keep, "__row"]
    rows = docs.select("doc_id", *keep, F.monotonically_increasing_id().alias("__row"), words.alias("__words"))
    terms = rows.select(*row, F.explode("__words").alias("__word")).groupBy(*row, F.xxhash64("__word").alias("term"))
    counted = terms.agg(F.log(F.count(F.lit(1))).alias("log_count"))
    least = counted.groupBy(*row).agg(*(F.min(_sample(k)).alias(f"__s{k}") for k in range(samples)))
    return least.select("doc_id", *keep, F.array(*(f"__s{k}" for k in range(samples))).alias("signature"))


def likeness(left: Column, right: Column) -> Column:
    """The share of equal samples of two signatures: an estimate of the similarity, from 0 to 1."""
    equal = F.filter(F.zip_with(left, right, lambda a, b: a == b), lambda same: same)
    return F.size(equal) / F.size(left)


def fingerprint_text(signature: Column) -> Column:
    """A signature as hexadecimal text, 8 digits a sample."""
    return F.array_join(F.transform(signature, lambda s: F.lower(F.lpad(F.hex(F.xxhash64(s).bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))), "")
