"""Language identification from several kinds of evidence, joined by Bayes' rule.

The text's likelihood under each language comes from letter trigrams. It is combined with how often texts
of each language carry the declared language, and with a prior for the host. That prior is smoothed towards
the one of the address suffix (such as ``fr``), and that towards the whole corpus, so hosts with few
documents lean on their surroundings. All counts are grouped over the whole corpus.

That only shares a text out among the known languages. Texts in other languages and gibberish are told by their
likelihood for each letter, which must be nearer to that of held-out texts of the language than theirs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlake.llm.common import DOC_KEY, same_key, small_batches, stored, with_doc_key

_BITS = 16
_CHUNK = 1 << 20
# Documents' worth of the wider prior that a host's or suffix's own counts are weighed against.
_PRIOR_WEIGHT = 10.0
# Where the least likelihood lies between the language's own held-out texts (0) and the nearest others (1). Texts of
# another kind than the labelled ones score lower than those, hence not halfway.
_FLOOR_AT = 0.75
# Letters as likely as the language's own that every text is granted, so that a few rare words don't decide.
_GRANTED = 10
# Held-out letters of each language from which its least likelihood is set.
_LEAST_HELD_OUT = 10_000
# Steps in which the share of a language's documents to fit on is chosen: fine enough for any number of them.
_SHARES = 10**15
_RESULTS = ("language", "confidence", "accepted")


@dataclass
class TextModel:
    """Log-probabilities of hashed trigrams, a column for each language.

    A text may be in a language if its log-likelihood is at least ``floors`` for each letter, less ``slack`` in all.
    """

    languages: list[str]
    weights: np.ndarray
    floors: np.ndarray
    slack: np.ndarray


@cache
def _letters() -> np.ndarray:
    """Each character of the basic plane as its lower-case letter, and all else as a space."""
    characters = [chr(c) for c in range(1 << 16)]
    return np.array([ord(c.lower()[0]) if c.isalpha() else 32 for c in characters], np.uint32)


def _trigrams(text: str) -> Iterator[np.ndarray]:
    """Hashes of all trigrams with a letter in the middle, in chunks."""
    for at in range(0, len(text), _CHUNK):
        codes = np.frombuffer(text[max(0, at - 2) : at + _CHUNK].encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.where(codes < 1 << 16, _letters()[codes & 0xFFFF], codes)
        if not at:
            codes = np.concatenate([[32], codes])
        if at + _CHUNK >= len(text):
            codes = np.append(codes, 32)
        codes = codes.astype(np.uint32)
        middle = codes[1:-1] != 32
        mixed = (codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77)) * np.uint32(0xC2B2AE3D) + codes[2:] * np.uint32(0x27D4EB2F)
        yield ((mixed * np.uint32(0x165667B1)) >> np.uint32(32 - _BITS))[middle]


def _weights(totals: np.ndarray) -> np.ndarray:
    return np.log((totals + 0.5) / (totals + 0.5).sum(axis=0))


def _floors(fitted: np.ndarray, held_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least likelihoods, from trigram counts of the texts to fit on and of others.

    Languages with too few held-out letters have none, nor do they set those of others.
    """
    letters = held_out.sum(axis=0)
    enough = letters >= _LEAST_HELD_OUT
    weights = _weights(fitted)
    means = (held_out / np.maximum(letters, 1)).T @ weights
    own = means.diagonal().copy()
    np.fill_diagonal(means, -np.inf)
    means[~enough] = -np.inf
    # Trigrams at random are one more kind of other text.
    others = np.maximum(means.max(axis=0), weights.mean(axis=0))
    floors = own + _FLOOR_AT * np.minimum(others - own, 0)
    return np.where(enough, floors, -np.inf), np.where(enough, _GRANTED * (own - floors), 0.0)


def train(labelled: DataFrame, languages: list[str] | None = None, per_language: int = 2000) -> TextModel:
    """Fit the text model on about ``per_language`` documents (``text, lang``) of each language, chosen by hash.

    ``languages`` are all labels that occur if not given. Rows without text or label don't count.
    """
    rows = labelled.where("text is not null and lang is not null")
    counts = {r[0]: r[1] for r in rows.groupBy("lang").count().collect() if languages is None or r[0] in languages}
    names = sorted(counts)
    if not names:
        return TextModel([], np.zeros((1 << _BITS, 0), np.float32), np.zeros(0), np.zeros(0))
    share = F.create_map(*(F.lit(x) for name in names for x in (name, int(_SHARES * min(1.0, per_language / counts[name])))))
    chosen = rows.where(F.col("lang").isin(names) & (F.pmod(F.xxhash64("text"), F.lit(_SHARES)) < share[F.col("lang")]))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, len(names), 1 << _BITS), np.int64)
        for batch in batches:
            for text, name, part in zip(*(batch.column(c).to_pylist() for c in ("text", "lang", "part"))):
                for grams in _trigrams(text):
                    totals[part, names.index(name)] += np.bincount(grams, minlength=1 << _BITS)
        part, language, gram = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([*map(pa.array, (part, language, gram, totals[part, language, gram]))], ["part", "language", "gram", "n"])

    # One text in five is held out to set the least likelihoods; the final weights are fitted on all.
    parted = chosen.select("text", "lang", (F.pmod(F.xxhash64("text", F.lit(1)), F.lit(5)) == 0).cast("int").alias("part"))
    counted = parted.mapInArrow(count, "part long, language long, gram long, n long").groupBy("part", "language", "gram").agg(F.sum("n").alias("n"))
    with small_batches(labelled.sparkSession):
        found = counted.toPandas()
    totals = np.zeros((2, 1 << _BITS, len(names)))
    totals[found["part"], found["gram"], found["language"]] = found["n"]
    return TextModel(names, _weights(totals.sum(axis=0)).astype(np.float32), *_floors(*totals))


def _scored(evidence: DataFrame, model: TextModel) -> DataFrame:
    """``evidence`` with the text replaced by its log-likelihoods and its number of letters."""
    weights = model.weights

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums, letters = np.zeros((batch.num_rows, weights.shape[1])), np.zeros(batch.num_rows, np.int64)
            for k, text in enumerate(batch.column("text")):
                for grams in _trigrams(text.as_py() or ""):
                    sums[k] += weights[grams].sum(axis=0, dtype=np.float64)
                    letters[k] += len(grams)
            rest = [n for n in batch.schema.names if n != "text"]
            columns = [pa.array(sums[:, k]) for k in range(sums.shape[1])]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in rest), pa.array(letters), *columns], [*rest, "letters", *(f"t{k}" for k in range(len(columns)))])

    fields = [f for f in evidence.schema.fields if f.name != "text"]
    added = [T.StructField("letters", T.LongType()), *(T.StructField(f"t{k}", T.DoubleType()) for k in range(len(model.languages)))]
    return evidence.mapInArrow(score, T.StructType([*fields, *added]))


def _smoothed(prefix: str, total: str, wider: list[Column]) -> list[Column]:
    return [(F.col(f"{prefix}{k}") + _PRIOR_WEIGHT * w) / (F.col(total) + _PRIOR_WEIGHT) for k, w in enumerate(wider)]


def identify(evidence: DataFrame, model: TextModel, least_confidence: float = 0.5) -> DataFrame:
    """Identify the language of every row from ``text, declared, suffix, host``; all but the text may be null.

    Returns the other columns and ``language, confidence, accepted``, which replace columns of those names. ``confidence`` is the language's posterior probability.
    Texts without letters have no language and aren't accepted, nor are those below ``least_confidence`` or too
    unlike the language's labelled texts, such as texts in a language that the model doesn't know. Only the
    first part of a declared tag counts (``en`` in ``en-GB``); rows without a host or suffix share one prior.
    """
    kept = [c for c in evidence.columns if c not in ("text", "declared", "suffix", "host", *_RESULTS)]
    size = len(model.languages)
    named = evidence.select(
        *(F.col(c).alias(f"__{k}") for k, c in enumerate(kept)),
        "text",
        F.coalesce(F.regexp_extract(F.lower("declared"), r"^\s*([a-z]{2,3})\b", 1), F.lit("")).alias("declared"),
        F.coalesce(F.lower("suffix"), F.lit("")).alias("suffix"),
        F.coalesce(F.lower("host"), F.lit("")).alias("host"),
    )
    original = [F.col(f"__{k}").alias(c) for k, c in enumerate(kept)]
    if not size:
        return named.select(*original, F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"), F.lit(False).alias("accepted"))
    scored = _scored(named, model)
    texts = [F.col(f"t{k}") for k in range(size)]
    # Overlapping trigrams tell each letter three times.
    scored = stored(scored.withColumn("vote", F.when(F.col("letters") > 0, F.array_position(F.array(*texts), F.greatest(*texts)) - 1 if size > 1 else F.lit(0))))
    votes = [F.count(F.when(F.col("vote") == k, 1)) for k in range(size)]

    by_host = scored.groupBy("suffix", "host").agg(*(v.alias(f"h{k}") for k, v in enumerate(votes)), F.count("vote").alias("hosted"))
    by_suffix = by_host.groupBy("suffix").agg(*(F.sum(f"h{k}").alias(f"s{k}") for k in range(size)), F.sum("hosted").alias("under"))
    by_tag = scored.groupBy("declared").agg(*(v.alias(f"d{k}") for k, v in enumerate(votes)))
    overall = scored.agg(*votes, F.count_distinct("declared")).first()
    total = sum(overall[:size])
    base = [F.lit((overall[k] + 1) / (total + size)) for k in range(size)]
    suffixes = by_suffix.select("suffix", *(p.alias(f"s{k}") for k, p in enumerate(_smoothed("s", "under", base))))
    hosts = by_host.join(suffixes, "suffix")
    hosts = hosts.select("suffix", "host", *(F.log(p).alias(f"p{k}") for k, p in enumerate(_smoothed("h", "hosted", [F.col(f"s{k}") for k in range(size)]))))
    tags = by_tag.select("declared", *(F.log((F.col(f"d{k}") + 1) / (overall[k] + overall[size])).alias(f"q{k}") for k in range(size)))

    joined = scored.join(hosts, ["suffix", "host"]).join(tags, "declared")
    sums = [F.col(f"t{k}") / 3 + F.col(f"p{k}") + F.col(f"q{k}") for k in range(size)]
    likely = [F.col(f"t{k}") >= F.lit(float(model.floors[k])) * F.col("letters") - float(model.slack[k]) for k in range(size)]
    summed = joined.select(*(f"__{k}" for k in range(len(kept))), "letters", F.array(*sums).alias("sums"), F.array(*likely).alias("likely")).withColumn("best", F.array_max("sums"))
    confidence = 1 / F.aggregate("sums", F.lit(0.0), lambda a, s: a + F.exp(s - F.col("best")))
    names = F.array(*map(F.lit, model.languages))
    spoken = F.col("letters") > 0
    out = summed.withColumns({"language": F.when(spoken, F.get(names, (F.array_position("sums", F.col("best")) - 1).cast("int"))), "confidence": F.when(spoken, confidence).otherwise(0.0)})
    known = F.get("likely", (F.array_position("sums", F.col("best")) - 1).cast("int"))
    return out.select(*original, "language", "confidence", (spoken & known & (F.col("confidence") >= least_confidence)).alias("accepted"))


def document_evidence(docs: DataFrame, *keys: str) -> DataFrame:
    """Evidence from ``documents``: the stated language, and the source as the host."""
    return docs.select(*keys, "text", F.col("lang").alias("declared"), F.lit(None).cast("string").alias("suffix"), F.col("source").alias("host"))


def page_evidence(pages: DataFrame, *keys: str) -> DataFrame:
    """Evidence from web pages (``url, html``): visible text, the markup's language, and host and suffix of the address."""
    host = F.regexp_extract("url", r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    bare = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&[#\w]+;", " ")
    return pages.select(
        *keys,
        bare.alias("text"),
        F.regexp_extract("html", r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([\w-]+)", 1).alias("declared"),
        F.regexp_extract(host, r"\.([^.]+)\.?$", 1).alias("suffix"),
        host.alias("host"),
    )


def keep_identified(docs: DataFrame, model: TextModel) -> DataFrame:
    """``docs`` whose language is identified, with ``lang`` set to it; all columns are kept.

    Of rows that repeat ``doc_id`` and text but state different languages or sources, the surest decides.
    """
    keyed = with_doc_key(docs)
    found = identify(document_evidence(keyed, *DOC_KEY), model).where("accepted").groupBy(*DOC_KEY).agg(F.max(F.struct("confidence", "language")).alias("__found"))
    joined = keyed.join(found, same_key(keyed, found, DOC_KEY))
    return joined.select(*(F.col("__found.language").alias("lang") if c == "lang" else docs[c] for c in docs.columns))
