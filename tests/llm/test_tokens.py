import random
import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airlake.llm.packing import pack, packing_plan
from airlake.llm.token_files import BLOCK, pack_blocks, read_token_files, token_file_digests, unpack_blocks, write_token_files
from airlake.llm.tokens import Encoder, default_tokenizer_file
from tests.llm.rows import ODD_TEXTS, documents, prose, swapped_pair

TEXTS = [*ODD_TEXTS, *(prose(n, 40 * n) for n in range(40)), prose(1, 30_000)]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_file())


def _ids(tokenizer, text, end):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def test_encoder_equals_tokenizer(tokenizer):
    space = ["a  b", "a   b", " a", "a ", "\n a\n \n b", "a\t b", "a \tb", "it's 1 2  's", "x<|endoftext|> y <|endoftext|>"]  # the last holds the tokenizer's own mark
    texts = [*(t or "" for t in TEXTS), *space, *swapped_pair(1024), *swapped_pair(4096)]
    encoder = Encoder(default_tokenizer_file())
    for some in (texts, texts[:-1], texts[:-1]):
        raw = [t.encode() for t in some]
        at = np.cumsum([0, *map(len, raw)])
        ids, cuts = encoder.encode(np.frombuffer(b"".join(raw), np.uint8), at)
        got = [ids[a:b].tolist() for a, b in zip(cuts, cuts[1:])]
        assert got == [tokenizer.encode(t, add_special_tokens=False).ids for t in some]


def test_encoder_on_random_mixtures(tokenizer):
    pick = random.Random(9)
    signs = ["a", "The", "'s", "'", "''", " ", "  ", "\n", "\t", "\r\n", "1", "23", ".", "--", "é", "ß", "\u00a0", "\u0085", "\u2003", "\u3000", "你", "🙂", "\x1c", "\x7f", "_", "<|"]
    texts = ["".join(pick.choices(signs, k=pick.randint(1, 12))) for _ in range(20_000)]
    raw = [t.encode() for t in texts]
    ids, cuts = Encoder(default_tokenizer_file()).encode(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
    for text, a, b in zip(texts, cuts, cuts[1:]):
        assert ids[a:b].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("count", [1, BLOCK - 1, BLOCK, 5 * BLOCK + 3])
def test_blocks_round_trip(count):
    pick = np.random.default_rng(count)
    for ids in (np.full(count, 7), pick.integers(0, 50_000, count), np.where(pick.random(count) < 0.03, 2**32 - 1, pick.integers(5, 90, count))):
        ids = ids.astype(np.uint32)
        starts, data = pack_blocks(ids)
        assert np.array_equal(unpack_blocks(starts, data, count), ids)
        last = len(starts) - 2
        assert np.array_equal(unpack_blocks(starts, data, count, last), ids[last * BLOCK :])


def test_token_files_round_trip(spark, tokenizer):
    ids = [None, *range(len(TEXTS) - 1, 0, -1)]
    docs = documents(spark, TEXTS, ids)
    folder = tempfile.mkdtemp() + "/tokens"
    write_token_files(docs, folder, default_tokenizer_file(), 2, shard_bytes=20_000)
    start = 0
    rows = sorted(read_token_files(spark, folder).collect(), key=lambda r: r["start"])
    order = sorted(zip(ids, TEXTS), key=lambda x: -1 if x[0] is None else x[0])
    assert [r["doc_id"] for r in rows] == [i for i, _ in order]
    for row, (_, text) in zip(rows, order):
        assert (row["start"], row["ids"]) == (start, _ids(tokenizer, text, 2))
        start += row["n_tokens"]


def test_token_file_digests(spark, tokenizer):
    docs = documents(spark, ["b c", "b c", None], [5, 5, 9])
    rows = token_file_digests(docs, tempfile.mkdtemp() + "/tokens", default_tokenizer_file(), 2).orderBy("start").collect()
    crc = [zlib.crc32(np.array(_ids(tokenizer, t, 2), "<u4").tobytes()) for t in ("b c", "b c", None)]
    assert [tuple(r) for r in rows] == [(5, 0, 3, crc[0]), (5, 3, 3, crc[1]), (9, 6, 1, crc[2])]
    assert token_file_digests(docs.limit(0), tempfile.mkdtemp() + "/tokens", default_tokenizer_file(), 2).collect() == []


@pytest.mark.parametrize("shard", [2_000, 1_000_000])
def test_packing_uses_every_id_once(spark, tokenizer, shard):
    docs = documents(spark, TEXTS)
    rows = pack(docs, default_tokenizer_file(), 0, window=256, shard_tokens=shard).collect()
    pieces, sequences = {}, {}
    for r in rows:
        assert r["length"] == len(r["ids"]) > 0
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        pieces.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for number, text in enumerate(TEXTS):
        own, ids = sorted(pieces[number], key=lambda r: r["start"]), _ids(tokenizer, text, 0)
        assert [i for r in own for i in r["ids"]] == ids
        assert [r["start"] for r in own] == [sum(x["length"] for x in own[:k]) for k in range(len(own))]
        assert {r["doc_tokens"] for r in own} == {len(ids)}
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 256 and end.bit_count() == 1


def test_packing_puts_related_texts_together(spark):
    topics = [prose(t, 30).split() for t in range(8)]
    texts = [" ".join(topics[n % 8][k] for k in np.random.default_rng(n).integers(0, 30, 12)) for n in range(160)]
    rows = pack(documents(spark, texts), default_tokenizer_file(), 0, window=256).select("sequence_id", (F.col("doc_id") % 8).alias("topic")).collect()
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r[0], []).append(r[1])
    same = sum(max(map(x.count, set(x))) for x in by_sequence.values())
    assert same / len(rows) > 0.6


def test_packing_finds_related_texts_among_many_shards(spark):
    topics = [prose(t, 30).split() for t in range(40)]
    texts = [" ".join(topics[n % 40][k] for k in np.random.default_rng(n).integers(0, 30, 12)) for n in range(1600)]
    rows = pack(documents(spark, texts), default_tokenizer_file(), 0, window=256, shard_tokens=3_000).select("sequence_id", (F.col("doc_id") % 40).alias("topic")).collect()
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r[0], []).append(r[1])
    same = sum(max(map(x.count, set(x))) for x in by_sequence.values())
    assert same / len(rows) > 0.6


def test_packing_matches_long_texts_by_all_their_terms(spark, tokenizer):
    # All texts have as many tokens and end alike; only the windows cut off first tell the matters apart.
    matters = [prose(t, 60) for t in range(8)]
    texts = [m + " end" * (560 - len(tokenizer.encode(m).ids)) for m in matters * 8]
    rows = pack(documents(spark, texts), default_tokenizer_file(), 0, window=256).where("sequence_id % 2 = 1").select("sequence_id", (F.col("doc_id") % 8).alias("matter")).collect()
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r[0], []).append(r[1])
    same = sum(max(map(x.count, set(x))) for x in by_sequence.values())
    # Groups of eight don't end where windows do, so some windows hold two matters.
    assert same / len(rows) > 0.6


def test_packing_takes_one_python_process_a_task(spark):
    docs = documents(spark, [prose(n, 200) for n in range(4)])
    plan = pack(docs, default_tokenizer_file(), 0, window=256)._jdf.queryExecution().executedPlan().toString()
    above = plan[: plan.index("FlatMapGroupsInArrow")]
    assert "ArrowEvalPython" not in above


def test_packing_repeated_rows_and_empty_table(spark):
    docs = documents(spark, ["b c", "b c", None], [5, 5, None])
    assert sum(r["length"] for r in packing_plan(docs, default_tokenizer_file()).collect()) == 7
    assert packing_plan(docs.limit(0), default_tokenizer_file()).collect() == []
