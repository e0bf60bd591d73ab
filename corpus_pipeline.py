"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before kept. Run it with::

    import corpus_pipeline
    sequences = corpus_pipeline.run(spark, folder)
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.llm.common import table
from airlake.llm.decontaminate import drop_leaks
from airlake.llm.language_id import keep_identified, train
from airlake.llm.line_dedup import dedup_lines
from airlake.llm.packing import pack
from airlake.llm.simhash import drop_near_duplicates
from airlake.llm.tokens import default_tokenizer_file
from airlake.session import lake_dir


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set ``lang`` to the identified language and drop documents without one."""
    return keep_identified(docs, train(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep each line where it stands first; ``n_chars`` follows the text."""
    return dedup_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs, words=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the ``benchmark`` table."""
    return drop_leaks(docs, table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the token ids of all documents into windows of 1024."""
    return pack(docs, default_tokenizer_file(), end_id=0, window=1024)


STAGES = [
    ("language ID", identify_languages),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs = table(spark, folder, "documents")
    target = lake_dir(spark, folder, "pipeline", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
