"""The training-data operators over a folder of tables, each as a function of (session, folder)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from airlake.llm.common import table
from airlake.llm.decontaminate import leak_report
from airlake.llm.language_id import document_evidence, identify, page_evidence, train
from airlake.llm.line_dedup import dedup_lines
from airlake.llm.main_text import extract_text
from airlake.llm.packing import packing_plan
from airlake.llm.resampling import resample
from airlake.llm.simhash import near_duplicates
from airlake.llm.token_files import token_file_digests
from airlake.llm.tokens import default_tokenizer_file
from airlake.llm.warc import archived_pages
from airlake.session import lake_dir


def _new_folder(spark: SparkSession, folder: str, name: str) -> str:
    return lake_dir(spark, folder, name, uuid.uuid4().hex)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write ``documents`` as token files, each ended by id 2, and report what a reader finds in them."""
    target = _new_folder(spark, folder, "token_files")
    return token_file_digests(table(spark, folder, "documents"), target, default_tokenizer_file(), end_id=2)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint ``documents`` over four-word shingles and link those at most 4 bits apart."""
    return near_duplicates(table(spark, folder, "documents"), words=4, max_bits=4)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the passages of ``benchmark`` in ``documents``."""
    return leak_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack ``documents`` into windows of 1024 tokens with related texts side by side."""
    return packing_plan(table(spark, folder, "documents"), default_tokenizer_file(), end_id=0, window=1024)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Take lines out of ``documents`` that stand earlier in the corpus: ``doc_id, text, dropped_lines``."""
    return dedup_lines(table(spark, folder, "documents").select("doc_id", "text"), dropped="dropped_lines")


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive ``pages``, with repeated payloads as revisits, and report what a reader finds."""
    return archived_pages(table(spark, folder, "pages"), _new_folder(spark, folder, "archive"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of ``documents``: ``doc_id, language, confidence, accepted``."""
    docs = table(spark, folder, "documents")
    return identify(document_evidence(docs, "doc_id"), train(docs))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of ``pages`` by text, markup and address, with a model fitted on ``documents``."""
    model = train(table(spark, folder, "documents"))
    return identify(page_evidence(table(spark, folder, "pages"), "page_id"), model)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the article of each of ``pages``: ``page_id, url, text, n_chars``."""
    return extract_text(table(spark, folder, "pages").select("page_id", "url", "html"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the tenth of ``documents`` whose words are distributed most like those of ``benchmark``."""
    return resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
