"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, as a Parquet folder, and decides over all of
them. All stages but the last return rows of ``documents``; the last returns where each piece of text goes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tablediff.llm.common import documents, shared_folder
from tablediff.llm.language import identified_documents
from tablediff.llm.mixing import mixed_documents
from tablediff.llm.packing import packed_sequences
from tablediff.llm.simhash import first_of_each_group
from tablediff.llm.substrings import cut_documents


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return identified_documents(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return first_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return cut_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packed_sequences(docs)


STAGES = [
    ("language", keep_identified_languages),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each result is kept in the shared folder."""
    docs = documents(spark, sf_dir)
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
