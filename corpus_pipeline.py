"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, documents, folder of tables) and returns what it
keeps. Stages are stored as Parquet in the session's shared folder, so a
later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.llm.jobs import documents, pass_few_texts, tokenizer
from wavelake.llm.language import fit_languages, keep_identified
from wavelake.llm.packing import pack_documents
from wavelake.llm.repeats import remove_repeated_text
from wavelake.llm.simhash import keep_one_of_each
from wavelake.plans.workspace import fresh_folder


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents without letters.

    All others are given one of the labelled languages, even where their
    script is none of theirs. Without any label they are kept as they are.
    """
    pass_few_texts(spark)
    model = fit_languages(docs)
    if not model.value.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return keep_identified(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each near-duplicate group, the one with the smallest id."""
    pass_few_texts(spark)
    return keep_one_of_each(docs, shingle=3, max_bits=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes passages of 50 words or 400 bytes that occur more than once out of the texts."""
    return remove_repeated_text(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token pieces, with their ids and places in sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer(spark), keep_ids=True)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        path = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
