"""Text jobs over a folder of Parquet tables; each takes (spark, folder).

Every job reads its whole table and returns its full result.
"""

from __future__ import annotations

import os

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.llm.html_text import extract_pages
from wavelake.llm.language import fit_languages, language
from wavelake.llm.licences import document_licences
from wavelake.llm.neighbours import nearest
from wavelake.llm.packing import pack_documents
from wavelake.llm.repeats import remove_repeats_and_passages
from wavelake.llm.secrets import RULES, find_secrets
from wavelake.llm.simhash import near_duplicates
from wavelake.llm.token_files import file_starts, read_token_files, write_token_files
from wavelake.llm.versions import compare_with_edits
from wavelake.llm.word_pieces import read_word_pieces, token_ids_and_text
from wavelake.plans.workspace import fresh_folder


TEXTS_AT_ONCE = 1_000
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def pass_few_texts(spark: SparkSession) -> None:
    """Has the session pass no more than TEXTS_AT_ONCE rows to Python together
    from now on, as texts and their ids are large."""
    spark.conf.set(BATCH_ROWS, str(min(int(spark.conf.get(BATCH_ROWS)), TEXTS_AT_ONCE)))


def tokenizer(spark: SparkSession, folder: str | None = None) -> Broadcast:
    """The word-end tokenizer of ``folder``, or of the folder in TOKENIZER_DIR."""
    pass_few_texts(spark)
    return read_word_pieces(spark, os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table: doc_id, text and what describes them."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text they decode to."""
    pieces = tokenizer(spark)
    both = documents(spark, folder).select("doc_id", token_ids_and_text("text", pieces).alias("both"))
    return both.select(
        "doc_id",
        F.size("both.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("both.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("both.decoded", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 4096 tokens."""
    return pack_documents(documents(spark, folder), tokenizer(spark)).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents' ids as token files, reads them back, and says where each document lies."""
    files = fresh_folder(spark, "token-files")
    write_token_files(documents(spark, folder), files, tokenizer(spark), end_id=2)
    found = read_token_files(spark, files).select(
        "doc_id", "part", "number", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
    placed = found.join(file_starts(spark, files), ["part", "number"])
    return placed.select("doc_id", (F.col("first") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash over three-word shingles, and its near-duplicate component."""
    pass_few_texts(spark)
    found = near_duplicates(documents(spark, folder), shingle=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def held_out() -> Column:
    """Whether a document is kept from learning: one in three, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from the labels of the documents not held out."""
    pass_few_texts(spark)
    docs = documents(spark, folder)
    model = fit_languages(docs.filter(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language("text", model).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.share").alias("score")
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and its edited version, with their likenesses."""
    return compare_with_edits(documents(spark, folder))


def licence_statements(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents state, with the number of statements."""
    return document_licences(documents(spark, folder))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(rows, queries=F.col("vec_id") % 20 == 0, k=20)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page, laid out in lines."""
    return extract_pages(spark.read.parquet(f"{folder}/pages.parquet"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is covered by repeated strings, and the digest of the rest.

    ``text`` is the document without repeated passages, of which many are
    shorter than those strings; ``kept_text`` is what the digest is of.
    """
    pass_few_texts(spark)
    found = remove_repeats_and_passages(documents(spark, folder).select("doc_id", "text"))
    return found.select(
        "row.doc_id",
        F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.expr("aggregate(removed, 0L, (n, s) -> n + s.stop - s.start)").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "text",
        F.make_valid_utf8(F.col("kept").cast("string")).alias("kept_text"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document: how many each rule finds, and where all of them lie."""
    found = find_secrets(documents(spark, folder))
    by_rule = F.filter("spans", lambda s: s["kind"].isin(RULES))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) AS bigint)").alias(f"n_{kind}") for kind in RULES],
        F.sha2(listed(by_rule), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
