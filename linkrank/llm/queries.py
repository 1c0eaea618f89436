"""Each operator over the whole table it is meant for, as ``f(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import language_model
from linkrank.llm.lexical_search import build_index, search
from linkrank.llm.licenses import scan_licenses
from linkrank.llm.mixing import mix_sources, words_taken
from linkrank.llm.near_duplicates import near_duplicates
from linkrank.llm.near_vectors import near_vectors
from linkrank.llm.packing import pack_documents
from linkrank.llm.planned_packing import pack_by_plan
from linkrank.llm.token_files import read_token_files, write_token_files
from linkrank.llm.top_k import top_k
from linkrank.llm.toxicity import fit_toxicity, score_toxicity
from linkrank.llm.warc import read_archives, write_archives
from linkrank.sources.tables import read_table
from linkrank.storage import scratch_path


def held_out(parts: int) -> Column:
    """Whether a document is kept from training: one of ``parts`` by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 2, F.lit(False))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share four fifths of their four-word shingles, with the group of each."""
    return near_duplicates(read_table(spark, folder, "documents"), width=4, percent=80)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of one label that point almost the same way, with the group of each."""
    return near_vectors(read_table(spark, folder, "embeddings"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches among all embeddings for every twentieth of them."""
    return top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return words_taken(*mix_sources(read_table(spark, folder, "documents")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return pack_documents(read_table(spark, folder, "documents")).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to binary files and report each document as read back."""
    files = write_token_files(read_table(spark, folder, "documents"), scratch_path(spark, "token-files"))
    return read_token_files(files).select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and report each record as read back."""
    archives = write_archives(read_table(spark, folder, "pages"), scratch_path(spark, "archives"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a model of six sevenths of them."""
    docs = read_table(spark, folder, "documents")
    model = language_model.train(docs.where(~held_out(7)), scratch_path(spark, "language-model"))
    scores = language_model.score_texts(docs, model)
    return scores.withColumn("held_out", held_out(7)).withColumn("train_tokens", F.lit(model.n_tokens).cast("bigint"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document: places of the named phrases, and all labels."""
    found = scan_licenses(read_table(spark, folder, "documents"))
    joined = [F.array_join(F.col(x), ",").alias(y) for x, y in (("named_labels", "base_labels"), ("labels", "labels"))]
    return found.select("doc_id", "n_words", F.col("n_named").alias("n_base"), "first_word", "last_word", *joined, "score")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labelled ones."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scores = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out(4))))
    return scores.select("doc_id", held_out(4).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def found_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that answer each benchmark item best."""
    return search(read_table(spark, folder, "benchmark"), build_index(read_table(spark, folder, "documents")))


def planned_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens, packed by plan."""
    return pack_by_plan(read_table(spark, folder, "documents")).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
