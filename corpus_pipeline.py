"""From raw documents to training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns a table that is written as
Parquet and read again as the next stage's ``docs``.  ``folder`` holds the
corpus's other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.mixing import mixed_texts
from linkrank.llm.near_duplicates import near_duplicates
from linkrank.llm.packing import pack_documents
from linkrank.llm.toxicity import fit_toxicity, score_toxicity
from linkrank.sources.tables import read_table
from linkrank.storage import durable, scratch_path

#: Documents with this toxicity or more go.
TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, does not reject.

    Null and empty texts are scored like others; repeated rows share their fate.
    """
    field = fit_toxicity(docs, read_table(spark, folder, "labels"))
    # The other columns travel along with each text, so no row is joined back.
    others = F.struct(*(c for c in docs.columns if c != "text"))
    scored = score_toxicity(docs.select(others.alias("doc_id"), "text"), field, with_text=True)
    return scored.where(F.col("score") < TOXIC).select("doc_id.*", "text").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles.

    The smallest doc_id of a group stays.  Of equal rows one stays; different
    texts under one doc_id are documents of their own.  Rows without an id stay,
    and so do null and empty texts.
    """
    named, unnamed = docs.where("doc_id IS NOT NULL"), docs.where("doc_id IS NULL")
    doc = F.struct(*docs.columns)
    rows = named.select(doc.alias("doc"), F.col("doc_id").cast("bigint").alias("id"), F.xxhash64("text").alias("hash"))
    order = Window.partitionBy("id").orderBy("hash")
    # Further texts of a doc_id, usually none, go by numbers that no document has.
    further = rows.select("id", "hash").distinct().withColumn("nth", F.row_number().over(order)).where("nth > 1")
    own = durable(further.select(F.col("id").alias("of"), F.col("hash").alias("to"), (-F.abs(F.xxhash64("id", "hash") / 2).cast("bigint") - 1).alias("number")))
    keyed = rows.select("doc", F.col("id").alias("key"))
    if not own.isEmpty():
        keyed = rows.join(own, (F.col("id") == F.col("of")) & (F.col("hash") == F.col("to")), "left").select("doc", F.coalesce("number", "id").alias("key"))
    kept = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "doc.text")).where("kept").select(F.col("doc_id").alias("key")).distinct()
    return keyed.join(kept, "key").dropDuplicates(["key"]).select("doc.*").unionAll(unnamed)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources in their target proportions; texts without words are in no mix."""
    return mixed_texts(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of fixed length; a null or empty text gives its end mark."""
    return pack_documents(docs)


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_near_duplicates), ("mixing", mix), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
