"""From raw documents to packed training sequences.

Documents pass four stages: those without a recognizable language go, one document stays of
each group of near duplicates, passages that earlier documents hold are cut out, and the rest
is packed into sequences of token ids.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitrep.llm.language import identify_languages, train_language_model
from sitrep.llm.packing import pack_documents
from sitrep.llm.repeated_text import remove_repeated_passages
from sitrep.llm.simhash import simhash_groups
from sitrep.session import cut_lineage, shared_dir


def keep_recognized_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is recognized; texts that are NULL or have no letters go.

    Each row is judged by itself, also if it has no ``doc_id`` or shares it with others. The verdict
    depends on the text, its declared language and its source, so rows are known by these.
    """
    rows = docs.select(F.struct(F.md5("text").alias("text"), "lang", "source").alias("row"), F.struct("*").alias("doc"))
    found = identify_languages(rows, train_language_model(docs), ["row"], F.col("doc.text"), F.col("doc.lang"), F.col("doc.source"))
    gone = cut_lineage(found.filter("NOT accepted").select("row").distinct())
    return rows.join(gone, "row", "left_anti").select("doc.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest ``doc_id``.

    Exactly one row stays, also of repeated rows and of rows that share an id. A row without an id
    stays only if its whole group has none. Texts are known by 64-bit hashes.
    """
    hashed = F.xxhash64("text").alias("hash")
    groups = simhash_groups(docs.select(hashed, "text"), "hash", shingle_words=4, radius=4)
    groups = groups.groupBy(F.col("doc_id").alias("hash")).agg(F.min("component_id").alias("component_id"))
    ids = docs.groupBy(hashed).agg(F.min(F.struct(F.isnull("doc_id").alias("nameless"), "doc_id")).alias("id"))
    first = groups.join(ids, "hash").groupBy("component_id").agg(F.min(F.struct("id", "hash")).alias("first"))
    first = cut_lineage(first.select(F.struct("first.id.doc_id", "first.hash").alias("row")))
    rows = docs.select(F.struct("doc_id", hashed).alias("row"), F.struct("*").alias("doc"))
    # A sorted join leaves equal rows together, so dropping repeats needs no further shuffle.
    return rows.join(first.hint("merge"), "row", "left_semi").dropDuplicates(["row"]).select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of 13 words or more that an earlier document holds.

    Documents that lose nothing keep their text as it was; those that lose every word go. Rows
    without an id lose nothing, and rows that share one lose nothing to each other.
    """
    rest = remove_repeated_passages(docs, respace=False).filter("n_removed = 0 OR n_removed < n_words")
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents in training sequences of up to 4096 tokens; every row is packed, whatever its id."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("recognized languages", keep_recognized_languages),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of all ``documents``; each stage is written to the shared folder and read again."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
