"""Prepare a document table for language-model training, stage by stage.

Documents without a recognisable language go, then repeated chunks of lines,
near copies and documents that hold benchmark items; the rest is packed into
training sequences. Each stage is written as Parquet before the next reads it.

An empty table passes through all stages. Null and empty texts have no language
and go in the first one; rows without doc_id are documents like any other until
a stage says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm.decontamination import LEAST_WORDS, find_leaks
from demandlens.llm.language import UNDETERMINED, is_held_out, learn_languages, predict_languages
from demandlens.llm.line_dedup import remove_repeated_lines
from demandlens.llm.ngram_join import similar_documents
from demandlens.llm.packing import pack_documents
from demandlens.llm.tables import store

#: A text of which a language knows less of the letter n-grams is in none of the languages.
LEAST_KNOWN = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the labelled languages, with the language found as lang."""
    found = predict_languages(docs, learn_languages(docs.where(~is_held_out())))
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_KNOWN)
    return found.where(known).withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated chunks; one that consists of repeats alone goes."""
    rows = remove_repeated_lines(docs).where((F.col("removed_lines") == 0) | (F.trim("text") != ""))
    return rows.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of similar ones, the one with the smallest doc_id.

    Texts that share a doc_id are judged each on its own; of rows equal in
    doc_id and text one stays. Texts without words are similar to none.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text"))
    found = store(similar_documents(docs.select(key.alias("doc_id"), "text")), "corpus-copies")
    copies = found.where("doc_id != component_id").select(F.col("doc_id").alias("key")).distinct()
    again = (found.where("doc_id = component_id").groupBy(F.col("doc_id").alias("key")).count()
             .where("count > 1").select("key"))
    rest = docs.select(key.alias("key"), F.struct("*").alias("doc")).join(copies, "key", "left_anti")
    return (rest.join(again, "key", "left_anti")
            .unionByName(rest.join(again, "key", "left_semi").dropDuplicates(["key"])).select("doc.*"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark; an item of a few words is a phrase that any text may hold."""
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), LEAST_WORDS)
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in their training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents under ``sf_dir`` through all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
