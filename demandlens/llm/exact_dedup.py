"""Exact deduplication of documents with a streaming index of text digests.

A stream reads document files and keeps, for every digest ever seen, the
largest doc_id, the number of rows and the file that holds the text. The state
lives on disk (RocksDB, with its checkpoint in the shared folder) and never
expires, so a later run reads only new files. Rows whose digest occurs more
than once are then compared byte by byte with the row that stays.
"""

from __future__ import annotations

import string
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm.tables import store
from demandlens.session import run_folder

#: The index stays on disk; without preallocated files, many small partitions take little of it.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normal_text(text: Column) -> Column:
    """Lower-case A-Z and nothing else; null becomes the empty text."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.length(text) == F.octet_length(text)
    return (F.when(ascii_only, F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


@contextmanager
def _state_on_disk(spark: SparkSession):
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value) if value else spark.conf.unset(key)


def update_index(spark: SparkSession, documents: str, checkpoint: str) -> DataFrame:
    """Take all new files under ``documents`` into the index at ``checkpoint`` and return it.

    One row per distinct text: text_sha256, keep_id (its largest doc_id),
    group_size and located_in (the file of the row that stays).
    """
    schema = spark.read.parquet(documents).select("doc_id", "text").schema
    # As a glob the path may name one file as well as a folder of files.
    found = f"{documents[:-1]}[{documents[-1]}]"
    # Files count however old they look beside those read before.
    seen = (spark.readStream.schema(schema).option("maxFileAge", "36500d").parquet(found)
            .select(F.sha2(normal_text(F.col("text")), 256).alias("text_sha256"), "doc_id",
                    F.col("_metadata.file_path").alias("file")))
    index = seen.groupBy("text_sha256").agg(
        F.max(F.struct("doc_id", "file")).alias("last"), F.count(F.lit(1)).alias("rows"))
    with _state_on_disk(spark):
        (index.writeStream.format("noop").outputMode("update").trigger(availableNow=True)
         .option("checkpointLocation", checkpoint).start().awaitTermination())
        state = spark.read.format("statestore").load(checkpoint)
        # The state source names what it keeps by the aggregate functions.
        return store(state.select(
            "key.text_sha256", F.col("value.max.doc_id").alias("keep_id"),
            F.col("value.count").alias("group_size"),
            F.col("value.max.file").alias("located_in")), "exact-index")


def mark_copies(docs: DataFrame, index: DataFrame) -> DataFrame:
    """Say for every document which row of its group of equal texts stays.

    ``docs`` has doc_id and text, ``index`` comes from ``update_index`` over the
    same rows; other columns are ignored. Returns doc_id, keep_id, group_size,
    kept and text_sha256 for every row. The largest doc_id of a group stays; a
    null or empty text is a text like any other; rows that repeat the kept
    doc_id stay with it. A text that the index lacks stays. Should a text have the digest of another without being
    equal to it, it stays too, under its own id.
    """
    text = normal_text(F.col("text"))
    known = index.select("text_sha256", "keep_id", "group_size")
    rows = (docs.select("doc_id", text.alias("text"))
            .withColumn("text_sha256", F.sha2("text", 256))
            .join(known, "text_sha256", "left")
            .withColumns({"keep_id": F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")),
                          "group_size": F.coalesce("group_size", F.lit(1))})
            .withColumn("text", F.when(F.col("group_size") > 1, F.col("text"))))
    rows = store(rows, "exact-hits")
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    single = rows.where(stays).withColumn("kept", F.lit(True)).select(columns)
    kept_text = (rows.where(stays & (F.col("group_size") > 1))
                 .groupBy("text_sha256").agg(F.first("text").alias("kept_text")))
    equal = F.col("text") == F.col("kept_text")
    hits = (rows.where(~stays).join(kept_text, "text_sha256")
            .withColumn("keep_id", F.when(equal, F.col("keep_id")).otherwise(F.col("doc_id")))
            .withColumn("kept", ~equal).select(columns))
    return single.unionByName(hits)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the row that stays of all rows with the same text."""
    path = f"{folder}/documents.parquet"
    index = update_index(spark, path, run_folder(spark, "exact-checkpoint"))
    return mark_copies(spark.read.parquet(path), index)
