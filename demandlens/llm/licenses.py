"""Licences of documents, found by looking up canonical digests of whole texts.

Case, punctuation, copyright lines and equivalent spellings are evened out; what
remains is digested and joined with the digests of known licence texts. Looked
up are each document as a whole, each paragraph, each line, and each passage of
any number of paragraphs that is a whole licence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm.license_texts import known_texts, whole_texts

#: Spellings that count as the same, as a canonical text has them.
SPELLINGS = {"licence": "license", "licenced": "licensed", "sub license": "sublicense",
             "non commercial": "noncommercial", "copyright owner": "copyright holder"}

#: A line that names who holds the rights; lines of a licence's own text may begin with the same words.
_COPYRIGHT = (r"(?m)^[^\p{L}\n]*(?:(?i:copyright)\s*(?:(?i:\(c\))|©|:|,|(?i:by)\b|[0-9<\[{]"
              r"|(?!(?i:(?:holder|owner|notice|license|licence|law|statement|and|or|in|on|the|to|is|are|disclaimer)s?)\b)\p{Lu})"
              r"|(?i:\(c\))\s*[0-9]|©|(?i:all rights reserved)).*$")


def canonical(text: Column) -> Column:
    """Lower-case words in common spelling, without copyright lines; line ends stay."""
    words = F.lower(F.regexp_replace(text, _COPYRIGHT, ""))
    words = F.regexp_replace(words, r"[^\p{L}\p{N}\n]+", " ")
    for found, common in SPELLINGS.items():
        words = F.regexp_replace(words, rf"\b{found}\b", common)
    return words


def _one_line(words: Column) -> Column:
    return F.trim(F.regexp_replace(words, r"\s+", " "))


def _digest(words: Column) -> Column:
    return F.sha2(_one_line(words), 256)


def _passages(line: Column, wholes: list[str]) -> Column:
    """The whole licences that stand in ``line``, each as often as it does."""
    padded = F.concat(F.lit(" "), line, F.lit(" "))
    places = [F.when(F.contains(padded, F.lit(f" {whole} ")), F.array_repeat(F.lit(whole), (
        (F.length(line) - F.length(F.replace(line, F.lit(whole), F.lit("")))) / len(whole)).cast("int")))
        .otherwise(F.array().cast("array<string>")) for whole in wholes]
    return F.concat(*places)


def _scoped(scope: int, pieces: Column) -> Column:
    return F.transform(pieces, lambda piece: F.struct(F.lit(scope).alias("scope"), piece.alias("words")))


def known_digests(spark: SparkSession) -> DataFrame:
    """(digest, license) of all known licence texts."""
    rows = spark.createDataFrame(known_texts(), "license string, text string")
    return rows.select(_digest(canonical(F.col("text"))).alias("digest"), "license").distinct()


def find_licenses(docs: DataFrame) -> DataFrame:
    """Known licence texts in ``docs`` (doc_id, text).

    Returns doc_id, license, scope (document, paragraph, passage or line: the first
    of these in which it was found) and places, how many such texts the document has. A
    document without a known text has no row, nor have null and empty texts.
    Repeated rows of a document count together; other columns are ignored.
    """
    known = F.broadcast(known_digests(docs.sparkSession))  # a few hundred rows of this library
    rows = docs.sparkSession.createDataFrame(whole_texts(), "license string, text string")
    wholes = [r.words for r in rows.select(_one_line(canonical(F.col("text"))).alias("words")).distinct().collect()]
    words = docs.where("text is not null").select("doc_id", canonical(F.col("text")).alias("words"))
    words = words.withColumn("line", _one_line(F.col("words")))
    pieces = F.concat(_scoped(0, F.array("words")), _scoped(1, F.split("words", r"\n\s*\n")),
                      _scoped(2, _passages(F.col("line"), wholes)), _scoped(3, F.split("words", r"\n")))
    found = (words.select("doc_id", F.explode(pieces).alias("piece"))
             .select("doc_id", "piece.scope", _digest(F.col("piece.words")).alias("digest"))
             .join(known, "digest"))
    by_scope = found.groupBy("doc_id", "license", "scope").agg(F.count("*").alias("places"))
    largest = by_scope.groupBy("doc_id", "license").agg(F.min(F.struct("scope", "places")).alias("found"))
    names = F.array(F.lit("document"), F.lit("paragraph"), F.lit("passage"), F.lit("line"))
    return largest.select("doc_id", "license", names[F.col("found.scope")].alias("scope"), "found.places")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that stand in each document."""
    return find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
