"""Ranked lexical search by sequential reads of impact-sorted lists (NRA).

A document's score for an item is a sum of impacts, one for each word of the
item that the document holds. Every task indexes its documents in segments: a
list of impacts for each word, highest first. For an item the lists are read
from the top, all down to the same impact. Each document met has a lower bound
(what was read of it) and an upper bound (that, plus the highest impact still
unread in each list where it has not been met). Reading goes on until no
other document can be among the highest, ties included, and until the scores of
those that can are complete. No document is ever looked up by its id.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlens.llm.tables import store
from demandlens.session import run_folder

HIGHEST = 10
#: Text of the items that are searched at once; more items take further blocks.
BLOCK_BYTES = 2 << 20
#: List entries that a task holds at once.
SEGMENT_ENTRIES = 2_000_000

#: A-Z become a-z; ASCII that is neither letter nor digit separates terms.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters, digits and any other characters beyond ASCII."""
    return (text or b"").translate(_TERM_BYTES).split()


@dataclass
class Query:
    """An item as positions in the block's vocabulary, with how often each term occurs."""

    terms: np.ndarray
    repeats: np.ndarray


def _blocks(items: DataFrame) -> Iterator[list]:
    """Items in blocks of bounded text; only one block is held at a time."""
    block, size = [], 0
    for row in items.select("item_id", "text").where("text is not null").toLocalIterator():
        if block and size + len(row.text) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(row)
        size += len(row.text)
    if block:
        yield block


def _count_terms(vocabulary):
    """Per document its number of terms, and those of the vocabulary with their counts."""
    def run(batches):
        number = vocabulary.value.get
        for batch in batches:
            lengths, terms, counts, ends = [], [], [], [0]
            for text in batch.column("text").cast(pa.large_binary()):
                words = terms_of(text.as_py())
                lengths.append(len(words))
                found = Counter(map(number, words))
                found.pop(None, None)
                terms.extend(found)
                counts.extend(found.values())
                ends.append(len(terms))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))],
                names=["doc_id", "n", "terms", "counts"])
    return run


class ImpactLists:
    """The impact-sorted lists of a segment of documents."""

    def __init__(self, doc_ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray):
        order = np.lexsort((-impacts, terms))
        self.doc_ids, self.docs, self.impacts = doc_ids, docs[order], impacts[order]
        self._terms = terms[order]

    def highest(self, query: Query, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best (scores, doc_ids) of ``best`` and this segment, in order."""
        at = np.searchsorted(self._terms, query.terms)
        end = np.searchsorted(self._terms, query.terms, side="right")
        lists = [(self.docs[a:b], self.impacts[a:b] * r)
                 for a, b, r in zip(at, end, query.repeats) if b > a and self.impacts[a] > 0]
        read = np.zeros(len(lists), dtype=np.int64)
        unread = np.array([impacts[0] for _, impacts in lists], dtype=np.int64)
        least = best[0][-1] if len(best[0]) == k else 0
        size = len(self.doc_ids)
        lower = np.zeros(size, dtype=np.int64)
        candidates = None
        # Until `candidates` is set, a document not met yet may still enter.
        while len(lists) and (candidates is None or len(candidates)):
            if candidates is None and unread.sum() < least:
                candidates = np.flatnonzero(lower)
            if candidates is not None:
                ahead = np.full(size, unread.sum())
                for i in np.flatnonzero(unread):
                    ahead[lists[i][0][:read[i]]] -= unread[i]
                candidates = candidates[(lower + ahead)[candidates] >= least]
                if not ahead[candidates].any():
                    break
            if not unread.any():
                candidates = np.flatnonzero(lower) if candidates is None else candidates
                break
            down_to = unread.max() // 2
            for i in np.flatnonzero(unread > down_to):
                docs, impacts = lists[i]
                stop = int(np.searchsorted(-impacts, -down_to))
                part = slice(read[i], stop)
                lower[docs[part]] += impacts[part]
                read[i], unread[i] = stop, impacts[stop] if stop < len(impacts) else 0
            if size >= k:
                least = max(least, int(np.partition(lower, size - k)[size - k]))
        if candidates is None or not len(candidates):
            return best
        scores = np.concatenate([best[0], lower[candidates]])
        doc_ids = np.concatenate([best[1], self.doc_ids[candidates]])
        order = np.lexsort((doc_ids, -scores))
        order = order[scores[order] > 0][:k]
        return scores[order], doc_ids[order]


def _segments(batches, weights: np.ndarray, documents: int, total: int) -> Iterator[ImpactLists]:
    held, entries = [], 0

    def index() -> ImpactLists:
        table = pa.Table.from_batches(held).combine_chunks()
        lengths = table["n"].to_pylist()
        # Python's integers do not overflow in the product.
        m = np.array([25 + 75 * n * documents // total for n in lengths], dtype=np.int64)
        terms = table["terms"].combine_chunks()
        tf = table["counts"].combine_chunks().flatten().to_numpy()
        docs = np.repeat(np.arange(len(m)), terms.value_lengths().to_numpy(zero_copy_only=False))
        terms = terms.flatten().to_numpy()
        impacts = weights[terms] * ((1_000_000_000 * tf) // (1000 * tf + 8 * m[docs]))
        return ImpactLists(table["doc_id"].to_numpy(), docs, terms, impacts)

    for batch in batches:
        held.append(batch)
        entries += len(batch.column("terms").flatten())
        if entries >= SEGMENT_ENTRIES:
            yield index()
            held, entries = [], 0
    if entries:
        yield index()


def _search(queries, weights: np.ndarray, documents: int, total: int, k: int):
    def run(batches):
        nothing = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        best = [nothing] * len(queries.value)
        for lists in _segments(batches, weights, documents, total):
            best = [lists.highest(query, found, k) for query, found in zip(queries.value, best)]
        for item, (scores, doc_ids) in enumerate(best):
            if len(scores):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(scores), item)), pa.array(doc_ids), pa.array(scores)],
                    names=["item", "doc_id", "score"])
    return run


def _rank_block(docs: DataFrame, block: list, item_type, k: int) -> DataFrame:
    spark = docs.sparkSession
    vocabulary, queries = {}, []
    for row in block:
        counts = Counter(vocabulary.setdefault(t, len(vocabulary)) for t in terms_of(row.text.encode()))
        queries.append(Query(np.array(list(counts), dtype=np.int64), np.array(list(counts.values()), dtype=np.int64)))
    counted = store(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _count_terms(spark.sparkContext.broadcast(vocabulary)),
        "doc_id long, n long, terms array<int>, counts array<long>"), "term-counts")
    size = counted.where("n > 0").agg(F.count("*").alias("documents"), F.sum("n").alias("total")).first()
    df = np.zeros(len(vocabulary), dtype=np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        df[row.term] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * size.documents + 2) / (2 * n + 1))) if n else 0
                        for n in df.tolist()], dtype=np.int64)
    found = counted.where("doc_id is not null and size(terms) > 0").mapInArrow(
        _search(spark.sparkContext.broadcast(queries), weights, size.documents, size.total or 1, k),
        "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(block)],
                                  f"item long, item_id {item_type.simpleString()}")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))


def rank_documents(docs: DataFrame, items: DataFrame, k: int = HIGHEST) -> DataFrame:
    """The ``k`` highest-scoring documents for every item.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are
    ignored. Returns item_id, rank (from 1), doc_id and score; equal scores go by
    ascending doc_id. A term counts more the fewer documents hold it and the
    shorter the document is; only scores above 0 count, so an item whose terms
    no document holds, or without terms, has no rows. Null and empty texts have
    no terms. Every row is a document of its own, also one that repeats another;
    one without doc_id counts in the statistics but is not returned. Items that
    share an item_id are ranked each on their own. Either table may be empty.
    """
    path = run_folder(docs.sparkSession, "ranking")
    item_type = items.schema["item_id"].dataType
    schema = f"item_id {item_type.simpleString()}, rank int, doc_id long, score long"
    docs.sparkSession.createDataFrame([], schema).write.parquet(path)
    for block in _blocks(items):
        _rank_block(docs, block, item_type, k).write.mode("append").parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return rank_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                          spark.read.parquet(f"{folder}/benchmark.parquet"))


#: What ``documents_for_items`` returns.
DOCUMENTS_FOR_ITEMS_SQL = r"""
WITH split AS (
    SELECT 'd' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'i', item_id, text FROM benchmark),
words AS (
    SELECT kind, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM split),
tf AS (SELECT id AS doc_id, term, count(*) AS tf FROM words WHERE kind = 'd' GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM tf GROUP BY doc_id),
total AS (SELECT count(*) AS n_docs, sum(n)::BIGINT AS n_terms FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(n_docs) + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
    FROM tf, total GROUP BY term),
impacts AS (
    SELECT doc_id, term, w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * n_docs) // n_terms))) AS impact
    FROM tf JOIN lengths USING (doc_id) JOIN weights USING (term), total),
scores AS (
    SELECT words.id AS item_id, doc_id, sum(impact)::BIGINT AS score
    FROM words JOIN impacts USING (term) WHERE kind = 'i' GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
