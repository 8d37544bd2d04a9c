"""Language identification with a bit-sliced Bloom filter of letter n-grams.

One table serves all languages: each of its cells holds a bitmask of languages,
and the masks at an n-gram's cells, combined by AND, name all languages that
have it. A text's language is the one with the most of the text's n-grams,
after subtracting what a filter as full as that language's finds by chance.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm.words import mix

UNDETERMINED = "und"
NGRAM = 4
#: Labelled documents that the filter learns from, for each language, on average.
LEARNED_DOCUMENTS = 10_000
#: Documents of a language that must have an n-gram.
LEAST_DOCUMENTS = 3
#: A language has an n-gram if its share of documents with it is at least so much of the largest share.
LEAST_SHARE = 0.3
CELLS_PER_NGRAM = 8
PROBES = 3
#: Languages in one bitmask; more languages take more masks a cell.
MASK_BITS = 64


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Every code point's lower-case letter, or 0 for what is no letter."""
    table = np.zeros(sys.maxunicode + 1, dtype=np.uint32)
    for code in range(sys.maxunicode + 1):
        letter = chr(code)
        if letter.isalpha():
            table[code] = ord(letter.lower()[0])
    return table


def ngrams(text: str) -> np.ndarray:
    """Hashes of the runs of NGRAM letters of a text, a gap between words counting as one letter.

    Empty if the text has no letter.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    codes = _letters()[codes]
    if not codes.any():
        return np.zeros(0, dtype=np.uint64)
    codes = np.concatenate([[0], codes, np.zeros(NGRAM - 1)]).astype(np.uint64)
    keep = codes != 0
    keep[1:] |= codes[:-1] != 0
    keep[0] = True
    codes = np.concatenate([codes[keep], np.zeros(NGRAM - 2, dtype=np.uint64)])
    packed = codes[:len(codes) - NGRAM + 1].copy()
    for k in range(1, NGRAM):
        packed = packed * np.uint64(0x100000001B3) + codes[k:len(codes) - NGRAM + 1 + k]
    return mix(packed)


@dataclass
class LanguageFilter:
    """The filter: languages in bit order, cells of language bitmasks, and chance hits by language.

    ``cells`` has a row for every 64 languages.
    """

    languages: list[str]
    cells: np.ndarray
    chance: np.ndarray

    @classmethod
    def build(cls, languages: list[str], found: np.ndarray, masks: np.ndarray) -> LanguageFilter:
        size = 1 << max(10, int(len(found) * CELLS_PER_NGRAM - 1).bit_length())
        cells = np.zeros((len(masks), size), dtype=np.uint64)
        for cell in _probes(found, size):
            for row, mask in zip(cells, masks):
                np.bitwise_or.at(row, cell, mask)
        full = [_has(cells, i).mean() for i in range(len(languages))]
        return cls(languages, cells, np.array(full) ** PROBES)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a text and the share of its n-grams that the language has."""
        found = ngrams(text) if text else np.zeros(0, dtype=np.uint64)
        if not len(found) or not self.languages:
            return UNDETERMINED, 0.0
        first, *more = _probes(found, self.cells.shape[1])
        masks = self.cells[:, first]
        for cell in more:
            masks &= self.cells[:, cell]
        hits = np.array([int(_has(masks, i).sum()) for i in range(len(self.languages))])
        known = (hits / len(found) - self.chance) / np.maximum(1 - self.chance, 1e-9)
        best = int(known.argmax())
        return self.languages[best], float(min(1.0, max(0.0, known[best])))


def _has(masks: np.ndarray, language: int) -> np.ndarray:
    """1 for every mask with the bit of a language, else 0."""
    return (masks[language // MASK_BITS] >> np.uint64(language % MASK_BITS)) & np.uint64(1)


def _probes(found: np.ndarray, size: int):
    step = (found >> np.uint64(32)) | np.uint64(1)
    for k in range(PROBES):
        yield ((found + np.uint64(k) * step) & np.uint64(size - 1)).astype(np.int64)


def _held(batches):
    """How many documents of a batch have each n-gram, by language."""
    for batch in batches:
        by: dict[str, list[np.ndarray]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            by.setdefault(lang, []).append(np.unique(ngrams(text.as_py())))
        for lang, sets in by.items():
            found, n = np.unique(np.concatenate(sets), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), pa.array(found.astype(np.int64)),
                 pa.array(n.astype(np.int64))], names=["lang", "ngram", "n"])


def learn_languages(labelled: DataFrame, documents: int = LEARNED_DOCUMENTS) -> LanguageFilter:
    """Build the filter from documents with text and lang.

    Learns from about ``documents`` texts of each language, chosen by a hash of
    the text, or from all if there are fewer; rows with nulls are left out. Any
    number of languages will do; one count for each comes to the driver.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageFilter.build([], np.zeros(0, np.uint64), np.zeros((1, 0), np.uint64))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, documents / counts[lang])])[F.col("lang")]
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    held = (chosen.mapInArrow(_held, "lang string, ngram long, n long").groupBy("ngram", "lang")
            .agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_DOCUMENTS))
    by_lang = F.create_map(*[F.lit(x) for lang in languages
                             for x in (lang, float(min(documents, counts[lang])))])
    held = held.withColumn("share", F.col("n") / by_lang[F.col("lang")])
    bit = F.create_map(*[F.lit(x) for i, lang in enumerate(languages) for x in (lang, i)])
    kept = F.filter("of", lambda x: x["share"] >= LEAST_SHARE * F.col("most"))

    def mask(first: int) -> F.Column:
        inside = F.filter(kept, lambda x: (x["bit"] >= first) & (x["bit"] < first + MASK_BITS))
        return F.aggregate(inside, F.lit(0).cast("long"), lambda bits, x: bits.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), x["bit"] - first)))

    firsts = range(0, len(languages), MASK_BITS)
    rows = (held.groupBy("ngram").agg(F.collect_list(F.struct("share", bit[F.col("lang")].alias("bit")))
                                      .alias("of"), F.max("share").alias("most"))
            .select("ngram", *[mask(first).alias(f"mask_{first}") for first in firsts]).toPandas())
    masks = np.array([rows[f"mask_{first}"].to_numpy(np.int64).astype(np.uint64) for first in firsts])
    return LanguageFilter.build(languages, rows["ngram"].to_numpy(np.int64).astype(np.uint64), masks)


def predict_languages(docs: DataFrame, learned: LanguageFilter) -> DataFrame:
    """Add lang_pred and score to ``docs`` (replacing columns of these names).

    A null text or one without letters is ``und`` with score 0. Only the text
    decides; repeated rows are predicted alike; an empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learned)
    names = [c for c in docs.columns if c not in ("lang_pred", "score")]

    def run(batches):
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column("text")]
            columns = [batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], names=[*names, "lang_pred", "score"])

    rows = docs.select(names)
    schema = rows.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return rows.mapInArrow(run, schema)


def is_held_out() -> F.Column:
    """Every fifth document by a checksum of doc_id is kept from learning, to measure accuracy."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    learned = learn_languages(docs.where(~is_held_out()))
    return predict_languages(docs.select("doc_id", "text"), learned).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
