"""Search for benchmark items in documents, exact or edited.

The CGK embedding walks through a text at random: each step outputs the word it
stands on, and the word itself says whether to go on to the next. Texts a few
edits apart fall into step again, so their outputs differ in few places (small
edit distance becomes small Hamming distance). A few sampled places of the
output form a key; windows of documents that share a key with a window of an
item, in any of several repetitions, are compared with the item by exact edit
distance, counted in words.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm.words import hash_words, mix

#: An item is found where at least this share of its words stands unedited.
SIMILARITY = 0.8
#: Independent walks, and places sampled from each. With these, a key is shared by all unedited
#: items and by at least 95 % of those with a fifth of their words edited.
REPETITIONS = 8
PLACES = 4
#: Words of the largest window. Long items have many windows, of which some hold few edits.
LARGEST_WINDOW = 8
#: Items with fewer words are found where they stand word for word.
LEAST_WORDS = 6
ITEMS_AT_ONCE = 20_000
TEXTS = 500


#: A letter of a script written without spaces: Thai, Lao, Burmese, Khmer, Japanese, Chinese.
_UNSPACED = re.compile(rb"(?:[\xe3-\xe9][\x80-\xbf]|\xe0[\xb8-\xbb]|\xe1[\x80-\x82\x9e\x9f])[\x80-\xbf]")


def words_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of ``texts`` and where each text's begin; unspaced scripts count by letter."""
    return hash_words([_UNSPACED.sub(rb" \g<0> ", text) for text in texts])


def window_size(words: int) -> int:
    """The window for an item: the largest power of two of which it holds one and a half, up to a limit."""
    return min(LARGEST_WINDOW, 1 << (2 * words // 3).bit_length() - 1)


def embed(hashes: np.ndarray, starts: np.ndarray, size: int, repetition: int) -> np.ndarray:
    """Keys of the windows of ``size`` words at ``starts``: sampled places of each window's walk."""
    random = np.random.default_rng([size, repetition])
    steps = size + size // 2  # beyond it, the walk would often leave the window
    places = set(random.choice(steps, PLACES, replace=False).tolist())
    turns = random.integers(0, 1 << 63, steps, dtype=np.uint64) | np.uint64(1)
    hashes = np.concatenate([hashes, np.zeros(steps + 1, dtype=np.uint64)])
    at, key = starts.astype(np.int64), np.zeros(len(starts), dtype=np.uint64)
    for step in range(max(places) + 1):
        here = hashes[at]
        if step in places:
            key = key * np.uint64(0x9E3779B97F4A7C15) + here
        at += ((here * turns[step]) >> np.uint64(63)).astype(np.int64)
    return mix(key)


def edits(item: np.ndarray, text: np.ndarray) -> int:
    """The least number of word edits that turn ``item`` into some part of ``text``."""
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, dtype=np.int64)
    for i, word in enumerate(item):
        after = row + 1
        np.minimum(after[1:], row[:-1] + (text != word), out=after[1:])
        after[0] = i + 1
        row = np.minimum.accumulate(after - steps) + steps
    return int(row.min())


@dataclass
class ItemKeys:
    """Keys of all windows of the items of one window size, for one repetition."""

    size: int
    repetition: int
    keys: np.ndarray
    items: np.ndarray
    offsets: np.ndarray
    known: np.ndarray

    def find(self, hashes: np.ndarray):
        """(start, item, offset) where a window of the text shares a key with one of an item."""
        starts = np.arange(0, len(hashes), self.size // 2)
        keys = embed(hashes, starts, self.size, self.repetition)
        hit = np.flatnonzero(self.known[(keys >> np.uint64(44)).astype(np.int64)])
        low = np.searchsorted(self.keys, keys[hit], side="left")
        high = np.searchsorted(self.keys, keys[hit], side="right")
        for start, a, b in zip(starts[hit].tolist(), low.tolist(), high.tolist()):
            for i in range(a, b):
                yield start, int(self.items[i]), int(self.offsets[i])


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Keys of all runs of ``size`` words."""
    turns = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    full = max(0, len(hashes) - size + 1)
    return mix(sum((hashes[k:k + full] * turns[k] for k in range(size)), np.zeros(full, dtype=np.uint64)))


@dataclass
class ShortItems:
    """Keys of whole items of one length."""

    size: int
    keys: np.ndarray
    items: np.ndarray

    def find(self, hashes: np.ndarray):
        """(start, item, 0) where a run of words is an item."""
        runs = _runs(hashes, self.size)
        low, high = (np.searchsorted(self.keys, runs, side=side) for side in ("left", "right"))
        for start in np.flatnonzero(high > low).tolist():
            for i in range(low[start], high[start]):
                yield start, int(self.items[i]), 0


def item_keys(items: list[np.ndarray], least_words: int = 1) -> list[ItemKeys | ShortItems]:
    """Keys for every window size that the items (word hashes) need, and for short items by length."""
    by_size: dict[int, list[int]] = {}
    short: dict[int, list[int]] = {}
    for i, words in enumerate(items):
        if len(words) >= max(least_words, LEAST_WORDS):
            by_size.setdefault(window_size(len(words)), []).append(i)
        elif len(words) >= max(least_words, 1):
            short.setdefault(len(words), []).append(i)
    out = []
    for size, chosen in sorted(short.items()):
        keys = np.concatenate([_runs(items[i], size) for i in chosen])
        out.append(ShortItems(size, np.sort(keys), np.array(chosen)[np.argsort(keys)]))
    for size, chosen in sorted(by_size.items()):
        for repetition in range(REPETITIONS):
            keys, of, offsets = [], [], []
            for i in chosen:
                starts = np.arange(len(items[i]) - size + 1)
                keys.append(embed(items[i], starts, size, repetition))
                of.append(np.full(len(starts), i))
                offsets.append(starts)
            keys, of, offsets = map(np.concatenate, (keys, of, offsets))
            order = np.argsort(keys)
            known = np.zeros(1 << 20, dtype=bool)
            known[(keys >> np.uint64(44)).astype(np.int64)] = True
            out.append(ItemKeys(size, repetition, keys[order], of[order], offsets[order], known))
    return out


def leaks_in(texts: list[bytes], items: list[np.ndarray], keys: list[ItemKeys | ShortItems]) -> list[tuple[int, int, int]]:
    """(text, item, edits) for every item found in a text."""
    hashes, begins = words_of(texts)
    tried, found, distinct = set(), {}, {}
    for part in keys:
        for start, item, offset in part.find(hashes):
            text = int(np.searchsorted(begins, start, side="right")) - 1
            words = items[item]
            allowed = int((1 - SIMILARITY) * len(words) + 1e-9)
            place = (text, item, (start - offset) // (allowed + 1))
            if place in tried or (text, item) in found:
                continue
            tried.add(place)
            first = max(int(begins[text]), start - offset - 2 * allowed)
            last = min(int(begins[text + 1]), start - offset + len(words) + 2 * allowed)
            # Every word that the stretch lacks takes an edit.
            if item not in distinct:
                distinct[item] = frozenset(words.tolist())
            if len(distinct[item].difference(hashes[first:last].tolist())) > allowed:
                continue
            n = edits(words, hashes[first:last])
            if n <= allowed:
                found[text, item] = n
    return [(text, item, n) for (text, item), n in sorted(found.items())]


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_words: int = 1) -> DataFrame:
    """Items of ``benchmark`` (item_id, text) that stand in ``docs`` (doc_id, text).

    Returns doc_id, item_id and edits, the words by which the passage found first
    differs from the item. Case A-Z is ignored. Items of fewer than six words are
    found unedited only; ``least_words`` leaves out shorter items, which may be
    mere phrases. Null and empty texts give nothing; repeated documents and items
    are found each; other columns are ignored. The benchmark is worked off in blocks that
    fit into memory, each against all documents.
    """
    spark = docs.sparkSession
    kinds = [docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()]
    benchmark = benchmark.select("item_id", "text").where("text is not null")
    blocks = max(1, -(-benchmark.count() // ITEMS_AT_ONCE))
    found = None
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        items = [words_of([text.encode()])[0] for text in rows["text"].to_pylist()]
        shared = spark.sparkContext.broadcast((rows["item_id"].combine_chunks(), items, item_keys(items, least_words)))
        leaks = docs.select("doc_id", "text").where("text is not null").mapInArrow(
            _finder(shared), f"doc_id {kinds[0]}, item_id {kinds[1]}, edits int")
        found = leaks if found is None else found.unionByName(leaks)
    return found


def _finder(shared):
    def run(batches):
        ids, items, keys = shared.value
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            for at in range(0, len(texts), TEXTS):
                found = leaks_in(texts.slice(at, TEXTS).to_pylist(), items, keys)
                docs = pa.array([at + text for text, _, _ in found], pa.int32())
                of = pa.array([item for _, item, _ in found], pa.int32())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").take(docs), "item_id": ids.take(of),
                    "edits": pa.array([n for _, _, n in found], pa.int32())})
    return run


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """All benchmark items that stand in a document, with the document."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"),
                      spark.read.parquet(f"{folder}/benchmark.parquet"))
