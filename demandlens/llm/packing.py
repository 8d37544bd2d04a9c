"""Mixture-controlled packing of documents into fixed-length training sequences.

Every source is a queue of tokens. Deficit round-robin fills each window of
``window`` tokens with the corpus's own token proportions: a queue's allowance
grows by its share with every window, and what rounding withholds is carried to
the next one. A queue's total allowance after any number of windows is thus
known in closed form, so each task cuts its own documents without waiting for
the others, and deficits carry across partitions exactly. Sources beyond the
largest are first mixed in the same way among themselves, in groups of groups,
so that each gives its share over a few more windows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlens.llm.tables import store
from demandlens.llm.tokens import worker_tokenizer

WINDOW = 4096
#: Sources with a queue of their own; all smaller ones are mixed into one more.
OWN_QUEUES = 31
#: Queues mixed at once. The rounding needs window >= queues^2.
QUEUES = OWN_QUEUES + 1
TOKENIZER_FILE = "word_bpe_49k.json"
#: Marks the end of a document.
END_ID = 2


class Allowance:
    """How many tokens each queue has given when a number of windows are full."""

    def __init__(self, totals: list[int], window: int):
        self.totals, self.window, self.total = totals, window, sum(totals)
        self.windows = -(-self.total // window)
        self.largest = totals.index(max(totals)) if totals else 0
        self.given = lru_cache(maxsize=1 << 12)(self._given)

    def _given(self, full: int) -> tuple[int, ...]:
        # Only the first window may be short: then every later one moves each queue forward.
        tokens = max(0, self.total - (self.windows - full) * self.window)
        given = [tokens * t // self.total for t in self.totals]
        given[self.largest] += tokens - sum(given)
        return tuple(given)

    def cut(self, queue: int, start: int, end: int) -> Iterator[tuple[int, int, int, int]]:
        """(sequence, offset in it, start, end) for tokens start to end of a queue."""
        low, high = 0, self.windows - 1
        while low < high:
            middle = (low + high) // 2
            if self.given(middle + 1)[queue] > start:
                high = middle
            else:
                low = middle + 1
        while start < end:
            before, after = self.given(low), self.given(low + 1)
            stop = min(end, after[queue])
            if stop > start:
                offset = sum(after[:queue]) - sum(before[:queue]) + start - before[queue]
                yield low, offset, start, stop
                start = stop
            low += 1


class Mixture:
    """Where the tokens of every source go, given the sources' totals, largest first."""

    def __init__(self, totals: list[int], window: int):
        #: For each source, the groups that its tokens pass through and its queue in each.
        self.paths: list[list[tuple[Allowance, int]]] = [[] for _ in totals]
        own = [([i], n) for i, n in enumerate(totals[:OWN_QUEUES])]
        small = [([i], n) for i, n in enumerate(totals)][OWN_QUEUES:]
        while len(small) > 1:
            n, groups = len(small), -(-len(small) // QUEUES)  # of even size
            small = [self._mix(small[i * n // groups:(i + 1) * n // groups], window) for i in range(groups)]
        self._mix(own + small, window)

    def _mix(self, queues: list[tuple[list[int], int]], window: int) -> tuple[list[int], int]:
        allowance = Allowance([n for _, n in queues], window)
        for queue, (sources, _) in enumerate(queues):
            for source in sources:
                self.paths[source].append((allowance, queue))
        return [source for sources, _ in queues for source in sources], allowance.total

    def cut(self, source: int, start: int, end: int) -> Iterator[tuple[int, int, int, int]]:
        """(sequence, offset in it, start, end) for tokens start to end of a source."""
        *groups, (last, last_queue) = self.paths[source]
        pieces = [(start, start, end)]  # place in the queue, start and end in the source
        for allowance, queue in groups:
            mixed: list[tuple[int, int, int]] = []
            for at, a, b in pieces:
                for full, offset, c, d in allowance.cut(queue, at, at + b - a):
                    place, c, d = sum(allowance.given(full)) + offset, a + c - at, a + d - at
                    if mixed and mixed[-1][0] + c - mixed[-1][1] == place:
                        place, c, _ = mixed.pop()
                    mixed.append((place, c, d))
            pieces = mixed
        for at, a, b in pieces:
            for sequence, offset, c, d in last.cut(last_queue, at, at + b - a):
                yield sequence, offset, a + c - at, a + d - at


def _tokenize(docs: DataFrame, path: str, end_id: int) -> DataFrame:
    def run(batches):
        tokenizer, part, seen = worker_tokenizer(path), TaskContext.get().partitionId(), {}
        end = np.array([end_id], dtype=tokenizer.dtype).tobytes()
        for batch in batches:
            ids, starts, lengths = [], [], []
            for text, source in zip(batch.column("text"), batch.column("source").to_pylist()):
                ids.append(tokenizer.encode(text.as_py()) + end)
                lengths.append(len(ids[-1]) // tokenizer.dtype.itemsize)
                starts.append(seen.get(source, 0))
                seen[source] = starts[-1] + lengths[-1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), pa.array([part] * len(ids), pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "source", "part", "at", "doc_tokens", "packed"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce("source", F.lit("")).alias("source"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, source string, part int, at long, doc_tokens long, "
                                "packed binary")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, window: int = WINDOW,
                   end_id: int = END_ID) -> DataFrame:
    """Pack all documents into sequences of ``window`` tokens with even source proportions.

    ``docs`` has doc_id, text and source; other columns are ignored. Returns one
    row per piece of a document: doc_id, source, start (the document's ids
    before the piece), length, ids (little-endian 32-bit), doc_tokens,
    sequence_id and offset. All sequences are full but the first, which takes
    the remainder. A null or empty text is a document of its end id alone, a
    null source counts as an empty one, repeated rows are packed each on their
    own, and an empty table gives no pieces.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokens = store(_tokenize(docs, path, end_id), "packing-tokens")
    parts = tokens.groupBy("source", "part").agg(F.sum("doc_tokens").alias("tokens"))
    parts = store(parts, "packing-parts")
    sources = (parts.groupBy("source").agg(F.sum("tokens").alias("tokens"))
               .orderBy(F.desc("tokens"), "source").collect())
    totals = [row.tokens for row in sources]
    queues = docs.sparkSession.createDataFrame([(row.source, i) for i, row in enumerate(sources)],
                                               "source string, queue int")
    before = Window.partitionBy("source").orderBy("part")
    bases = parts.select("source", "part", (F.sum("tokens").over(before) - F.col("tokens")).alias("base")).join(
        queues, "source")
    placed = tokens.join(bases, ["source", "part"])
    small = np.dtype("<u2"), np.dtype("<u4")

    def cut(batches):
        mixture = Mixture(totals, window)
        for batch in batches:
            out: dict[str, list] = {k: [] for k in ("row", "start", "length", "ids", "seq", "offset")}
            columns = (batch.column(c).to_pylist() for c in ("queue", "first", "doc_tokens", "packed"))
            for row, (q, first, n, packed) in enumerate(zip(*columns)):
                kind = small[len(packed) > 2 * n]
                ids = np.frombuffer(packed, dtype=kind).astype("<u4").tobytes()
                for seq, offset, a, b in mixture.cut(q, first, first + n):
                    out["row"].append(row)
                    out["start"].append(a - first)
                    out["length"].append(b - a)
                    out["ids"].append(ids[4 * (a - first):4 * (b - first)])
                    out["seq"].append(seq)
                    out["offset"].append(offset)
            rows = pa.array(out["row"], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(rows), batch.column("source").take(rows),
                 pa.array(out["start"], pa.int64()), pa.array(out["length"], pa.int64()),
                 pa.array(out["ids"], pa.binary()), batch.column("doc_tokens").take(rows),
                 pa.array(out["seq"], pa.int64()), pa.array(out["offset"], pa.int64())],
                names=["doc_id", "source", "start", "length", "ids", "doc_tokens", "sequence_id",
                       "offset"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return placed.select("doc_id", "source", "queue", (F.col("base") + F.col("at")).alias("first"),
                         "doc_tokens", "packed").mapInArrow(
        cut, f"doc_id {kind}, source string, start long, length long, ids binary, doc_tokens long, "
             "sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in their training sequences, each with a checksum of its ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack_documents(docs).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        "offset", "source")
