"""Conversations as training texts whose loss falls on the assistant's words alone.

A conversation is rendered as a whole and encoded once, with the place of every
token in the text. The places of assistant texts and of tokens are both sorted,
so a binary search tells which tokens the loss covers.
"""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKENIZER_FILE = "byte_bpe_50k.json"
#: A turn is TURN role TEXT text END; the tokenizer gets one id for each mark.
TURN, TEXT, END = MARKS = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"

_OPENS = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_RENDERED = re.compile(f"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash into everything that looks like a mark, escaped ones included."""
    return _OPENS.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    """What ``escape`` was given."""
    return _ESCAPED.sub(r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of (role, text) turns, and from where to where the loss falls."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        opening, text = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == LEARNED_ROLE:
            spans.append((at + len(opening), at + len(opening) + len(text)))
        parts += [opening, text, END]
        at += len(opening) + len(text) + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a rendered conversation."""
    return [(unescape(role), unescape(text)) for role, text in _RENDERED.findall(formatted)]


def loss_mask(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens lie in one of the sorted ``spans``."""
    if not spans:
        return np.zeros(len(starts), dtype=bool)
    opens, closes = np.array(spans, dtype=np.int64).T
    of = np.searchsorted(opens, starts, side="right") - 1
    return (of >= 0) & (ends <= closes[of]) & (starts < ends)


def read_loss(formatted: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> str:
    """The text under the loss mask, unescaped. Tokens may share a character."""
    parts, at, run = [], 0, None
    for start, end in zip(starts[mask].tolist(), ends[mask].tolist()):
        if run is not None and start <= at:
            at = max(at, end)
            continue
        if run is not None:
            parts.append(unescape(formatted[run:at]))
        run, at = start, end
    if run is not None:
        parts.append(unescape(formatted[run:at]))
    return "".join(parts)


def load_tokenizer(folder: str | None = None):
    """The tokenizer with ids for the marks."""
    from tokenizers import AddedToken, Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenizer.add_special_tokens([AddedToken(mark, special=True, normalized=False) for mark in MARKS])
    return tokenizer


def format_conversations(rows: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """One training example for each conversation of ``rows`` (conv_id, turn, role, text).

    Returns conv_id, formatted, and for every token its id, start and end in
    formatted, and loss. Turns stand in order of turn, ties in order of role and
    text; repeated rows are turns of their own; null roles and texts are empty;
    rows without conv_id form one conversation. Other columns are ignored, and an
    empty table gives no rows.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def run(batches):
        tokenizer = load_tokenizer(tokenizer_dir)
        for batch in batches:
            out: dict[str, list] = {k: [] for k in ("formatted", "ids", "starts", "ends", "loss")}
            for turns in batch.column("turns"):
                formatted, spans = render([(t["role"], t["text"]) for t in turns.as_py()])
                code = tokenizer.encode(formatted, add_special_tokens=False)
                starts, ends = np.array(code.offsets, dtype=np.int32).reshape(-1, 2).T
                for name, value in (("formatted", formatted), ("ids", code.ids), ("starts", starts),
                                    ("ends", ends), ("loss", loss_mask(starts, ends, spans))):
                    out[name].append(value)
            ints = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(out["formatted"], pa.string()), pa.array(out["ids"], ints),
                 pa.array(out["starts"], ints), pa.array(out["ends"], ints),
                 pa.array(out["loss"], pa.list_(pa.bool_()))], names=["conv_id", *out])

    kind = rows.schema["conv_id"].dataType.simpleString()
    return whole.mapInArrow(run, f"conv_id {kind}, formatted string, ids array<int>, starts array<int>, "
                                 "ends array<int>, loss array<boolean>")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations and digest what a trainer reads back from each: turns and loss text."""
    formatted = format_conversations(rows)

    def run(batches):
        for batch in batches:
            out: dict[str, list] = {k: [] for k in ("n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                                    "formatted_chars")}
            for row in batch.drop_columns(["conv_id"]).to_pylist():
                turns = read_turns(row["formatted"])
                loss = read_loss(row["formatted"], np.array(row["starts"], dtype=np.int64),
                                 np.array(row["ends"], dtype=np.int64), np.array(row["loss"], dtype=bool))
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                out["n_turns"].append(len(turns))
                out["turns_sha256"].append(hashlib.sha256(said.encode()).hexdigest())
                out["loss_chars"].append(len(loss))
                out["loss_sha256"].append(hashlib.sha256(loss.encode()).hexdigest())
                out["formatted_chars"].append(len(row["formatted"]))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *map(pa.array, out.values(), kinds)], names=["conv_id", *out])

    kind = rows.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "formatted", "starts", "ends", "loss").mapInArrow(
        run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
             "formatted_chars long")
