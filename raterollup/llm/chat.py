"""Conversations as single training texts, with a mask of the tokens that are to be learned.

A conversation reads ``<s>role[INST]text[/INST]role[INST]text[/INST]</s>``. Where a role or a
text holds one of these control strings, or one that the tokenizer knows, a backslash is put
after its first character (and one more where backslashes stand there already), so every text
can be told from the template and read back unchanged.

The whole conversation is encoded once, with the place of every token. Control strings are
tokens of their own, so a turn's text begins and ends where tokens do. The turns' spans and the
tokens' are both sorted, and binary search finds the tokens of each text to be learned.

Defined results: turns go by number, then role and text; repeated rows are a turn each. A null
role or text is an empty one. A null conversation key is a conversation of its own. An empty
table gives no conversations.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame

from raterollup.llm import parts as P
from raterollup.llm import words as W

BEGIN, TEXT, END, CLOSE = "<s>", "[INST]", "[/INST]", "</s>"
#: Strings that may not stand in a role or text: those of the template, and the control token of byte-level vocabularies.
CONTROL = (BEGIN, TEXT, END, CLOSE, "<|endoftext|>")
# The backslashes, if any, inside a control string or what was made of one.
_INSIDE = "|".join(rf"(?<={re.escape(c[0])})\\*(?={re.escape(c[1:])})" for c in CONTROL)


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"({_INSIDE})", r"\\$1")


def unescaped(text: str) -> str:
    return re.sub(_INSIDE, lambda m: m[0][1:], text)


def _turns(conversation: str) -> list[list[str]]:
    """Role and text of every turn, still escaped."""
    return [turn.split(TEXT) for turn in conversation[len(BEGIN) : -len(CLOSE)].split(END)[:-1]]


def _spans(conversation: str, learned: str) -> list[tuple[int, int]]:
    """First and last byte of every text that ``learned`` says."""
    out, at = [], len(BEGIN)
    for role, text in _turns(conversation):
        begin = at + len(role.encode()) + len(TEXT)
        end = begin + len(text.encode())
        if unescaped(role) == learned:
            out.append((begin, end))
        at = end + len(END)
    return out


def render(turns: DataFrame, tokenizer: str, learned: str = "assistant", key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """A row per conversation: the key, ``formatted``, its token ``ids``, and ``mask``, true for tokens of the role to be learned."""
    said = F.concat(escaped(F.col(role)), F.lit(TEXT), escaped(F.col(text)), F.lit(END)).alias("said")
    one = turns.select(F.col(key).alias("id"), F.struct(F.col(turn).alias("turn"), F.col(role).alias("role"), said).alias("turn"))
    whole = one.groupBy("id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    formatted = F.concat(F.lit(BEGIN), F.array_join("turns.said", ""), F.lit(CLOSE)).alias("formatted")

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("formatted")
        found = P.split(texts, space=False)
        ids, lengths = P.whole(found, *P.memory(tokenizer, CONTROL).tokens(found))
        sizes = P.byte_level(tokenizer, CONTROL).size[ids]
        ends = np.cumsum(sizes)
        at = W.utf8(texts)[0].tolist()
        spans = np.array([(k + a, k + b) for k, text in zip(at, texts.to_pylist()) for a, b in _spans(text, learned)], np.int64).reshape(-1, 2)
        steps = np.zeros(len(ids) + 1, np.int64)
        np.add.at(steps, np.searchsorted(ends - sizes, spans[:, 0]), 1)
        np.add.at(steps, np.searchsorted(ends, spans[:, 1], side="right"), -1)
        return pa.RecordBatch.from_arrays([*batch.columns, W.lists(ids, lengths, pa.int32()), W.lists(np.cumsum(steps[:-1]) > 0, lengths, pa.bool_())], ["id", "formatted", "ids", "mask"])

    kind = turns.schema[key].dataType.simpleString()
    return W.map_texts(whole.select("id", formatted), work, f"id {kind}, formatted string, ids array<int>, mask array<boolean>", "formatted").withColumnRenamed("id", key)


def read(conversations: DataFrame, tokenizer: str, key: str = "conv_id") -> DataFrame:
    """What ``render`` wrote, read back: ``turns`` from the text, and ``learned``, the texts under the mask, from the tokens.

    ``formatted_chars`` is the length of the whole text.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, mask = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("ids", "mask"))
        words = P.byte_level(tokenizer, CONTROL)
        begin, end = np.flatnonzero(np.diff(mask.astype(np.int8), prepend=0, append=0)).reshape(-1, 2).T  # a text never runs on into the next
        learned, at = words.spell(ids[mask]).tobytes(), np.concatenate(([0], np.cumsum(words.size[ids] * mask)))
        texts = [unescaped(learned[a:b].decode()) for a, b in zip(at[begin].tolist(), at[end].tolist())]
        own = np.bincount(np.searchsorted(np.cumsum(pa.compute.list_value_length(batch.column("ids"))), begin, side="right"), minlength=batch.num_rows)
        turns = [[{"role": unescaped(role), "text": unescaped(text)} for role, text in _turns(value)] for value in batch.column("formatted").to_pylist()]
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        columns = [batch.column("id"), pa.array(turns, kind), W.lists(texts, own, pa.string()), pa.compute.utf8_length(batch.column("formatted")).cast(pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["id", "turns", "learned", "formatted_chars"])

    kind = conversations.schema[key].dataType.simpleString()
    rows = conversations.select(F.col(key).alias("id"), "formatted", "ids", "mask")
    return W.map_texts(rows, work, f"id {kind}, turns array<struct<role: string, text: string>>, learned array<string>, formatted_chars long", "formatted").withColumnRenamed("id", key)
