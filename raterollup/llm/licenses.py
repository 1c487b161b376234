"""License statements found by template markup.

A template is a text with marked regions. Each is compiled to an
automaton over words, which accepts a run of words when the mandatory wording
matches exactly:

* ``word`` must stand there;
* ``[some words]`` may be left out (regions can be nested);
* ``{2-5}`` stands for two to five words of any kind.

Words are runs of digits, ASCII letters and non-ASCII characters; A-Z are
folded. A template starts with at least two mandatory words.

Defined results: a null or empty text has no words and no matches. Repeated
rows each get their own result.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from raterollup.llm import wordings
from raterollup.llm import words as W

#: Runs of digits, letters and non-ASCII bytes, A-Z folded.
NAMES = W.byte_table(bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]), lower=True)

#: Short statements that name a license.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Whole license texts, notices and names of licenses, with the parts that differ between texts marked.
TEMPLATES = wordings.templates()

ANY = ""


class Automaton:
    """States are positions in the template's parts; ``steps[s]`` lists (word or ANY, next state)."""

    def __init__(self, template: str):
        self.steps: list[list[tuple[str, int]]] = [[]]
        self.skips: list[list[int]] = [[]]
        parts = re.findall(r"\[|\]|\{\d+-\d+\}|[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]+", lambda m: m[0].lower(), template))
        if len(parts) < 2 or any(p[0] in "[]{" for p in parts[:2]):
            raise ValueError(f"a template starts with two mandatory words: {template!r}")
        self.start = parts[:2]
        opened: list[int] = []
        for part in parts:
            here = len(self.steps) - 1
            if part == "[":
                opened.append(here)
            elif part == "]":
                self.skips[opened.pop()].append(here)
            elif part[0] == "{":
                least, most = map(int, part[1:-1].split("-"))
                for _ in range(most):
                    self._add(ANY)
                for k in range(least, most):
                    self.skips[here + k].append(here + most)
            else:
                self._add(part)
        if opened:
            raise ValueError(f"a region isn't closed: {template!r}")

    def _add(self, word: str) -> None:
        self.steps[-1].append((word, len(self.steps)))
        self.steps.append([])
        self.skips.append([])

    def _reach(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for k in self.skips[todo.pop()]:
                if k not in states:
                    states.add(k)
                    todo.append(k)
        return states

    def match(self, word_at, at: int, end: int) -> int | None:
        """The end (exclusive) of the longest run of words from ``at`` that is accepted."""
        states, found = self._reach({0}), None
        while states:
            if len(self.steps) - 1 in states:
                found = at
            if at >= end:
                break
            word, at = word_at(at), at + 1
            states = self._reach({to for s in states for want, to in self.steps[s] if want in (ANY, word)})
        return found


def scan(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every place where a phrase or template matches: a row per document.

    Columns: the key, ``n_words``, ``covered`` (words inside any match) and
    ``matches``, an array of label, first word, last word (from 0) and whether a
    phrase (rather than a template) was matched. Works within each row; nothing
    is shuffled.
    """
    kind = docs.schema[key].dataType.simpleString()
    starts: dict[tuple[str, ...], list[tuple[Automaton, str, bool]]] = {}
    for source, base in ((phrases, True), (templates, False)):
        for template, label in source.items():
            automaton = Automaton(template)
            starts.setdefault(tuple(automaton.start), []).append((automaton, label, base))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = W.split(batch.column("text"), NAMES)
        hashed, first = W.hashes(found), found.first
        word_at = lambda k: found.data[found.begin[k] : found.end[k]].tobytes().decode("utf-8", "replace")
        rows: list[list[dict]] = [[] for _ in range(batch.num_rows)]
        spans: list[list[tuple[int, int]]] = [[] for _ in range(batch.num_rows)]
        for start, automata in starts.items():
            one, two = W.hashes(W.split(pa.array([" ".join(start)]), NAMES))
            for at in np.flatnonzero((hashed[:-1] == one) & (hashed[1:] == two)).tolist():
                d = int(np.searchsorted(first, at, side="right")) - 1
                for automaton, label, base in automata:
                    if (end := automaton.match(word_at, at, int(first[d + 1]))) is not None:
                        rows[d].append({"label": label, "first": at - int(first[d]), "last": end - 1 - int(first[d]), "phrase": base})
                        spans[d].append((at, end))
        covered = []
        for own in spans:
            total = reached = 0
            for a, b in sorted(own):
                total += max(0, b - max(a, reached))
                reached = max(reached, b)
            covered.append(total)
        place = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("phrase", pa.bool_())]))
        return pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(np.diff(first), pa.int64()), pa.array(covered, pa.int64()), pa.array(rows, place)], ["id", "n_words", "covered", "matches"]
        )

    schema = f"id {kind}, n_words long, covered long, matches array<struct<label: string, first: long, last: long, phrase: boolean>>"
    return W.map_texts(docs.selectExpr(f"`{key}` as id", f"`{text}` as text"), work, schema).withColumnRenamed("id", key)
