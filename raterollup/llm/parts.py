"""Texts cut into parts that tokenizers treat one by one, each different part encoded once.

Tokenizers of words never join what stands on both sides of a single space, say. So a text's
tokens are those of its parts, and a common part has to be encoded only once for many texts.
Each worker remembers the tokens of up to ``REMEMBERED`` parts as flat arrays of numbers.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from raterollup.llm import words as W

#: Parts encoded at a time, and parts remembered (about 40 bytes each).
PARTS, REMEMBERED = 1 << 12, 1 << 19

_LETTER, _VISIBLE, _STOP = 1, 2, 4
_KINDS = np.zeros(256, np.uint8)
_KINDS[33:127] = _VISIBLE
_KINDS[[*range(65, 91), *range(97, 123)]] |= _LETTER
_KINDS[list(b'.,;:!?()"')] |= _STOP


class Parts(NamedTuple):
    """``which[first[d]:first[d + 1]]`` are the parts of text ``d``, as places among the different ones.

    Of these, ``keys`` has a hash each, and ``begin`` and ``end`` are positions in ``data``.
    """

    first: np.ndarray
    which: np.ndarray
    keys: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    data: np.ndarray

    def texts(self, some: np.ndarray | slice = slice(None)) -> list[str]:
        data = self.data.tobytes()
        return [data[a:b].decode() for a, b in zip(self.begin[some].tolist(), self.end[some].tolist())]


def _kinds(data: np.ndarray) -> np.ndarray:
    """What each byte is part of. Of characters of several bytes, only letters from U+00C0 to U+027F are told."""
    kinds = _KINDS[data]
    lead = np.flatnonzero((data[:-1] >= 0xC3) & (data[:-1] <= 0xC9) & (data[1:] != 0x97) & (data[1:] != 0xB7))
    kinds[lead] = kinds[lead + 1] = _LETTER | _VISIBLE
    return kinds


def split(texts: pa.Array, space: bool = True) -> Parts:
    """Put a space before each text, if asked to, and cut the texts where no token can reach across.

    That is before a space or line feed that follows a visible character, after such a line feed
    if it stands alone, and between letters and the marks of a sentence. A null text is an empty
    one, whose only part is the space. Without the space no text may be empty.
    """
    offsets, raw = W.utf8(texts)
    data = np.insert(raw, offsets[:-1], 32) if space else raw
    starts = offsets + np.arange(len(offsets)) * space
    kinds, cut = _kinds(data), np.zeros(len(data), bool)
    here, before = kinds[1:], kinds[:-1]
    cut[1:] = (before & _VISIBLE > 0) & ((data[1:] == 32) | (data[1:] == 10))
    cut[1:] |= ((before & _LETTER > 0) & (here & _STOP > 0)) | ((before & _STOP > 0) & (here & _LETTER > 0))
    cut[2:] |= (data[1:-1] == 10) & (kinds[:-2] & _VISIBLE > 0) & (kinds[2:] & _VISIBLE > 0)
    cut[starts[:-1]] = True
    begin = np.flatnonzero(cut)
    end = np.append(begin[1:], len(data))
    found = pa.array(W.hashes(W.Words(starts, begin, end, data, data))).dictionary_encode()
    which, own = found.indices.to_numpy(), np.zeros(len(found.dictionary), np.int64)
    own[which] = np.arange(len(which))
    return Parts(np.searchsorted(begin, starts), which, found.dictionary.to_numpy(), begin[own], end[own], data)


def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers one after the other, and the length of each list."""
    lengths = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, int(lengths.sum())), lengths


def runs(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each run, one run after the other."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + length, length)


@lru_cache(maxsize=2)
def tokenizer(path: str, control: tuple[str, ...] | None = None):
    """The tokenizer of a file, whose own control strings and those given are tokens of their own.

    With None they are plain text. A task has one core, so unless the environment says otherwise, the
    library starts no threads, which would also keep memory each.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    out = Tokenizer.from_file(path)
    out.encode_special_tokens = control is None
    out.add_special_tokens([c for c in control or () if out.token_to_id(c) is None])
    return out


class Memory:
    """The tokens of the parts seen first, by their hashes. When it is full, others are encoded whenever they come."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.encode = encode
        self.keys, self.start, self.length, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def tokens(self, found: Parts) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all different parts, one after the other, and how many each has."""
        order, at = np.argsort(found.keys), np.empty(len(found.keys), np.int64)
        at[order] = np.searchsorted(self.keys, found.keys[order])  # several times faster in order
        known = np.zeros(len(at), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == found.keys[inside]
        values = found.texts(~known)
        more = [flat(self.encode(values[k : k + PARTS])) for k in range(0, len(values), PARTS)]
        ids, own = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*more)) if more else (np.zeros(0, np.int64),) * 2
        lengths = np.zeros(len(at), np.int64)
        lengths[known], lengths[~known] = self.length[at[known]], own
        start = np.cumsum(lengths) - lengths
        out = np.zeros(int(lengths.sum()), np.int64)
        out[runs(start[known], lengths[known])] = self.ids[runs(self.start[at[known]], lengths[known])]
        out[runs(start[~known], own)] = ids
        if len(own) and len(self.keys) + len(own) <= REMEMBERED:
            keys = np.concatenate([self.keys, found.keys[~known]])
            order = np.argsort(keys)
            self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(own) - own])[order]
            self.length, self.ids, self.keys = np.concatenate([self.length, own])[order], np.concatenate([self.ids, ids.astype(np.int32)]), keys[order]
        return out, lengths


@lru_cache(maxsize=2)
def memory(path: str, control: tuple[str, ...] | None = None) -> Memory:
    by = tokenizer(path, control)
    return Memory(lambda values: [e.ids for e in by.encode_batch_fast(values, add_special_tokens=False)])


def whole(found: Parts, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all texts from those of their parts, and how many each text has."""
    own = lengths[found.which]
    total = np.concatenate(([0], np.cumsum(own)))[found.first]
    return ids[runs((np.cumsum(lengths) - lengths)[found.which], own)], np.diff(total)


class Vocabulary(NamedTuple):
    """The bytes of all tokens, one after the other, and where each token's begin and how many there are."""

    data: np.ndarray
    start: np.ndarray
    size: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> Vocabulary:
        size = np.array([len(t) for t in tokens], np.int64)
        return cls(np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(size) - size, size)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of the given tokens, one after the other."""
        return self.data[runs(self.start[ids], self.size[ids])]


@lru_cache(maxsize=2)
def byte_level(path: str, control: tuple[str, ...] | None = None) -> Vocabulary:
    """Vocabularies of this kind write printable Latin-1 bytes as they are and the others as characters from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(plain)))}
    source = tokenizer(path, control)
    tokens = [b""] * source.get_vocab_size()
    for name, i in source.get_vocab(with_added_tokens=False).items():
        tokens[i] = bytes(byte[c] for c in name)
    for i, token in source.get_added_tokens_decoder().items():
        tokens[i] = token.content.encode()
    return Vocabulary.of(tokens)
