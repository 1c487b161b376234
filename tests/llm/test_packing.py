import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from raterollup.llm import packing

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer files")


def ids(text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids


@needs_tokenizer
def test_parts_encode_as_whole_texts():
    texts = ["", " ", "It's we'll 'tis o'clock", "a<|endoftext|>b <|x", "Ünïcode é é ≠ ΣΑΣ İ", "x\x1cy\x85z w　v", "1234.5!! $$$### THE end.\nNew\tline", "日本語 text 한국", "a_b-c's"]
    dice = random.Random(3)
    texts += ["".join(dice.choice("aB'sé \n\x1f.3<|>́ς") for _ in range(60)) for _ in range(200)]
    found, ends = packing.encoded(pa.array(texts), TOKENIZER, 1)
    for text, own in zip(texts, np.split(found, ends)):
        assert own.tolist() == [*ids(text), 1], repr(text)


@needs_tokenizer
def test_packing_is_complete_and_tight(spark, prose, rng, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 40)
    rows = [(i, prose(rng.randint(0, 60))) for i in range(150)] + [(200, None), (201, ""), (202, prose(900)), (203, "same"), (203, "same")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as length", "2 as id").repartition(3)
    got = packing.pack(docs, TOKENIZER, capacity=256).collect()
    pieces, bins = {}, {}
    for r in got:
        pieces.setdefault(r.id, []).append(r)
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for key, text in rows[:-2]:
        own, at = ids(text or "") + [1], 0
        for k, r in enumerate(sorted(pieces[key], key=lambda r: r.piece)):
            part = own[at : at + 256]
            assert (r.piece, r.start, r.length, r.ids_crc32) == (k, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
            at += len(part)
        assert at == len(own)
    assert len(pieces[203]) == 2
    for places in bins.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert len(bins) <= -(-sum(r.length for r in got) // 256) + 2


@needs_tokenizer
def test_many_tiny_texts_end_up_in_one_sequence(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 40)
    docs = spark.createDataFrame([(i, None if i % 2 else "") for i in range(200)], "doc_id long, text string")
    got = packing.pack(docs, TOKENIZER, capacity=256).collect()
    assert sorted(r.offset for r in got) == list(range(200)) and len({r.sequence_id for r in got}) == 1


def test_crossover_keeps_every_item_once():
    dice = random.Random(5)
    lengths = [dice.randint(1, 60) for _ in range(200)]
    one = packing.best_fit(list(range(100)) + list(range(100, 200)), lengths, [], 100)
    two = packing.evolve(lengths, [], 4, 100)
    child = packing.crossover(one, two, lengths, 100, dice)
    assert sorted(i for b in child for i in b) == list(range(200)) and max(sum(lengths[i] for i in b) for b in child) <= 100
    assert len(two) <= len(one)
