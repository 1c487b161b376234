import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from raterollup.llm import align, parts
from raterollup.llm.perfect import PerfectHash


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


ODD = [None, "", " ", "a", "  two  spaces\n\nand lines\t", "é 日本語 🙂 ß", "x <|endoftext|> </s> <s>", "a ▁ b", "no\x00 zero", "it's 12,345.67 o'clock", "a b   c", "a\r\nb\x85c", "Ωmega и кириллица да", "a\nb\n\nc \n d.e(f)'s \"g\",h 'tis a'b", "naïve×œuvre÷été.\né,è", "1.2,3;4\n5", "...a..b\n", "ends "]


def brute(texts, one, two):
    """Each text encoded whole, and every pair of tokens compared."""
    first, model = parts.tokenizer(one), align._pieces(two)[0]
    words = parts.byte_level(one), align._pieces(two)[1]
    spelled = lambda v, i: v.spell(np.array([i])).tobytes()
    rows, counts = [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        tokens = [first.encode(" " + text, add_special_tokens=False).ids, model.encode(text)] if text else [[], []]
        if any(b"".join(spelled(v, i) for i in ids) != whole for v, ids in zip(words, tokens)):
            tokens = [[], []]
        spans = [[], []]
        for v, ids, own in zip(words, tokens, spans):
            at = 0
            for i in ids:
                own.append((at, at := at + len(spelled(v, i)), i))
        links = [(a, b) for s, e, a in spans[0] for t, f, b in spans[1] if s < f and t < e]
        ends = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = ["|".join(",".join(str(i) for s, e, i in own if low <= s and e <= high) for own in spans) for low, high in zip([0, *ends], ends)]
        counts.update(set(links))
        rows.append((len(tokens[0]), len(tokens[1]), groups, links))
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    digest = lambda groups: hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
    return [(n, m, len(g), len(links), sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links), digest(g)) for n, m, g, links in rows]


@pytest.mark.parametrize("most", [1 << 22, 40])
def test_equals_a_comparison_of_all_tokens(spark, files, prose, most):
    texts = [*ODD, *(prose(n) for n in (3, 40, 200)), prose(30).title(), "same text", "same text", "same " * 50]
    docs = spark.createDataFrame([(k if k != 3 else None, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, row int")
    found = {r.doc_id: tuple(r)[1:] for r in align.align(docs, *files, most=most).collect()}
    assert found == {k if k != 3 else None: row for k, row in enumerate(brute(texts, *files))}


def test_a_long_text_without_spaces_and_an_empty_table(spark, files):
    docs = spark.createDataFrame([(1, "ab" * 50_000)], "doc_id long, text string")
    row = align.align(docs, *files).first()
    assert row.n_a > 0 and row.n_links >= row.n_b
    assert align.align(docs.limit(0), *files).collect() == []


def test_counting_pairs_writes_no_groups(files, monkeypatch):
    calls, shown = [], align._shown
    monkeypatch.setattr(align, "_shown", lambda *names: calls.append(names) or shown(*names))
    found = align.aligned(pa.array(["same text"]), *files)
    pairs, docs = align.linked(found)
    assert len(pairs) == found.counts["n_links"].sum() and set(docs) == {1} and not calls
    text = "".join(align.grouped(found, *files))
    assert calls and text.count(";") == text.count("|") == found.counts["n_groups"].sum()


def test_parts_join_to_the_text(prose):
    texts = [*ODD, prose(100)]
    found = parts.split(pa.array(texts))
    joined = ["".join(found.texts()[k] for k in found.which[i:j]) for i, j in zip(found.first, found.first[1:])]
    assert joined == [" " + (t or "") for t in texts]
    assert parts.split(pa.array([], pa.string())).texts() == []


@pytest.mark.parametrize("n", [0, 1, 2, 63, 5000])
def test_perfect_hash_numbers_known_keys_and_survives_others(n):
    keys = np.random.default_rng(1).integers(0, 1 << 63, n).astype(np.uint64)
    index = PerfectHash(keys)
    assert sorted(index.of(keys)) == list(range(n))
    others = index.of(keys + np.uint64(1))
    assert ((others >= -1) & (others < max(1, n))).all()
