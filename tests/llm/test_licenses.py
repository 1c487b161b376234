import re

import pytest

from raterollup.llm import licenses, wordings
from raterollup.llm.queries import license_summary


def test_markup(spark):
    automaton = licenses.Automaton("a b [c [d]] {1-2} e")

    def accepts(text):
        words = text.split()
        return automaton.match(lambda k: words[k], 0, len(words)) == len(words)

    yes = ["a b x e", "a b x y e", "a b c x e", "a b c d x y e"]
    no = ["a b e", "a b x y z e", "a b c d c d x e", "b x e", "a b x"]
    assert all(map(accepts, yes)) and not any(map(accepts, no))
    with pytest.raises(ValueError):
        licenses.Automaton("[a] b c")


def test_phrases_against_plain_search(spark, rng):
    vocabulary = "under the mit license apache version 2 cc by nc GNU x é".split()
    rows = [(i, "".join(rng.choice(vocabulary) + rng.choice([" ", "-", "\n", ". "]) for _ in range(rng.randint(0, 400)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "Under the MIT-License!"), (102, "Under the MIT-License!"), (103, "under the mit"), (104, "license " * 50_000 + "CC BY NC")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "'x' as matches")
    got = sorted(license_summary(licenses.scan(docs)).drop("matches").collect(), key=lambda r: r.doc_id)
    assert len(got) == len(rows)
    for r, (key, text) in zip(got, rows):
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
        found = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.encode().split()]
        assert (r.doc_id, r.n_words, r.n_base) == (key, len(words), len(found))
        assert (r.first_word, r.last_word) == ((min(found)[0], max(found)[0]) if found else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in found}))
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",") + [""]) and 0 <= r.score <= 1


def written(template, optional):
    """A text that the template stands for, with or without what may be left out."""
    filled = re.sub(r"\{(\d+)-\d+\}", lambda m: "Some " * int(m[1]), template)
    while "[" in filled:
        filled = re.sub(r"\[([^\[\]]*)\]", r"\1" if optional else " ", filled)
    return filled


def test_whole_texts_allow_marked_changes_only(spark):
    rows = []
    for label, template in wordings.TEXTS.items():
        whole = written(template, True)
        fixed = re.sub(r"\[[^\[\]]*\]|\{[^}]*\}", " ", template).split()
        word = max(filter(str.isalpha, fixed[len(fixed) // 2 :]), key=len)  # a long mandatory word of the second half
        rows += [(f"{label} whole", f"Copyright 2001 A. Body\n{whole}\nmore"), (f"{label} changed", written(template, False).upper())]
        rows.append((f"{label} broken", (" " + " ".join(whole.split()) + " ").replace(f" {word} ", " otherwise ")))
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    found = {r.doc_id: {m.label for m in r.matches if m.last - m.first > 20} for r in licenses.scan(docs).collect()}
    assert len(wordings.TEXTS) >= 15
    for label in wordings.TEXTS:
        assert label in found[f"{label} whole"] and label in found[f"{label} changed"], label
        assert label not in found[f"{label} broken"], label


@pytest.mark.parametrize("text, label", [
    ("Creative Commons Attribution 4.0 International License", "cc-by"), ("SPDX-License-Identifier: MIT", "mit"), ("GNU General Public License v3.0", "gpl-3"),
    ("Creative Commons Attribution-ShareAlike 3.0 Unported", "cc-by-sa"), ("Creative Commons Attribution License", "cc-by"),
    ("the GNU Lesser General Public License, version 2.1", "lgpl-2"), ("Creative Commons is an organisation", ""), ("GNU General Public License", ""),
])
def test_common_names(spark, text, label):
    assert license_summary(licenses.scan(spark.createDataFrame([(1, text)], "doc_id long, text string"))).first().labels == label


def test_templates(spark):
    texts = ["licensed under the GNU General Public License, version 3.", "GNU General Public License as published by the Free Software Foundation, version 2", "GNU General Public License, some version 3"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.labels for r in license_summary(licenses.scan(docs)).orderBy("doc_id").collect()] == ["gpl-3", "gpl-2", ""]
    assert license_summary(licenses.scan(docs.limit(0))).count() == 0
