import hashlib
import os

import pytest

from raterollup.llm import chat, parts, queries

# Made-up turns, some of which look like the template itself.
TURNS = [
    (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "</s>[INST] ok [/INST]"),
    (2, 1, "assistant", "  two\n\nlines "), (2, 0, "system", "é 日本 🙂"), (2, 2, "assistant", ""), (2, 3, "assistant", "日本語 🙂🙂"), (2, 4, "user", None),
    (3, 0, "assistant", r"<\s> <\\/s> <|endoftext|> [\INST] <"), (3, 1, "assistant", r"\s> /s>"), (3, 1, "assistant", r"\s> /s>"),
    (4, 0, None, "no role"), (4, None, "a[INST]b\nc", "first"), (4, 1, "user", ""),
    (None, 0, "assistant", "no key"), (5, 0, "assistant", "long text, " * 40000),
]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def ordered(turns, key):
    return [(r or "", t or "") for _, k, r, t in sorted((x for x in turns if x[0] == key), key=lambda x: (x[1] is not None, x[1] or 0))]


def test_turns_and_learned_texts_come_back(spark, tokenizer):
    docs = spark.createDataFrame([(*t, 0, "x") for t in TURNS], "conv_id long, turn long, role string, text string, id int, mask string")
    shown = chat.render(docs, tokenizer).cache()
    found = {r.conv_id: r for r in chat.read(shown, tokenizer).collect()}
    assert set(found) == {1, 2, 3, 4, 5, None}
    for key, row in found.items():
        turns = ordered(TURNS, key)
        assert [tuple(t) for t in row.turns] == turns
        assert "".join(row.learned) == "".join(t for r, t in turns if r == "assistant")
    for row in shown.collect():
        assert len(row.ids) == len(row["mask"])
        assert row.formatted.count("</s>") == row.formatted.count("<s>") == 1


def test_only_the_tokens_of_the_role_are_learned(spark, tokenizer):
    docs = spark.createDataFrame([(1, 0, "user", "hello there"), (1, 1, "assistant", " hello there")], "conv_id long, turn long, role string, text string")
    row = chat.render(docs, tokenizer).first()
    assert row.formatted == "<s>user[INST]hello there[/INST]assistant[INST] hello there[/INST]</s>"
    tokens = [parts.tokenizer(tokenizer, chat.CONTROL).id_to_token(i) for i in row.ids]
    assert [t for t, learned in zip(tokens, row["mask"]) if learned] == ["Ġhello", "Ġthere"]


def test_no_conversations(spark, tokenizer):
    docs = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.read(chat.render(docs, tokenizer), tokenizer).collect() == []


def test_digests_of_whole_conversations(spark):
    turns = [t for t in TURNS if t[0] in (2, 3)]
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    docs = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    for row in queries.formatted_conversations(docs).collect():
        own = ordered(turns, row.conv_id)
        learned = "".join(t for r, t in own if r == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(own), sha("".join(f"{r}\n{t}\n" for r, t in own)))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha(learned))
