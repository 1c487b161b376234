"""Language identification by compression.

A text is encoded with one zstandard raw-content dictionary per language; the
language whose dictionary gives the smallest result is chosen. The choice is
rejected when the runner-up is nearly as small. Letter case is ignored. Long texts are
encoded in pieces, each with the dictionary anew, so that what the right dictionary
saves grows with the text.

Defined results: a null text, or one without any letter, is ``und`` with score 0
and rejected; of languages that compress equally well the one learned from most
texts is chosen; with no learned language everything is ``und``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
import pyspark.sql.functions as F
import zstandard
from pyspark.sql import Column, DataFrame, Window

UNDETERMINED = "und"
#: Bytes of text encoded at a time.
PIECE_BYTES = 1 << 14
RESULT = "lang_pred string, score double, accepted boolean"


def learn(docs: DataFrame, text: str = "text", lang: str = "lang", texts_per_language: int = 400, dictionary_bytes: int = 1 << 16) -> dict[str, bytes]:
    """A dictionary per language: the start of up to ``texts_per_language`` texts, ``dictionary_bytes`` in all.

    The texts are those with the smallest hashes, so the choice doesn't depend on
    the order of rows. Texts with the same start are taken once. Both bounds hold at any input size; what reaches the Spark
    driver is at most four dictionaries' worth per language. The most frequent
    language comes first in the result.
    """
    share = max(1, dictionary_bytes // texts_per_language) * 4
    known = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and length(text) > 0")
    starts = known.select("lang", F.substring("text", 1, share).alias("text")).withColumn("hash", F.xxhash64("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    chosen = starts.select("lang", "hash").distinct().withColumn("place", place).where(F.col("place") <= texts_per_language)
    sample = starts.join(F.broadcast(chosen), ["lang", "hash"]).groupBy("lang", "place").agg(F.min("text").alias("text"))
    counts = {row.lang: row["count"] for row in known.groupBy("lang").count().collect()}
    found: dict[str, list[bytes]] = {}
    for row in sample.orderBy("lang", "place").collect():
        found.setdefault(row.lang, []).append(row.text.lower().encode("utf-8", "replace"))
    return {name: b"\n".join(texts)[:dictionary_bytes] for name, texts in sorted(found.items(), key=lambda x: (-counts[x[0]], x[0]))}


def identify(text: Column, dictionaries: dict[str, bytes], margin: float = 0.005, level: int = 6) -> Column:
    """A struct of the predicted language, its score (0 to 1) and whether it is accepted.

    ``margin`` is the least share by which the runner-up's result must be larger.
    The score is the language's weight if each bit saved doubles it.
    """
    names = list(dictionaries)

    @F.pandas_udf(RESULT)
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoders = []
        for name in names:
            content = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=level)
            encoders.append(zstandard.ZstdCompressor(dict_data=content, write_content_size=False, write_dict_id=False))

        def one(value: str | None) -> tuple[str, float, bool]:
            if not value or not encoders or not any(map(str.isalpha, value)):
                return UNDETERMINED, 0.0, False
            raw = value.lower().encode("utf-8", "replace")
            pieces = [raw[at : at + PIECE_BYTES] for at in range(0, len(raw), PIECE_BYTES)]
            sizes = [sum(len(encoder.compress(piece)) for piece in pieces) for encoder in encoders]
            least = min(sizes)
            best = sizes.index(least)
            score = 1 / sum(2.0 ** max(-1000, 8 * (least - size)) for size in sizes)
            rest = min((size for k, size in enumerate(sizes) if k != best), default=math.inf)
            return names[best], score, rest > least * (1 + margin)

        for batch in batches:
            yield pd.DataFrame([one(value) for value in batch], columns=["lang_pred", "score", "accepted"])

    return classify(text)
