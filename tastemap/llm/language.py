"""Language identification by compression with one dictionary per language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemap.llm.tokens import pieces

UNDETERMINED = "und"
LEVEL = 9
PIECE_BYTES = 4096
RANKING_PARTS = 16


def language_dictionaries(labelled: DataFrame, *, text: str = "text", lang: str = "lang",
                          documents_per_language: int = 150) -> dict[str, bytes]:
    """Raw dictionary content for every language among the labelled rows.

    The sample is bounded: per language, the ``documents_per_language`` distinct texts
    of smallest hash, each of them whole.  Copies of a text count once.  Rows without
    text or language teach nothing.
    """
    texts = (labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
             .withColumn("hash", F.xxhash64("text")))
    # Hashes are ranked first, so only the texts of the sample move.  They are ranked in
    # parts before they are ranked by language, so no task sees all of a language.
    chosen = texts.select("lang", "hash").distinct().withColumn("part", F.pmod("hash", F.lit(RANKING_PARTS)))
    for group in (["lang", "part"], ["lang"]):
        chosen = (chosen.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy("hash")))
                  .where(F.col("rank") <= documents_per_language))
    chosen = chosen.drop("part")
    sample = (texts.join(F.broadcast(chosen), ["lang", "hash"]).groupBy("lang", "rank").agg(F.min("text").alias("text"))
              .orderBy("lang", "rank").collect())
    content: dict[str, list[str]] = {}
    for row in sample:
        content.setdefault(row["lang"], []).append(row["text"])
    return {name: "\n".join(texts).lower().encode() for name, texts in content.items()}


def compressors(dictionaries: dict[str, bytes]) -> dict[str, zstandard.ZstdCompressor]:
    found = {}
    for name, content in dictionaries.items():
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=LEVEL)
        found[name] = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=False, write_content_size=False)
    return found


def encoded_sizes(text: bytes, coders: list[zstandard.ZstdCompressor]) -> np.ndarray:
    """Bytes that each language's dictionary needs for the whole text.

    The text is encoded in short pieces, so the dictionary, not the text before,
    is what each piece is compared with.
    """
    sizes = np.zeros(len(coders))
    for piece in pieces(text, PIECE_BYTES):
        sizes += [len(coder.compress(piece)) for coder in coders]
    return sizes


def language_column(text: Column, dictionaries: dict[str, bytes], min_margin: float = 0.01) -> Column:
    """A struct of each text's predicted language and score; see ``identify_languages``."""
    names = sorted(dictionaries)

    def predict(value: str | None, coders: list[zstandard.ZstdCompressor]) -> tuple[str, float]:
        if not coders or value is None or not any(map(str.isalpha, value)):
            return UNDETERMINED, 0.0
        if len(coders) == 1:
            return names[0], 1.0
        sizes = encoded_sizes(value.lower().encode(), coders)
        best = int(np.argmin(sizes))
        margin = np.partition(sizes, 1)[1] / sizes[best] - 1
        return names[best], float(margin / (margin + min_margin))

    @F.pandas_udf("lang_pred string, score double")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        by_name = compressors(dictionaries)
        coders = [by_name[name] for name in names]
        for texts in batches:
            yield pd.DataFrame([predict(value, coders) for value in texts], columns=["lang_pred", "score"])

    return classify(text)


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], *, doc_id: str = "doc_id",
                       text: str = "text", min_margin: float = 0.01) -> DataFrame:
    """Predict each text's language as the dictionary that encodes it smallest.

    The margin is the share of bytes that the best dictionary saves against the
    second best; case doesn't count.  ``score`` grows with it, from 0 to 1, and is
    0.5 at ``min_margin``; ``accepted`` is false for narrower margins.  Texts that
    are null or have no letter are ``und`` with score 0 and not accepted, as is
    every text if there are no dictionaries.  With a single dictionary every text
    with a letter gets its language and score 1.  One row is returned per input row.
    """
    found = docs.select(F.col(doc_id).alias("doc_id"),
                        language_column(F.col(text), dictionaries, min_margin).alias("found"))
    return found.select("doc_id", "found.*").withColumn("accepted", F.col("score") >= 0.5)


def keep_identified_documents(docs: DataFrame, dictionaries: dict[str, bytes], *, text: str = "text",
                              min_margin: float = 0.01) -> DataFrame:
    """The rows of ``docs``, all columns, whose language is identified beyond the margin.

    Texts that are null, empty or without a letter have no language and go.  Repeated
    rows are judged alike.  An empty table stays empty.
    """
    return docs.where(language_column(F.col(text), dictionaries, min_margin)["score"] >= 0.5)
