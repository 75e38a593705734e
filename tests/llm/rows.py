"""Rows that the tests build; all texts are made up."""

import random

from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType

DOCUMENTS = StructType().add("doc_id", LongType()).add("text", StringType()).add("lang", StringType()).add("source", StringType()).add("n_chars", LongType())
# Columns whose names operators use themselves.
CLASHING = StructType().add("doc_id", LongType()).add("text", StringType()).add("id", StringType()).add("n_words", StringType()).add("version", LongType())
VECTORS = StructType().add("vec_id", LongType()).add("embedding", ArrayType(DoubleType())).add("id", StringType())

ODD_TEXTS = ["", " ", "a", "  two  words ", "\t\n", "é ç 中文 \U0001f600 ok.", "end. ", "x" * 3000, "<|endoftext|> plain", "▁ low ▁", "It's 12,5!? now\r\n\r\nyes", None]


def prose(seed: int, n: int, words: int = 3000) -> str:
    """``n`` words, of ``words`` different ones."""
    pick = random.Random(seed)
    return " ".join(f"{'bcdfghklmn'[w % 10]}{'aeiou'[w % 5]}{'rstvz'[w // 10 % 5]}{w}" for w in (pick.randrange(words) for _ in range(n)))


def documents(spark, texts, langs=None):
    langs = langs or [None] * len(texts)
    return spark.createDataFrame([(i, t, lang, "made up", len(t or "")) for i, (t, lang) in enumerate(zip(texts, langs))], DOCUMENTS)


def clashing(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", 7) for i, t in enumerate(texts)], CLASHING)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)
