"""Turns a table of raw documents into packed training windows.

Stages run in order; each gets what the one before it kept:

1. language: missing languages are filled in; documents without any language are dropped.
2. near duplicates: of each group of near-identical documents one stays.
3. repeated passages: passages of 50 words and more are cut where an earlier document has them.
4. secrets: credentials are masked.
5. packing: texts are tokenized and packed into windows of at most 2,048 tokens.

All but the last return the columns of ``documents``, with ``n_chars`` kept in step with the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltstar.llm.language_id import UNKNOWN, identify_language, train_language_model
from voltstar.llm.near_dedup import group_near_duplicates
from voltstar.llm.packing import pack_documents
from voltstar.llm.passage_dedup import remove_repeated_passages
from voltstar.llm.secret_scan import mask_documents
from voltstar.llm.vocabularies import tokenizer_path
from voltstar.session import fresh_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give documents without a ``lang`` the one their text is in, and drop those without letters.

    The model learns from the labels of the documents at hand; labels that are there stay. A low
    score is no reason to drop a document: short and mixed texts have it too. Without any label
    no language is known, and all documents stay as they are, as they do in an empty table. Rows
    that repeat an id are judged one by one.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs
    found = identify_language(docs, model, carry=docs.columns).where(F.col("lang_pred") != UNKNOWN)
    filled = {"lang": F.coalesce("carried.lang", "lang_pred")}
    return found.select(*(filled.get(c, F.col(f"carried.`{c}`")).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares four fifths of its
    five-word runs."""
    dropped = group_near_duplicates(docs, shingle=5, percent=80).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents with nothing left are dropped."""
    # The text comes back as ``kept``, white space included, and needn't travel a second time.
    missing = "text is null"
    carry = [*(c for c in docs.columns if c != "text"), missing]
    kept = remove_repeated_passages(docs.withColumn(missing, F.col("text").isNull()), layout=True, carry=carry)
    rows = kept.where("n_removed = 0 OR n_removed < n_words")
    return _with_text(rows, F.when(~F.col(f"carried.`{missing}`"), F.col("kept")), docs.columns, "carried.")


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by a mark; all documents stay."""
    return _with_text(mask_documents(docs), F.col("text"), docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents and their places in the training windows."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=1, context=2048)


def _with_text(rows: DataFrame, text: Column, columns: list[str], source: str = "") -> DataFrame:
    """The given columns with a new text and its length; other columns come from ``source``."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.select(*(new.get(c, F.col(f"{source}`{c}`")).alias(c) for c in columns))


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("repeated-passages", cut_repeated_passages),
    ("secrets", mask_credentials),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder, each stored and read again."""
    folder = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
