"""Each operator of this package over its whole table, with production parameters.

The functions take a session and the folder that holds the Parquet tables, and reduce an
operator's full output (ids, spans, files) to counts and checksums per row where it is large.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltstar.llm.centroid_clusters import cluster_vectors
from voltstar.llm.language_id import identify_language, train_language_model
from voltstar.llm.near_dedup import group_near_duplicates
from voltstar.llm.packing import pack_documents
from voltstar.llm.passage_dedup import remove_repeated_passages
from voltstar.llm.piece_spans import decode_pieces, encode_pieces
from voltstar.llm.secret_scan import scan_secrets
from voltstar.llm.sliced_search import search_exactly
from voltstar.llm.token_counts import count_tokens
from voltstar.llm.token_files import read_token_files, write_token_files
from voltstar.llm.vector_codes import encode_vectors, fit_codebooks
from voltstar.llm.vector_dedup import group_near_vectors
from voltstar.llm.vector_search import search_vectors
from voltstar.llm.vocabularies import tokenizer_path
from voltstar.session import fresh_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document against a context of 1,024."""
    return count_tokens(_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), limit=1024)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to pieces with source spans and decoded again, as checksums."""
    model = tokenizer_path("piece_bpe_32k.model")
    decoded = decode_pieces(encode_pieces(_table(spark, data_dir, "documents"), model), model)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' ids written to Arrow files in the shared folder, then read back."""
    folder = fresh_dir(spark, "token-files")
    write_token_files(_table(spark, data_dir, "documents"), folder, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, folder)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into windows of at most 2,048 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=1, context=2048)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, by a model that never saw a fifth of the documents."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = train_language_model(docs.where(~held_out))
    return identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the three basic kinds and all spans."""
    found = scan_secrets(_table(spark, data_dir, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(joined(of("assign", "access", "hex")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 words and more that earlier documents have."""
    kept = remove_repeated_passages(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return group_near_duplicates(_table(spark, data_dir, "documents"), shingle=2, percent=80)


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return group_near_vectors(_table(spark, data_dir, "embeddings"), cosine=0.95)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    vectors = _table(spark, data_dir, "embeddings")
    return search_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as 16 codebook entries, with its error and that of all with its label."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    codebooks = fit_codebooks(vectors, parts=16, entries=64, rounds=2, scale=256)
    folder = fresh_dir(spark, "vector-codes")
    encode_vectors(vectors, codebooks, scale=256).write.parquet(f"{folder}/codes")
    codes = spark.read.parquet(f"{folder}/codes")
    # Stored first, so that a frequent label's rows can be split in the join.
    codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")).write.parquet(f"{folder}/labels")
    labels = spark.read.parquet(f"{folder}/labels")
    digits = F.concat_ws("", F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0")))
    books = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", digits.alias("code"), "error", "label_error", F.lit(books).alias("codebooks_sha256"))


def largest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth embedding with all others, in whole numbers."""
    vectors = _table(spark, data_dir, "embeddings")
    return search_exactly(vectors, vectors.where("vec_id % 20 = 0"), k=20, scale=64)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings of 64 numbers in 16 clusters, with the squared distances summed up."""
    found = cluster_vectors(_table(spark, data_dir, "embeddings"), k=16, rounds=3, scale=64, seed=1, size=64)
    sums = {r["cluster"]: int(r["inertia"]) for r in found.rows.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids]
    clusters = spark.createDataFrame([(c, n, sum(sums.values()), hashes[c]) for c, n in sums.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.rows.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
