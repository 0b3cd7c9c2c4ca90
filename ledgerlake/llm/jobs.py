"""The operators applied to whole tables of a folder: each job takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import balanced_packing, capture_index, exact_dedup, licence_scan, neighbours, packing, passages, secret_scan, simhash, source_mixing, toxicity
from ledgerlake.session import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its archive holds it, found through the capture index."""
    pages, archives = _table(spark, folder, "pages"), run_folder(spark, "archives")
    capture_index.write_archives(pages, archives)
    capture_index.build_index(spark, archives)
    return (capture_index.find_captures(spark, archives, pages, payloads=False)
            .select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def licence_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licence names and passages, and how sure it carries a licence."""
    found = licence_scan.find_licences(_table(spark, folder, "documents"))
    labels = lambda *parts: F.array_join(F.array_sort(F.array_distinct(F.concat(*(F.col(f"{part}.label") for part in parts)))), ",")
    return found.select(
        "doc_id", "n_words", F.size("names").cast("long").alias("n_base"), F.array_min("names.first_word").alias("first_word"),
        F.array_max("names.first_word").alias("last_word"), labels("names").alias("base_labels"), labels("names", "spans").alias("labels"),
        F.when(F.size("names") > 0, 1.0).otherwise(F.coalesce(F.array_max("spans.share"), F.lit(0.0))).alias("score"), "spans")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest document near it."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, by a model that never saw the fifth of them held out."""
    docs = _table(spark, folder, "documents")
    held_out = lambda doc_id: F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels").where(~held_out("doc_id")))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted", "passages")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def balanced_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in full sequences of about equal training cost."""
    return balanced_packing.pack_balanced(_table(spark, folder, "documents"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of fifty words or more that stand in two documents."""
    return passages.shared_passages(_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets, with a digest of those of the three basic kinds."""
    basic = ("assign", "access", "hex")
    found = secret_scan.find_secrets(_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda secret: secret["kind"] == kind)).cast("long")
    joined = lambda secrets: F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda secret: secret["kind"].isin(*basic))
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in basic), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The words of every document that the mix of sources takes."""
    return (source_mixing.mix_copies(_table(spark, folder, "documents"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"))
