"""The corpus jobs over one folder of tables, each ``(spark, folder) -> DataFrame``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nimbus.llm.bpe import encode_and_decode
from nimbus.llm.centroid_clusters import cluster_vectors
from nimbus.llm.embedding_dedup import near_duplicate_vectors
from nimbus.llm.html_text import main_texts
from nimbus.llm.mixing import mix_sources
from nimbus.llm.near_dedup import near_duplicates
from nimbus.llm.quality_model import score_quality, train_quality_model
from nimbus.llm.quality_rules import apply_quality_rules
from nimbus.llm.ring_shards import shard_documents
from nimbus.llm.secret_scan import KINDS, scan_secrets
from nimbus.llm.tables import RunTables
from nimbus.llm.token_files import read_token_index, token_checksums, write_token_files
from nimbus.llm.warc import read_archives, write_archives


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary_file() -> str:
    """The vocabulary of the token jobs, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies, on two-word shingles."""
    return near_duplicates(table(spark, folder, "documents"), width=2)


def rule_checked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures, and whether the quality rules keep it."""
    return apply_quality_rules(table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its links and its group of near copies."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of all documents, from whose labels the classifier never learns."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(3)) == 1


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, by a model of two thirds of the labels."""
    docs = table(spark, folder, "documents")
    model = train_quality_model(docs, table(spark, folder, "labels"), usable=~held_out())
    return score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                             (F.col("score") >= 0.5).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and list the records read back."""
    path = RunTables(spark, "web-archive").path("archives")
    write_archives(table(spark, folder, "pages"), path)
    return read_archives(spark, path, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 16 shards whose row counts differ by one at most."""
    placed = shard_documents(table(spark, folder, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "home_shard")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a weighted mix of sources takes."""
    return mix_sources(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' tokens to files and check them as read back."""
    path = RunTables(spark, "token-files").path("tokens")
    write_token_files(table(spark, folder, "documents"), path, vocabulary_file(), end_id=2)
    return token_checksums(read_token_index(spark, path)).withColumnRenamed("id", "doc_id")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of their decoded text."""
    coded = encode_and_decode(table(spark, folder, "documents"), vocabulary_file())
    return coded.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join("token_ids", " ").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def _listed(spans: Column) -> Column:
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def documents_with_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the places of its secrets and their number by kind."""
    found = scan_secrets(table(spark, folder, "documents"))
    of_kind = lambda k: F.size(F.filter("secrets", lambda s: s["kind"] == KINDS.index(k))).cast("bigint").alias(f"n_{k}")
    known = F.filter("secrets", lambda s: s["kind"] != KINDS.index("random"))
    return found.select("doc_id", of_kind("assign"), of_kind("access"), of_kind("hex"),
                        F.sha2(_listed(known).cast("binary"), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"),
                        of_kind("random"))


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster, its distance to the centroid, and how tight
    that cluster and all clusters are."""
    assigned, centroids = cluster_vectors(table(spark, folder, "embeddings"))
    # One row for each cluster from here on.
    tight = (assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
             .withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy())))
    digests = centroids.select("cluster", F.sha2(F.array_join("centroid", ",").cast("binary"), 256).alias("centroid_sha256"))
    return assigned.join(F.broadcast(tight.join(digests, "cluster")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_texts(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
