"""Turn raw documents into training tokens: drop poor texts and near copies,
remove secrets, mix the sources and encode the mix.

Each stage takes ``(spark, docs, folder)``. All but the last return the columns
of ``docs``, so stages can be run, stored and repeated one at a time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.llm.bpe import encode_and_decode
from nimbus.llm.mixing import mixed_documents
from nimbus.llm.near_dedup import drop_near_duplicates
from nimbus.llm.quality_model import keep_good_texts, train_quality_model
from nimbus.llm.queries import held_out, table, vocabulary_file
from nimbus.llm.secret_scan import redact_secrets
from nimbus.llm.tables import RunTables


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the quality classifier does not reject."""
    labelled = table(spark, folder, "documents")
    return keep_good_texts(docs, train_quality_model(labelled, table(spark, folder, "labels"), usable=~held_out()))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, on five-word shingles."""
    return drop_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets by a mark and bring the text lengths up to date."""
    length = F.when(F.col("text").isNotNull(), F.length("text")).otherwise(F.col("n_chars"))
    return redact_secrets(docs).withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source as often and as far as its weight asks for."""
    return mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text in the mix, and the text they decode to."""
    return encode_and_decode(docs, vocabulary_file())


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", one_of_each),
    ("secrets", without_secrets),
    ("source mix", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each stored before the next."""
    tables = RunTables(spark, "corpus-pipeline")
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        done = tables.write(stage(spark, docs, folder), name.replace(" ", "-"))
        tables.drop(docs)
        docs = done
    return docs
