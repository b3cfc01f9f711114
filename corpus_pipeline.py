"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes the session, the documents that the stage before it left and
the folder of the raw tables. All but the last return documents with the
columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.llm.mixing import mix, word_count
from draftwise.llm.quality import quality, train_quality
from draftwise.llm.secrets import mask_secrets
from draftwise.llm.simhash import drop_near_duplicates
from draftwise.llm.tokens import encode_texts
from draftwise.session import fresh_folder
from draftwise.sources.tables import table_path


def sound_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Only documents that the quality classifier accepts."""
    return docs.where(quality(F.col("text"), train_quality(docs)) >= 0.3)


def different_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs, width=4, max_distance=4)


def masked_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets masked and their lengths corrected."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the target mix of sources, in random order; a document may come up to three times or not at all."""
    whole = docs.select(F.struct("*").alias("document"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix(whole, "size").select("document.*")


def encoded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document in place of its text."""
    return (encode_texts(docs.select("doc_id", "lang", "source", "text"), keep_text=False)
            .withColumn("n_tokens", F.size("ids").cast("long")))


STAGES = [
    ("quality", sound_documents),
    ("near_duplicates", different_documents),
    ("secrets", masked_documents),
    ("mix", mixed_documents),
    ("tokens", encoded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each result is stored as Parquet before the next stage reads it."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = fresh_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
