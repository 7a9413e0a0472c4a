"""Documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, root)`` and returns what the next one reads:
the columns of ``documents``, and in the end the packed pieces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm.frames import StoredSteps, stored
from vigia.llm.language import document_evidence, identify_languages, learn_languages
from vigia.llm.mixing import mix_sources
from vigia.llm.near_duplicates import near_duplicate_classes
from vigia.llm.packing import pack_documents
from vigia.llm.passages import remove_repeated_passages


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language can be told.

    Those without letters go, null and empty texts among them; equal rows stay or go together.
    """
    steps = StoredSteps(spark)
    # All that a document is judged by names it, so that no numbered copy of the texts is needed.
    content = F.to_json(F.struct(F.sha2("text", 256).alias("text"), "lang", "source"))
    words = learn_languages(docs.withColumn("doc_id", F.monotonically_increasing_id()))
    judged = identify_languages(document_evidence(docs.withColumn("doc_id", content)), words)
    rejected = steps.next(judged.where("not accepted").select(F.col("doc_id").alias("content")).distinct(), "rejected")
    return docs.withColumn("content", content).join(rejected, "content", "left_anti").select(*docs.columns)


def one_of_each_class(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first of each class of near-duplicate documents.

    Of equal rows one stays, with or without an id. Texts without words are in no class and stay.
    """
    # Stored numbers tell apart repeated rows and rows without an id.
    rows = stored(docs.withColumn("row", F.monotonically_increasing_id()), "numbered")
    steps = StoredSteps(spark)
    classes = near_duplicate_classes(rows.withColumn("doc_id", F.col("row")).drop("row"))
    copies = steps.next(classes.where("class_id != doc_id").select(F.col("doc_id").alias("row")), "copies")
    return rows.join(copies, "row", "left_anti").select(*docs.columns)


def first_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those left without words go.

    Documents that had no words stay as they are, and so do passages repeated within one id.
    """
    cleaned = remove_repeated_passages(docs).where("n_removed < n_words or n_words = 0")
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def weighted_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mixed = mix_sources(docs).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every piece of every document with its place in the training sequences."""
    return pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each_class),
    ("repeated-passage removal", first_passages),
    ("source mixing", weighted_sources),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a folder of tables; each result is stored before the next reads it."""
    docs, steps = spark.read.parquet(f"{root}/documents.parquet"), StoredSteps(spark)
    for name, stage in STAGES:
        docs = steps.next(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
