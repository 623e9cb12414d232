"""From collected documents to packed training sequences, in five stages.

Every stage but the last returns the columns of the documents table; `run` writes each stage's result
as Parquet below the session's shared work folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import secrets
from reelrank.llm.decontamination import contaminated
from reelrank.llm.language import identify, train_text_model
from reelrank.llm.near_duplicates import near_duplicates
from reelrank.llm.packing import pack
from reelrank.llm.queries import LANGUAGES, secret_model, tokenizer_file
from reelrank.session import work_dir


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are in none of the corpus's languages."""
    found = identify(
        docs.withColumn("suffix", F.lit("")), train_text_model(docs, LANGUAGES), LANGUAGES, ["doc_id"], "text", "lang", "source", "suffix"
    )
    return _without(docs, found.where("not accepted"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return _without(docs, near_duplicates(docs).where("not kept").withColumnRenamed("id", "doc_id"))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    found = contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(docs, found.withColumnRenamed("id", "doc_id").distinct())


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks credentials in the texts."""
    found = secrets.scan_secrets(docs, secret_model(spark, sf_dir))
    return secrets.redact(docs, found).withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token sequences."""
    return pack(docs, tokenizer_file()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents table in a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    root = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
