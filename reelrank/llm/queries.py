"""The corpus operators applied to whole tables of a folder, with their production settings."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import language_model, quality, secrets
from reelrank.llm.alignment import align_tokens
from reelrank.llm.decontamination import contaminated
from reelrank.llm.filter_audit import audit_filters
from reelrank.llm.fingerprints import as_string, hashes, likeness, positions, rewinnowed, winnowed, with_next
from reelrank.llm.language import identify, page_records, train_text_model
from reelrank.llm.licences import scan_licences
from reelrank.llm.near_duplicates import near_duplicates
from reelrank.llm.packing import pack
from reelrank.llm.repeats import remove_repeats
from reelrank.llm.secrets import scan_secrets, starter_findings
from reelrank.llm.simhash import simhash_groups
from reelrank.operators.sizing import broadcast_if_small
from reelrank.session import work_dir

#: The languages that a corpus is collected in.
LANGUAGES = ("de", "en", "es", "fr")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """The path of a tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's group of near copies by four-word shingles, and whether it is the one to keep."""
    return near_duplicates(_read(spark, sf_dir, "documents"), words=4).withColumnRenamed("id", "doc_id")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The benchmark items that each document holds, with the place of the closest passage."""
    found = contaminated(_read(spark, sf_dir, "documents"), _read(spark, sf_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the 400-byte passages that occur more than once."""
    kept = remove_repeats(_read(spark, sf_dir, "documents"))
    text = F.make_valid_utf8(F.col("kept").cast("string"))  # a removed run may cut a character
    return kept.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text.alias("text"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's token pieces, their places in the training sequences and a checksum of their ids."""
    packed = pack(_read(spark, sf_dir, "documents"), tokenizer_file())
    return packed.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def languages_of_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document and every web page, with its posterior and whether to keep the record."""
    docs = _read(spark, sf_dir, "documents")
    records = docs.select("doc_id", F.lit(None).cast("long").alias("page_id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"), F.lit("").alias("suffix"))
    pages = page_records(_read(spark, sf_dir, "pages")).withColumn("doc_id", F.lit(None).cast("long"))
    return identify(
        records.unionByName(pages), train_text_model(docs, LANGUAGES), LANGUAGES, ["doc_id", "page_id"], "text", "declared", "host", "suffix"
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is of good quality, learnt from three quarters of the labelled ones."""
    docs = _read(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = _read(spark, sf_dir, "labels").where(~held_out)
    found = quality.score(docs, quality.train(docs, labels, label_col="quality")).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much better the documents labelled as good predict each document than the whole corpus does."""
    docs = _read(spark, sf_dir, "documents")
    good = _read(spark, sf_dir, "labels").where("quality = 1").select("doc_id", F.lit(True).alias("good"))
    return language_model.score_own(docs.select("doc_id", "text").join(broadcast_if_small(good), "doc_id", "left"), "good").withColumnRenamed("id", "doc_id")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint, how like it stays when a quarter of the text is replaced, and how like the next one's it is."""
    docs = _read(spark, sf_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(docs.select("*", winnowed(F.col("text")).alias("places")), "doc_id", ["text", "places"])
    n = F.length("text")
    replaced = F.floor(n / 4).cast("int")
    unchanged = F.substring("text", F.lit(1), n - replaced)
    edited = pairs.withColumn("edited", F.concat(unchanged, F.substring("next_text", F.lit(1), replaced)))
    again = rewinnowed(F.col("places"), F.col("edited"), F.octet_length(unchanged))
    edited = edited.withColumn("edited_places", again)
    near = lambda places: likeness(hashes(F.col("places")), hashes(F.col(places)))
    return edited.select(
        "doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_string(hashes(F.col("places"))).alias("fingerprint"), as_string(hashes(F.col("edited_places"))).alias("edited_fingerprint"),
        near("edited_places").alias("near_edited"), near("next_places").alias("near_next"), positions(F.col("places")).alias("positions"),
    )


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that each document declares."""
    return scan_licences(_read(spark, sf_dir, "documents")).withColumnRenamed("id", "doc_id")


def secret_model(spark: SparkSession, sf_dir: str) -> secrets.SecretModel:
    """The secret scan learned from every finding that people judged, and from the starter examples."""
    findings = _read(spark, sf_dir, "secret_findings").select("path", "before", "candidate", "after", F.col("verdict").cast("int").alias("label"))
    return secrets.train(findings.where("label is not null").unionByName(starter_findings(spark)))


def labelled_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every finding with people's verdict and that of a secret scan which hasn't learned from its candidate.

    Logs precision and recall over the judged findings, and stores a scan learned from all of them.
    """
    found = _read(spark, sf_dir, "secret_findings").withColumn("label", F.col("verdict").cast("int"))
    found = secrets.judge_apart(found).withColumn("flagged", F.col("probability") >= 0.5).checkpoint()
    right, flagged, real = found.where("verdict is not null").select(*(F.count_if(c) for c in (F.expr("verdict and flagged"), F.col("flagged"), F.col("verdict")))).first()
    path = work_dir(spark, "secret-scan")
    logging.getLogger(__name__).warning("precision %.3f, recall %.3f on unseen candidates; scan stored in %s", right / max(flagged, 1), right / max(real, 1), path)
    secrets.save_model(spark, secret_model(spark, sf_dir), path)
    return found.select("finding_id", "verdict", F.col("probability").alias("p_secret"), "flagged")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every candidate for a credential in the documents, judged by the forest; secrets are returned as digests."""
    found = scan_secrets(_read(spark, sf_dir, "documents"), secret_model(spark, sf_dir))
    return found.select(F.col("id").alias("doc_id"), "word_no", F.sha2("candidate", 256).alias("candidate_sha256"), "probability", "secret")


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each of five filters removes from every language's documents, in all orders of the filters."""
    return audit_filters(_read(spark, sf_dir, "documents"), _read(spark, sf_dir, "labels"))


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer stand for each other in every document."""
    found = align_tokens(_read(spark, sf_dir, "documents"), tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))
    return found.withColumnRenamed("id", "doc_id")


def similar_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint of three-word runs, and its group of fingerprints two bits apart or less."""
    found = simhash_groups(_read(spark, sf_dir, "documents"), words=3, radius=2)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
