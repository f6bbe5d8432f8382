"""The corpus jobs over a data folder: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm.curve_packing import pack_along_curve
from tastemap.llm.language import identify_languages, language_dictionaries
from tastemap.llm.length_histogram import length_histogram
from tastemap.llm.mixing import mix_sources
from tastemap.llm.quality_classifier import learn_quality, score_quality
from tastemap.llm.quality_rules import assess_quality
from tastemap.llm.simhash import near_duplicates
from tastemap.llm.storage import stored
from tastemap.llm.token_alignment import align_tokenizers, weigh_links
from tastemap.llm.token_files import read_token_files, write_token_files
from tastemap.llm.toxicity import learn_toxicity, score_toxicity
from tastemap.llm.vector_duplicates import near_duplicate_vectors
from tastemap.session import job_dir
from tastemap.sources.tables import read_table


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into 2048-token sequences, one row per piece with its checksum."""
    pieces = pack_along_curve(read_table(spark, data_dir, "documents"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document counts and token totals for every encoded length."""
    return length_histogram(read_table(spark, data_dir, "documents"))


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and report what reading them back gives."""
    path = job_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path)
    return read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by four-word SimHash fingerprints at most four bits apart."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)


def in_fold(parts: int, fold: int):
    """Whether a document's id falls into one of several equal folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == fold


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from the dictionaries."""
    docs = read_table(spark, data_dir, "documents")
    found = identify_languages(docs, language_dictionaries(docs.where(~in_fold(4, 2))))
    return found.withColumn("held_out", in_fold(4, 2))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies of every document in a mix that weighs sources 5, 2 and 1 in turn."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings linked by a cosine of 0.95 or more."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures of every document and verdicts that weigh its host's failures."""
    return assess_quality(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is held out from fitting."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = learn_toxicity(docs.where(~in_fold(3, 1)).join(labels.select("doc_id", "toxic"), "doc_id", "left"))
    return score_toxicity(docs, model).withColumn("held_out", in_fold(3, 1))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned quality of every document; a fifth of the documents is held out from fitting."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = learn_quality(docs.where(~in_fold(5, 0)).join(labels.select("doc_id", "quality"), "doc_id"))
    return score_quality(docs, model).withColumn("held_out", in_fold(5, 0))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document, with a digest of the aligned groups."""
    aligned = align_tokenizers(read_table(spark, data_dir, "documents"))
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    weighed = weigh_links(stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "token-alignment"))
    return weighed.withColumn("n_groups", F.col("n_links"))
