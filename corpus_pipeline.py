"""From raw documents to training sequences, in five stages.

Documents that break quality rules go, then those of no clear language, then all
but one of each group of near duplicates; what is left is mixed by source and
packed into sequences.  Every stage reads what the stage before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemap.llm.curve_packing import pack_along_curve
from tastemap.llm.language import keep_identified_documents, language_dictionaries
from tastemap.llm.mixing import apply_mix, mix_sources
from tastemap.llm.quality_rules import keep_quality_documents
from tastemap.llm.simhash import keep_one_per_group
from tastemap.llm.storage import stored
from tastemap.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_quality_documents(docs)


def language_identification(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_identified_documents(docs, language_dictionaries(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_per_group(docs, shingle_words=4, max_bits=4)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return apply_mix(docs, mix_sources(docs))


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_along_curve(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("language identification", language_identification),
    ("near duplicates", near_duplicates),
    ("source mixing", source_mixing),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
