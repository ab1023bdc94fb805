"""Pipeline that filters raw documents and packs them into training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory, which also contains the
``labels`` and ``benchmark`` tables. All stages except the last preserve the input schema. Intermediate results are
materialized to shared storage, so losing an executor only requires recomputing the current stage.

Language identification drops texts that are null or contain no letters, and deduplication drops duplicate rows. Long
texts are not truncated, extra columns are preserved until packing, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tocsin.llm.decontamination import drop_contaminated
from tocsin.llm.language_id import keep_known_languages, train_language_model
from tocsin.llm.packing import pack_documents
from tocsin.llm.queries import packing_encoder, read_corpus_table, fit_toxicity_chain
from tocsin.llm.simhash import drop_near_duplicates
from tocsin.llm.toxicity import drop_toxic
from tocsin.session import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by the classifier chain."""
    return drop_toxic(
        docs,
        fit_toxicity_chain(docs, read_corpus_table(spark, sf_dir, "labels")),
        ["toxic"],
    )


def remove_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that do not match any of the corpus's labelled languages."""
    return keep_known_languages(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per SimHash cluster, using three-word shingles and a maximum Hamming distance of 3."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the segments of the packed sequences, each with its token ids and their CRC32 checksum."""
    return pack_documents(docs, packing_encoder()).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unknown_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
