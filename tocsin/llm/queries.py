"""Predefined corpus queries. Each takes a SparkSession and a data directory and applies one operator to a table."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
)

from tocsin.llm.decontamination import find_contamination
from tocsin.llm.html_extraction import label_by_markup, sample_pages, train_extractor
from tocsin.llm.language_id import train_language_model
from tocsin.llm.lm_scoring import SubwordTokenizer, score_documents
from tocsin.llm.packing import pack_documents
from tocsin.llm.page_layouts import generate_layout_examples
from tocsin.llm.simhash import near_duplicate_groups
from tocsin.llm.token_store import TokenStore, read_documents, write_token_store
from tocsin.llm.tokenization import Encoder, tokenizer_path
from tocsin.llm.toxicity import ClassifierChain, train_chain
from tocsin.llm.url_filter import classify_urls
from tocsin.session import materialize, new_workspace, create_small_table
from tocsin.sources.tables import table_path

# Equivalent DuckDB SQL for two of the queries.
BENCHMARK_CONTAMINATION_SQL = (
    Path(__file__).with_name("benchmark_contamination.sql").read_text(encoding="utf-8")
)
URL_VERDICTS_SQL = (
    Path(__file__).with_name("url_verdicts.sql").read_text(encoding="utf-8")
)

# Crawl policy rules as (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels`` or ``benchmark`` table from a data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def fit_toxicity_chain(documents: DataFrame, labels: DataFrame) -> ClassifierChain:
    """Train a classifier chain on ``labels`` (doc_id, quality, toxic) to predict ``junk``, then ``toxic``."""
    targets = labels.select("doc_id", (col("quality") == 0).alias("junk"), "toxic")
    return train_chain(documents, targets, ["junk", "toxic"])


def packing_encoder() -> Encoder:
    """Return the encoder (tokenizer and end token id) used to pack training sequences."""
    return Encoder(tokenizer_path("word_bpe_49k.json"), end_id=1)


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarise the matching benchmark items."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, with a quarter of them held out from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    prediction = train_language_model(documents.filter(~held_out)).identify("text")
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("verdict")
    )
    return scored.select(
        "doc_id", "held_out", col("verdict.lang").alias("lang_pred"), "verdict.score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to the longest crawl policy rule that matches its URL."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(
        pages,
        create_small_table(
            spark, URL_RULES, "host string, path string, verdict string"
        ),
    ).drop("url")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's junk and toxicity probabilities, and flag toxic documents."""
    documents, labels = (
        read_corpus_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    scored = documents.select(
        "doc_id",
        fit_toxicity_chain(documents, labels).probabilities("text").alias("chance"),
    )
    score_exprs = ("chance.toxic AS score", "chance.junk AS junk_score")
    return scored.selectExpr("doc_id", "chance.toxic > 0.5 AS toxic", *score_exprs)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, and return each piece's sequence and offset."""
    pieces = pack_documents(
        read_corpus_table(spark, data_dir, "documents"), packing_encoder()
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, and read each one back through its index."""
    documents = read_corpus_table(spark, data_dir, "documents")
    path = new_workspace(spark, "tokens")
    write_token_store(
        documents, Encoder(tokenizer_path("byte_bpe_50k.json"), end_id=0), path
    )
    stored = read_documents(TokenStore.open(spark, path), documents)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with an attention model and a word-level baseline, both trained on 90% of the corpus."""
    tokenizer = SubwordTokenizer(tokenizer_path("byte_bpe_50k.tiktoken"))
    scores = score_documents(
        read_corpus_table(spark, data_dir, "documents"), ~_in_fold(0, 10), tokenizer
    )
    columns = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    return scores.selectExpr("doc_id", "NOT training AS held_out", *columns)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on common layouts and up to 100 pages from the crawl."""
    pages = read_corpus_table(spark, data_dir, "pages")
    crawl_examples = materialize(
        label_by_markup(sample_pages(pages.select("page_id", "html"), max_pages=100))
    )
    text = train_extractor(
        crawl_examples.union(generate_layout_examples(spark))
    ).main_text("html")
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", length("text").cast("bigint")
    )
