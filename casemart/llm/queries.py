"""Queries that run the corpus operators on a directory of ``<table>.parquet`` tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    floor,
    length,
    lit,
    sha2,
    transform,
    when,
)

from casemart.llm import quality
from casemart.llm.language import fit_language_model, identify_languages
from casemart.llm.main_text import (
    extract_main_text,
    fit_content_model,
    auto_label_pages,
)
from casemart.llm.mixing import MixConfig, mix_sources
from casemart.llm.near_duplicates import near_duplicate_classes
from casemart.llm.packing import pack_documents
from casemart.llm.repeated_lines import drop_repeated_lines
from casemart.llm.tokens import read_tokenizer
from casemart.llm.top_k import top_k_inner_products

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 4096

# The mix is the same size as the corpus. Small sources may be upsampled to at most two epochs.
MIX_CONFIG = MixConfig(
    domains={
        "web": [f"src{i}" for i in range(10)],
        "news": [f"src{i}" for i in range(10, 16)],
        "books": [f"src{i}" for i in range(16, 20)],
    },
    domain_weights={"web": 50, "news": 30, "books": 20},
    language_weights={"en": 52, "de": 16, "es": 16, "fr": 16},
    source_weights={"src0": 3},
    max_epochs=2,
)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    model = fit_language_model(documents.where(~is_held_out))
    predictions = identify_languages(documents.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def similarity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class and link count at Jaccard >= 0.8 on five-word shingles."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in 10+ documents; return line counts and a hash of each cleaned text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    text_hash = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    cleaned = drop_repeated_lines(documents, min_documents=10, counts=True)
    return cleaned.select("doc_id", "n_lines", "n_dropped", text_hash)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on 80% of the labels."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, of=5)
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality as label"
    )
    model = quality.fit_quality_model(documents, labels.where(~is_held_out))
    prediction = (col("score") >= quality.THRESHOLD).cast("int").alias("predicted")
    scored = quality.score_quality(documents, model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", prediction)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document occurrence in the mix defined by :data:`MIX_CONFIG`."""
    mixed = mix_sources(
        read_table(spark, data_dir, "documents"), MIX_CONFIG, details=True
    )
    return mixed.select("doc_id", "domain", "lang", "source", "epoch", "n_tokens")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on pages with explicit article markup."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_content_model(auto_label_pages(pages)))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner products for every 20th vector, quantized in steps of 1/64."""

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * 64
        return when(F.abs(scaled) < math.inf, floor(scaled))

    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.withColumn("embedding", transform("embedding", quantize))
    return top_k_inner_products(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's checksum and position in the training sequences."""
    documents = read_table(spark, data_dir, "documents")
    tokenizer = read_tokenizer(TOKENIZER_FILE)
    chunks = pack_documents(documents, tokenizer, END_OF_DOCUMENT, SEQUENCE_TOKENS)
    chunk_exprs = ["doc_id", "start", "length", "crc32(ids) as ids_crc32"]
    return chunks.selectExpr(*chunk_exprs, "doc_tokens", "sequence_id", "offset")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. Null IDs belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
