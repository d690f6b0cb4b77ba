"""Pipeline that turns raw documents into packed training sequences.

Every stage takes a Spark session, the previous stage's output, and the input table directory. All
but the last preserve their input columns, including any extra ones. Each stage processes full
texts of any length and supports empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from casemart.llm.mixing import mix_sources
from casemart.llm.near_duplicates import drop_near_duplicates
from casemart.llm.packing import pack_documents
from casemart.llm.quality import fit_quality_model, keep_good_documents
from casemart.llm.queries import (
    END_OF_DOCUMENT,
    MIX_CONFIG,
    SEQUENCE_TOKENS,
    TOKENIZER_FILE,
    read_table,
)
from casemart.llm.repeated_lines import drop_repeated_lines
from casemart.llm.tokens import read_tokenizer
from casemart.storage.scratch import materialize, materialize_result


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the ``labels`` table.

    Null or blank texts have no features and are kept. If no document is labelled, all are kept.
    """
    labels = read_table(spark, sf_dir, "labels").selectExpr(
        "doc_id", "quality as label"
    )
    return keep_good_documents(docs, fit_quality_model(docs, labels))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that occur in ten or more documents, and recompute ``n_chars``.

    Every row is kept, even with no lines left. A null text stays null and gets a null ``n_chars``.
    """
    return drop_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each group of exact and near duplicates.

    Identical rows are duplicates, as are texts emptied by line deduplication. Null texts are kept.
    """
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample documents to the target domain, language and source weights.

    A null language or source is treated as a separate value with weight 1.
    """
    return mix_sources(docs, MIX_CONFIG)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, including duplicates; a null text is treated as empty."""
    return pack_documents(
        docs, read_tokenizer(TOKENIZER_FILE), END_OF_DOCUMENT, SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the segments of the packed sequences.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, so
    losing an executor does not recompute earlier stages. Only the final output is retained there.
    """

    def apply_stages() -> DataFrame:
        (_, first_stage), *remaining_stages = STAGES
        result = first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
        for name, stage in remaining_stages:
            result = stage(spark, materialize(result, f"before-{name}"), sf_dir)
        return result

    return materialize_result(spark, apply_stages, "sequences")
