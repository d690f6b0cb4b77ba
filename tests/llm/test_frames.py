"""Tests for the DataFrame helpers shared by the corpus operators."""

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from casemart.llm.frames import use_small_batches, sanitize_text
from casemart.llm.words import SLICE_BYTES


def get_max_batch_bytes(session) -> int:
    def measure_batch_sizes(batches):
        return (batch[:1].append_column("bytes", [batch.nbytes]) for batch in batches)

    texts = session.range(2000, numPartitions=1).selectExpr("repeat(id, 1500) as text")
    return (
        texts.mapInArrow(measure_batch_sizes, "text string, bytes bigint")
        .agg(F.max("bytes"))
        .first()[0]
    )


def test_limits_arrow_batch_size_unless_session_overrides_it(spark):
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
    for session in (default_session, tuned_session):
        use_small_batches(session)
    assert (
        get_max_batch_bytes(default_session)
        <= SLICE_BYTES
        < get_max_batch_bytes(tuned_session)
    )


def test_replaces_invalid_utf8(spark):
    assert (
        spark.range(1).select(sanitize_text(lit(b"a\xff").cast("string"))).first()[0]
        == "a\ufffd"
    )
