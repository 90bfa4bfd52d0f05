"""Tests that text is passed to Python in size-limited Arrow batches."""

import pyarrow as pa

from hazeline.llm.batches import CHUNK_BYTES, prepare_text_for_arrow

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_splits_text_partition_into_small_batches(spark):
    texts_df = spark.range(0, 2_000, 1, 1).selectExpr(
        "repeat(string(id % 10), 10000) AS text"
    )
    sizes_df = texts_df.select(prepare_text_for_arrow()).mapInArrow(
        lambda batches: (
            pa.record_batch({"size": [batch.nbytes]}) for batch in batches
        ),
        "size long",
    )
    assert max(size for (size,) in sizes_df.collect()) < 5 * CHUNK_BYTES


def test_preserves_configured_batch_size_limit(spark, configure):
    configure(MAX_BATCH_BYTES_KEY, 12_345)
    prepare_text_for_arrow()
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "12345"
