import pyarrow as pa

from feedworks.llm.batches import ARROW_BATCH_BYTES, map_text_batches


def test_arrow_batch_bytes_are_bounded(spark):
    def get_batch_bytes(texts):
        return pa.array([texts.nbytes] * len(texts))

    texts_df = spark.range(0, 300, 1, 1).selectExpr(
        "repeat('x', 50000 + int(id)) AS text"
    )
    sizes = texts_df.select(
        map_text_batches("text", lambda: get_batch_bytes, "bigint", max_bytes=2**30)
    ).collect()
    assert len(sizes) == 300 and max(sizes)[0] < ARROW_BATCH_BYTES + 60_000
