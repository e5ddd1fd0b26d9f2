import pyarrow as pa

from rowloom.cluster.tasks import map_batches
from rowloom.llm.batches import BATCH_BYTES_SETTING, configure_arrow_batch_size


def test_limits_arrow_batch_size(spark):
    texts_df = spark.range(0, 3000, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 10000) AS text"
    )
    configure_arrow_batch_size(spark)
    sizes = map_batches(
        texts_df,
        lambda batch: [pa.record_batch({"bytes": [batch.nbytes]})],
        "bytes bigint",
    ).collect()
    assert max(sizes).bytes < 5 << 20


def test_preserves_session_batch_size(spark, configure):
    configure(BATCH_BYTES_SETTING, 1234)
    configure_arrow_batch_size(spark)
    assert spark.conf.get(BATCH_BYTES_SETTING) == "1234"
