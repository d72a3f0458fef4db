import pytest

from nearfield.llm.storage import BATCH_BYTES, small_batches

CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.mark.parametrize("before, after", [("64m", BATCH_BYTES), ("1m", "1m"), ("4096", 4096)])
def test_only_larger_batches_are_made_smaller(spark, before, after):
    kept = spark.conf.get(CONF)
    try:
        spark.conf.set(CONF, before)
        small_batches(spark)
        assert spark.conf.get(CONF) == str(after)
    finally:
        spark.conf.set(CONF, kept)
