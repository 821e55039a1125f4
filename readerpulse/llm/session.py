"""Session settings that the text jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Rows and bytes that go to a Python worker at once: some texts are very long.
BATCH_ROWS, BATCH_BYTES = 1000, 32 << 20
DEFAULT_ROWS = "10000"


def prepare(spark: SparkSession) -> SparkSession:
    """Bound Arrow batches, unless the session already does, and make sure that checkpoints have a folder.

    On a cluster, `spark.checkpoint.dir` names a folder that all machines share.
    Only where it is unset, checkpoints go below the warehouse folder.
    """
    if spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == DEFAULT_ROWS:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints")
    return spark
