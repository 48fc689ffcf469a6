"""Stage intermediate tables in the shared folder so that they survive executor loss."""

import uuid

from pyspark.sql import DataFrame

from spindlecast.sources.workspace import session_settings, configure_shared_folder

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}


def materialize_parquet(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under ``folder`` (default: the shared folder) and read it back.

    Unlike a checkpoint, the result is compressed and supports column pruning. Nothing depends on
    the upstream shuffles afterwards, so Spark is configured to delete their files immediately.
    """
    spark = df.sparkSession
    path = f"{folder or configure_shared_folder(spark)}/table-{uuid.uuid4().hex}"
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
