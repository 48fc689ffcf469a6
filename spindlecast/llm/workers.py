"""Process text with NumPy on the executors, in Arrow batches of bounded size."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlecast.llm.spans import compute_batch_bounds, flatten_bytes
from spindlecast.sources.filesystem import Location
from spindlecast.sources.workspace import configure_shared_folder

BATCH_BYTES = 8 * 2**20
SLICE_BYTES = 2**19

type Batches = Iterable[pa.RecordBatch]

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parents[1]
_prepared_contexts = weakref.WeakSet()


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        *extra_cols,
    )


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable on the executors, and limit the Arrow batch size in bytes.

    An existing session limit is preserved. A package loaded from an archive is not shipped again,
    because ``--py-files`` has already distributed it to the executors.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    sc = spark.sparkContext
    if sc in _prepared_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    target = Location(
        spark,
        f"{configure_shared_folder(spark)}/{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip",
    )
    target.write_bytes(buffer.getvalue())
    sc.addPyFile(target.uri())
    _prepared_contexts.add(sc)


def map_batches(df: DataFrame, func: Callable[[Batches], Batches], schema) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def iter_text_slices(
    batches: Batches, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that the arrays built from a slice fit in CPU cache."""
    for batch in batches:
        sizes = np.diff(flatten_bytes(batch[column])[1])
        for start, end in pairwise(compute_batch_bounds(sizes, SLICE_BYTES)):
            yield batch.slice(start, end - start)
