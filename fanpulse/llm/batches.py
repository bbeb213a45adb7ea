"""Helpers for applying Python functions to a text column in size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fanpulse.llm.corpus import text_or_empty
from fanpulse.session import ARROW_BATCH_BYTES, ARROW_BATCH_SETTING
from fanpulse.sources.files import generate_unique_name

ROWS_PER_OUTPUT_BATCH = 256

BatchFunction = Callable[[list[str]], Iterable[tuple]]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size limit to the ``build_session`` default, unless the session already has one."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def map_text_batches(
    df: DataFrame, column: str, output_ddl: str, init_task: Callable[[], BatchFunction]
) -> DataFrame:
    """Add the columns defined in ``output_ddl`` to ``df``, replacing existing columns with the same names.

    ``init_task`` is called once per task and returns a function that maps a list of texts to one output tuple per
    text. Null texts are passed as empty strings. The other columns never leave the JVM.

    Batch size comes from the session config; see :func:`limit_arrow_batch_size`. A text is never split across batches.
    """
    schema = StructType.fromDDL(output_ddl)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_batch = init_task()
        for batch in batches:
            results = iter(
                process_batch(
                    [raw.decode(errors="replace") for raw in batch.to_pylist()]
                )
            )
            while chunk := list(islice(results, ROWS_PER_OUTPUT_BATCH)):
                yield pa.array(chunk, arrow_type)
        # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()

    result_col = generate_unique_name("result")
    # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it for a filter on an output field.
    result_df = df.withColumn(
        result_col, compute.asNondeterministic()(text_or_empty(column).cast("binary"))
    )
    return result_df.withColumns(
        {name: col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def map_texts(
    df: DataFrame, column: str, output_ddl: str, func: Callable[[str], tuple]
) -> DataFrame:
    """Like :func:`map_text_batches`, for a per-text function that needs no task initialization."""
    return map_text_batches(
        df, column, output_ddl, lambda: lambda texts: map(func, texts)
    )


def as_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)
