"""Helpers to wrap rows in a struct to avoid column name collisions, or to stream them through Python as tuples."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_BATCH = 256


def wrap_rows(docs: DataFrame, **derived_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add the derived columns alongside it."""
    return docs.select(
        struct("*").alias("row"),
        *[expr.alias(name) for name, expr in derived_cols.items()]
    )


def unwrap_rows(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and add the result columns, overwriting any original columns with the same name."""
    row = col("row")
    for name in result_cols:
        row = row.withField(name, col(name))
    with_results = rows.select(
        "row", *[expr.alias(name) for name, expr in result_cols.items()]
    )
    return with_results.select(row.alias("row")).select("row.*")


def map_rows(
    rows: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``transform`` as tuples, using small Arrow batches to limit memory use."""
    struct_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def iter_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_BATCH):
                yield from zip(
                    *[
                        column.to_pylist()
                        for column in batch.slice(start, ROWS_PER_BATCH).columns
                    ]
                )

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in batched(transform(iter_tuples(batches)), ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(results, struct_type))

    return rows.mapInArrow(map_partition, schema)
