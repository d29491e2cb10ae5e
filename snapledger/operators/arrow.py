"""Helpers for running Python on executors, for the few steps with no built-in Spark function, such as unzipping."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

ROWS_PER_BLOCK = 10_000
_BYTES_PER_BATCH = 4 * 1024 * 1024


def pickle_by_value(func: Callable) -> Callable:
    """Register this package for pickling by value, so executors can run ``func`` without having it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])
    return func


def portable_arrow_udf(
    return_type: DataType | str,
) -> Callable[[Callable], Callable[..., Column]]:
    """Return an ``arrow_udf`` decorator that applies `pickle_by_value` to the function."""
    return lambda func: arrow_udf(pickle_by_value(func), return_type)


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with `pickle_by_value` applied to ``transform``."""
    return df.mapInArrow(pickle_by_value(transform), schema)


def flat_map_columns(
    df: DataFrame,
    input_columns: Sequence[str],
    expand: Callable[..., Iterable[Sequence]],
    output_ddl: str,
) -> DataFrame:
    """Replace ``input_columns`` with the ``output_ddl`` columns, which ``expand`` yields in columnar blocks per row.

    Results are streamed in small batches, so one input row may expand to far more data than fits in memory.
    """
    passthrough_fields = [
        field for field in df.schema if field.name not in input_columns
    ]
    passthrough_names = [field.name for field in passthrough_fields]
    added_schema = StructType.fromDDL(output_ddl)
    added_arrow_schema = to_arrow_schema(added_schema)

    def build_output_batch(
        batch: pa.RecordBatch, blocks: list[tuple[int, pa.RecordBatch]]
    ) -> pa.RecordBatch:
        row_indices, results = zip(*blocks)
        source_indices = pa.array(np.repeat(row_indices, list(map(len, results))))
        arrays = [
            batch[name].take(source_indices) for name in passthrough_names
        ] + pa.concat_batches(results).columns
        return pa.record_batch(arrays, passthrough_names + added_arrow_schema.names)

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, buffered_bytes = [], 0
            for row_index in range(batch.num_rows):
                for columns in expand(
                    *(batch[name][row_index].as_py() for name in input_columns)
                ):
                    blocks.append(
                        (
                            row_index,
                            pa.record_batch(list(columns), schema=added_arrow_schema),
                        )
                    )
                    buffered_bytes += blocks[-1][1].get_total_buffer_size()
                    if buffered_bytes >= _BYTES_PER_BATCH:
                        yield build_output_batch(batch, blocks)
                        blocks, buffered_bytes = [], 0
            if blocks:
                yield build_output_batch(batch, blocks)

    return map_batches(
        df, expand_batches, StructType(passthrough_fields + added_schema.fields)
    )


def flat_map(
    df: DataFrame,
    input_columns: Sequence[str],
    expand: Callable[..., Iterable[tuple]],
    output_ddl: str,
) -> DataFrame:
    """Row-oriented variant of `flat_map_columns` for per-file work, where ``expand`` yields a few rows as tuples."""

    def expand_to_columns(*values) -> Iterator[list]:
        results = iter(expand(*values))
        while block := list(islice(results, ROWS_PER_BLOCK)):
            yield list(map(list, zip(*block)))

    return flat_map_columns(df, input_columns, expand_to_columns, output_ddl)
