"""Apply Python code, such as a model or service client, to rows in bounded batches."""

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import emberline
from emberline.errors import ScorerError
from emberline.schemas import build_schema

BatchFunction = Callable[[pd.DataFrame], pd.DataFrame]

# Tasks use little library code, so pickle it by value to avoid installing the package on executors.
cloudpickle.register_pickle_by_value(emberline)


def apply_in_batches(
    df: DataFrame,
    batch_func: BatchFunction,
    input_columns: Sequence[str],
    output_schema: StructType,
    batch_size: int,
) -> DataFrame:
    """Apply `batch_func` to `input_columns`, `batch_size` rows at a time, and append its output.

    The function must return one row per input row, in the same order and with no nulls in the
    `output_schema` columns, or the job fails. Any input columns it also returns, such as the key,
    are used to verify the row order.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    input_columns, result_schema = list(input_columns), to_arrow_schema(output_schema)

    def process_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            for start in range(0, chunk.num_rows, batch_size):
                batch = chunk.slice(start, batch_size)
                inputs = batch.select(input_columns)
                results = _validate_results(
                    batch_func(inputs.to_pandas()), inputs, result_schema
                )
                yield pa.record_batch(
                    batch.columns + results,
                    names=batch.schema.names + result_schema.names,
                )

    return df.mapInArrow(process_partition, build_schema(df.schema, output_schema))


def _validate_results(
    results: pd.DataFrame, inputs: pa.RecordBatch, schema: pa.Schema
) -> list[pa.Array]:
    if len(results) != inputs.num_rows:
        raise ScorerError(f"got {len(results)} results for {inputs.num_rows} rows")
    for name in inputs.schema.names:
        if name in results and results[name].tolist() != inputs[name].to_pylist():
            raise ScorerError(f"the results do not match their rows in {name}")
    columns = []
    for field in schema:
        if field.name not in results or results[field.name].isna().any():
            raise ScorerError(f"a result lacks its {field.name}")
        try:
            columns.append(pa.array(results[field.name], field.type))
        except (pa.ArrowException, OverflowError) as error:
            raise ScorerError(
                f"a result's {field.name} is no {field.type}: {error}"
            ) from error
    return columns
