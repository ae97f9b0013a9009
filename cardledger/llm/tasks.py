"""Running Python over the rows of each partition, through Arrow and in bounded memory."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# About how much data is held as Python objects at a time. A single larger row is held alone.
CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 2_000


def map_partitions(
    rows: DataFrame, work: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Call `work` once per partition with a stream of its rows as tuples, and return the tuples that it yields."""
    declared = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(declared)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_rows(work(_batches_to_tuples(batches))):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*chunk), arrow_schema, strict=True)
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    return rows.mapInArrow(run, declared)


def chunk_rows(
    rows: Iterable[tuple], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[tuple]]:
    """Gather rows into lists that end at `CHUNK_ROWS` rows or `chunk_bytes` of texts and arrays."""
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        size += sum(
            len(value)
            for value in row
            if isinstance(value, (str, bytes, list, np.ndarray))
        )
        if size >= chunk_bytes or len(chunk) >= CHUNK_ROWS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _batches_to_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        step = max(1, batch.num_rows * CHUNK_BYTES // max(batch.nbytes, 1))
        for first in range(0, batch.num_rows, step):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(first, step).columns)
            )
