"""Write and read CSV files partitioned by package, scaling to any number of packages.

Spark's writer commits partition directories sequentially on the driver, and its reader lists them all on the
driver too. To avoid that, Spark only formats and sorts the records. Each task writes its own files and records
them in a manifest table, which tasks then use to read them back. There is no commit protocol, so write under
a version that is published afterwards.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cardledger.operators.sizes import get_shuffle_partitions
from cardledger.outcome import logger
from cardledger.sinks.csv_files import CSV_FORMAT, write_package_part
from cardledger.sinks.folders import Folder
from cardledger.sinks.scratch import materialize
from cardledger.sinks.task_files import locate, is_accessible_from_tasks, whole_file
from cardledger.sources.csv_files import read_package_part

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate size at which output rolls over to a new file. Also the approximate number of bytes parsed at a time.
FILE_BYTES = 32 << 20


class PackageFolder:
    """A new directory of CSV files, partitioned as `package=<name>/part=<name>/`.

    Falls back to Spark's much slower writer and reader if tasks cannot access the directory.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._uri = Folder(spark, path).create()
        self._in_tasks = is_accessible_from_tasks(spark, self._uri)
        if not self._in_tasks:
            logger.warning(
                "pyarrow cannot open %s on the executors, so packages are committed one by one",
                path,
            )

    def add_part(
        self,
        part: str,
        df: DataFrame,
        column_headers: Mapping[str, str],
        order: Sequence[str],
    ) -> DataFrame:
        """Write a sorted CSV part for each value of the `package` column, which must be a safe directory name.

        Returns all written records as string columns, read back from the files.
        """
        if not self._in_tasks:
            write_package_part(df, column_headers, order, self._uri, part)
            return read_package_part(self._spark, self._uri, part, column_headers)
        header = (
            self._spark.range(1)
            .select(_to_csv_record(map(F.lit, column_headers.values())))
            .first()[0]
            .encode()
        )
        # orderBy range-partitions the rows, so a package too large for one task is split across several files.
        records_df = df.orderBy("package", *order).select(
            "package", _to_csv_record(column_headers).cast("binary").alias("record")
        )
        write_fn = partial(_write_files, self._uri, part, header, FILE_BYTES)
        manifest_df = materialize(
            records_df.mapInArrow(write_fn, "file string"), "package-files"
        )
        # The manifest is small, so size-based partitioning would assign all the files to a few tasks.
        repartitioned_df = manifest_df.repartition(
            get_shuffle_partitions(manifest_df), "file"
        )
        read_fn = partial(
            _read_files, self._uri, header, list(column_headers), FILE_BYTES
        )
        return repartitioned_df.mapInArrow(
            read_fn,
            StructType(
                [StructField(column, StringType()) for column in column_headers]
            ),
        )


def _to_csv_record(values: Iterable[Column | str]) -> Column:
    options = {name: str(value) for name, value in CSV_FORMAT.items()}
    return F.concat(F.to_csv(F.struct(*values), options), F.lit(CSV_FORMAT["lineSep"]))


def _write_files(
    uri: str,
    part: str,
    header: bytes,
    file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition's sorted records and yield the relative file paths. Task retries reuse the same paths."""
    file_system, root = locate(uri)
    partition_id = TaskContext.get().partitionId()
    written_paths = []
    for (package, file_index), chunks in groupby(
        _iter_file_chunks(batches, file_bytes), itemgetter(0)
    ):
        partition_dir = f"package={package}/part={part}"
        relative_path = f"{partition_dir}/part-{partition_id:06d}-{file_index:05d}.csv"
        file_system.create_dir(f"{root}/{partition_dir}")
        with whole_file(file_system, f"{root}/{relative_path}") as stream:
            stream.write(header)
            for _, chunk in chunks:
                stream.write(chunk)
        written_paths.append(relative_path)
    yield pa.record_batch([pa.array(written_paths, pa.string())], ["file"])


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch], file_bytes: int
) -> Iterator[tuple[tuple[str, int], bytes]]:
    """Concatenate each batch's records by package and yield them as `((package, file_index), chunk)`."""
    previous_package, byte_offset = None, 0
    for batch in batches:
        runs = pc.run_end_encode(batch["package"])
        run_ends = runs.run_ends.to_pylist()
        records = batch["record"].to_numpy(zero_copy_only=False)
        for package, start, end in zip(
            runs.values.to_pylist(), [0, *run_ends], run_ends
        ):
            if package != previous_package:
                previous_package, byte_offset = package, 0
            chunk = b"".join(records[start:end])
            yield (package, byte_offset // file_bytes), chunk
            byte_offset += len(chunk)


def _read_files(
    uri: str,
    header: bytes,
    columns: list[str],
    parse_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Read the listed files, failing on a mismatched header or malformed record. Small files are parsed together."""
    file_system, root = locate(uri)
    buffer = bytearray()
    for relative_path in (
        path for batch in batches for path in batch["file"].to_pylist()
    ):
        with file_system.open_input_file(f"{root}/{relative_path}") as stream:
            content = stream.read()
        if not (content.startswith(header) and content.endswith(b"\n")):
            raise ValueError(
                f"{uri}/{relative_path} has a wrong header or is cut short"
            )
        buffer += content[len(header) :]
        if len(buffer) >= parse_bytes:
            yield from _parse_csv(header + buffer, columns)
            buffer.clear()
    if buffer:
        yield from _parse_csv(header + buffer, columns)


def _parse_csv(csv_bytes: bytes, columns: list[str]) -> list[pa.RecordBatch]:
    # Arrow's parser can miss a comma or quote after a NUL, so temporarily replace NUL with 0xFF (never valid in UTF-8).
    table = csv.read_csv(
        pa.BufferReader(csv_bytes.replace(b"\0", b"\xff")),
        csv.ReadOptions(
            column_names=columns,
            skip_rows_after_names=1,
            block_size=len(csv_bytes),
            use_threads=False,
        ),
        csv.ParseOptions(newlines_in_values=True, ignore_empty_lines=False),
        csv.ConvertOptions(
            column_types=dict.fromkeys(columns, pa.binary()),
            null_values=[""],
            strings_can_be_null=True,
            quoted_strings_can_be_null=False,
        ),
    )
    string_arrays = [
        pc.replace_substring(values, b"\xff", b"\0").cast(pa.string())
        for values in table.columns
    ]
    return pa.table(string_arrays, columns).to_batches()
