"""Read and write text files with exact names from Spark tasks.

Spark's writers generate their own file names, and its readers list and index every file on the driver.
The landing zone requires specific names and contains many small files, so tasks open them directly.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from taplake.operators.sizes import get_target_parallelism
from taplake.storage.paths import StoragePath

_MAX_BUFFERED_FILES = 64


def write_named_files(files: DataFrame, folder: str) -> None:
    """Write each row's `content` to its `relative_path` in `folder`, overwriting any existing file.

    Each file is written atomically, so task retries are safe.
    """
    whole_files = files.select(
        "relative_path", "content", F.lit(True).alias("is_whole")
    )
    _write_whole_files(whole_files, folder).write.format("noop").mode("append").save()


def write_file_chunks(chunks: DataFrame, folder: str) -> None:
    """Like `write_named_files`, but concatenate each file's `content` from chunks ordered by `position`.

    Chunks flagged `is_whole` are written directly by their task. Only partial chunks are shuffled.
    """
    partial_chunks = _write_whole_files(
        chunks.select("relative_path", "position", "content", "is_whole"), folder
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("position", "content")))[
        "content"
    ]
    write_named_files(
        partial_chunks.groupBy("relative_path").agg(
            F.array_join(sorted_chunks, "").alias("content")
        ),
        folder,
    )


def read_named_files(files: DataFrame, folder: str) -> DataFrame:
    """Add the `content` of the file at each row's `relative_path` in `folder`, or null if the file is missing."""
    uri = StoragePath(files.sparkSession, folder).uri()

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root_path = _open_folder(uri)
        for batch in batches:
            for offset in range(0, len(batch), _MAX_BUFFERED_FILES):
                sub_batch = batch.slice(offset, _MAX_BUFFERED_FILES)
                contents = [
                    _read_file(file_system, f"{root_path}/{path}")
                    for path in sub_batch["relative_path"].to_pylist()
                ]
                yield sub_batch.append_column(
                    "content", pa.array(contents, pa.binary())
                )

    binary_files = files.mapInArrow(
        read_batches, StructType([*files.schema, StructField("content", BinaryType())])
    )
    return binary_files.withColumn("content", F.col("content").cast("string"))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `relative_path` of every non-hidden file under `folder`."""
    if not StoragePath(spark, folder).exists():
        raise FileNotFoundError(f"There is no folder {folder}.")
    root_entry = spark.range(1, numPartitions=1).select(F.lit("").alias("folder"))
    return list_folders(root_entry, folder).select(
        F.col("file_name").alias("relative_path")
    )


def list_folders(folders: DataFrame, root: str) -> DataFrame:
    """Recursively list the `file_name` and `size_bytes` of non-hidden files under each `folder` in `root`.

    Names are relative to their folder, and a missing folder yields no rows. Tasks list the folders in
    parallel, then their subfolders. The result is evenly partitioned even if there are only a few folders.
    """
    spark = folders.sparkSession
    uri = StoragePath(spark, root).uri()

    def repartition_by_path(entries: DataFrame) -> DataFrame:
        return entries.repartition(get_target_parallelism(spark), "folder", "file_name")

    def expand_folders(entries: DataFrame, recursive: bool) -> DataFrame:
        def expand_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, root_path = _open_folder(uri)
            for batch in batches:
                is_folder = batch["size_bytes"].is_null()
                yield batch.filter(pyarrow.compute.invert(is_folder))
                for folder, name, _ in zip(
                    *batch.filter(is_folder).to_pydict().values()
                ):
                    base_path = posixpath.normpath(f"{root_path}/{folder}")
                    selector = pyarrow.fs.FileSelector(
                        f"{base_path}/{name}", allow_not_found=True, recursive=recursive
                    )
                    listing = file_system.get_file_info(selector)
                    names = [
                        posixpath.relpath(info.path, base_path) for info in listing
                    ]
                    sizes = [info.size for info in listing]
                    yield pa.record_batch(
                        [[folder] * len(listing), names, sizes], batch.schema
                    )

        return (
            repartition_by_path(entries)
            .mapInArrow(expand_batches, entries.schema)
            .filter(~F.col("file_name").rlike(r"(^|/)\."))
        )

    top_level = folders.select(
        "folder",
        F.lit("").alias("file_name"),
        F.lit(None).cast("long").alias("size_bytes"),
    )
    return repartition_by_path(
        expand_folders(
            expand_folders(top_level, recursive=False), recursive=True
        ).dropna(subset="size_bytes")
    )


def _write_whole_files(chunks: DataFrame, folder: str) -> DataFrame:
    """Return the partial chunks. Evaluating the result writes the whole-file chunks as a side effect."""
    uri = StoragePath(chunks.sparkSession, folder).uri()

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root_path = _open_folder(uri)
        for batch in batches:
            whole_files = batch.filter(batch["is_whole"])
            for relative_path, content in zip(
                whole_files["relative_path"].to_pylist(), whole_files["content"]
            ):
                _write_file(
                    file_system, f"{root_path}/{relative_path}", content.as_buffer()
                )
            yield batch.filter(pyarrow.compute.invert(batch["is_whole"]))

    file_system, root_path = _open_folder(uri)
    file_system.create_dir(root_path)
    return chunks.mapInArrow(write_batches, chunks.schema)


def _open_folder(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    # Hadoop uses the "s3a" URI scheme for S3, whereas Arrow expects "s3".
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _write_file(file_system: pyarrow.fs.FileSystem, path: str, data: pa.Buffer) -> None:
    # Object store uploads are atomic. On local disk and HDFS, write a hidden temp file and rename it.
    write_path = path
    if file_system.type_name in ("local", "hdfs"):
        file_system.create_dir(posixpath.dirname(path))
        write_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(write_path, compression=None) as stream:
        stream.write(data)
    if write_path != path:
        file_system.move(write_path, path)


def _read_file(file_system: pyarrow.fs.FileSystem, path: str) -> bytes | None:
    try:
        with file_system.open_input_stream(path, compression=None) as stream:
            return stream.read()
    except FileNotFoundError:
        return None
