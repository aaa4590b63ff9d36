"""Read and parse JSON array files, with the declared schema or untyped.

The parsing functions take *files*: a DataFrame with one row per file and its text in `content`. A
file's metadata columns, such as its id or path, are propagated to its records. A file is *readable*
if it is a single JSON array of objects, possibly empty.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType, StructType, VariantType

from taplake.functions.json_values import (
    document_type,
    parse_array_as_strings,
    json_type,
    parse_object_array,
    parse_json_strict,
    restore_numbers,
    restore_number_fields,
    escape_numbers,
    string_value,
)
from taplake.operators.rows import with_column_evaluated_once
from taplake.schemas import SOURCE_SCHEMA
from taplake.session import read_with_settings
from taplake.sources.landing import LOG_FOLDER, SUPERSEDED_CONTENT
from taplake.storage.named_files import list_files, read_named_files
from taplake.storage.paths import StoragePath
from taplake.storage.workspace import materialize

# A record type that preserves the original keys and the JSON type of each value.
UNTYPED_RECORD = MapType(StringType(), VariantType())

# Parsing with an empty schema is the cheapest way to count records.
_EMPTY_RECORD_SCHEMA = StructType()

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Spark packs each partition up to `spark.sql.files.maxPartitionBytes`, adding this cost to every file.
# With the default of 4 MB a task would get no more than 32 files, and most feeds are tiny.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": 16 * 2**10}


def read_folder(spark: SparkSession, folder: str, glob_pattern: str = "*") -> DataFrame:
    """Read the `path` and `content` of each non-empty file under `folder` whose name matches the glob.

    Files are read whole and parsed afterwards, because Spark's JSON reader would accept trailing
    garbage and keep the indentation of nested values. A task reads one split's worth of bytes or a
    single file, regardless of skew in file sizes.
    """

    def read(session: SparkSession) -> DataFrame:
        return session.read.load(
            folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter=glob_pattern
        )

    return _decode_content(read_with_settings(spark, _SMALL_FILE_SETTINGS, read))


def read_all_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder for audits: like `read_folder`, but with the empty and `_`-prefixed files that Spark skips.

    Only hidden files and the log of a landing folder are excluded.
    """
    relative_paths = list_files(spark, folder).filter(
        ~F.col("relative_path").startswith(f"{LOG_FOLDER}/")
    )
    path = F.concat(
        F.lit(StoragePath(spark, folder).qualified() + "/"), "relative_path"
    )
    return _decode_content(
        read_named_files(relative_paths, folder).withColumn("path", path)
    )


def watch_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a folder like `read_folder`. Each path is read once, regardless of age, and not again if overwritten."""
    options = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
    if files_per_batch:
        options["maxFilesPerTrigger"] = files_per_batch

    def read(session: SparkSession) -> DataFrame:
        return session.readStream.load(
            folder, "binaryFile", _BINARY_FILE_SCHEMA, **options
        )

    # By default Spark would launch a separate listing task for each file of a batch.
    settings = {
        **_SMALL_FILE_SETTINGS,
        _LISTING_TASKS_SETTING: spark.sparkContext.defaultParallelism,
    }
    return _decode_content(read_with_settings(spark, settings, read))


def read_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `.json` files under `folder` with schema inference, giving a column for every key in any record."""
    return spark.read.json(
        folder, multiLine=True, recursiveFileLookup=True, pathGlobFilter="*.json"
    )


def parse_files(
    files: DataFrame, record_type: DataType = _EMPTY_RECORD_SCHEMA
) -> DataFrame:
    """Parse each file, adding a `readable` flag, its `parsed` records and a `records` count.

    For an unreadable file, `parsed` is null and `records` is 0.
    """
    parsed = with_column_evaluated_once(
        files, "parsed", parse_object_array("content", record_type)
    )
    return parsed.withColumns(
        {
            "readable": F.isnotnull("parsed"),
            "records": F.coalesce(F.array_size("parsed"), F.lit(0)).cast("bigint"),
        }
    )


def file_status() -> Column:
    """Classify `parse_files` rows: `ok` or `empty` if readable, else `invalid_json`, `not_array` or `bad_element`."""
    root_type = document_type("content")
    return (
        F.when(F.col("records") > 0, "ok")
        .when(F.col("readable"), "empty")
        .when(root_type.isNull(), "invalid_json")
        .when(root_type != "array", "not_array")
        .otherwise("bad_element")
    )


def parse_typed_records(
    files: DataFrame, schema: StructType = SOURCE_SCHEMA, strict: bool = False
) -> DataFrame:
    """Return one row per record with its `record_index` and the fields of `schema`. Non-strings become JSON text.

    If all fields are strings, numbers keep their original formatting. A top-level object is one record and
    a blank file has none. Any other malformed file yields one row of nulls, so that it stays visible
    downstream, or fails the job if `strict`.
    """
    metadata_columns = _get_metadata_columns(files)
    content = F.col("content")
    escaped = escape_numbers(content, schema)
    fallback = parse_json_strict(escaped, schema)
    if strict:
        file_label = (
            F.to_json(F.struct(*metadata_columns)) if metadata_columns else content
        )
        fallback = F.coalesce(
            fallback,
            F.raise_error(F.concat(F.lit("Not a JSON array of objects: "), file_label)),
        )
    records = F.coalesce(
        parse_object_array(escaped, schema),
        F.when(content.rlike(r"\S"), F.array(fallback)),
    )
    return _explode_records(files, records).withColumns(restore_number_fields(schema))


def parse_string_maps(files: DataFrame) -> DataFrame:
    """Parse each `record` of the readable files into a map of all its keys to strings, as in `parse_typed_records`."""
    records = parse_object_array(
        escape_numbers(F.col("content")), MapType(StringType(), StringType())
    )
    restored = F.transform_values("record", lambda _, value: restore_numbers(value))
    return files.select(F.explode(records).alias("record")).select(
        restored.alias("record")
    )


def parse_untyped_records(files: DataFrame, with_text: bool = False) -> DataFrame:
    """Return one row per record of the readable files: its `record_index` and `fields`, a map of VARIANT values.

    If `with_text` is set, `record_json` also holds the record as compact JSON text.
    """
    record_arrays = [parse_object_array("content", UNTYPED_RECORD).alias("fields")]
    if with_text:
        record_arrays.append(
            parse_array_as_strings(F.col("content")).alias("record_json")
        )
    return _explode_records(files, F.arrays_zip(*record_arrays))


def parse_records_with_lineage(files: DataFrame) -> DataFrame:
    """Return each record of the readable files as JSON text, with its file metadata, index, id and key counts."""
    fields = F.col("fields")
    return parse_untyped_records(files, with_text=True).select(
        *_get_metadata_columns(files),
        "record_index",
        F.size(fields).alias("key_count"),
        F.size(F.map_filter(fields, lambda _, value: F.is_variant_null(value))).alias(
            "null_keys"
        ),
        string_value(fields["id"]).alias("id"),
        "record_json",
    )


def count_key_types(files: DataFrame) -> DataFrame:
    """Count `records` grouped by the file metadata columns, top-level `key` and `json_type`.

    A row with a null key counts all records, so the totals are computed in the same pass.
    """
    total_sentinel = F.array(F.lit(None).cast("struct<key:string,value:variant>"))
    metadata_columns = _get_metadata_columns(files)
    return (
        parse_untyped_records(files)
        .select(
            *metadata_columns,
            F.explode(F.concat(F.map_entries("fields"), total_sentinel)).alias("entry"),
        )
        .select(
            *metadata_columns, "entry.key", json_type("entry.value").alias("json_type")
        )
        .groupBy(*metadata_columns, "key", "json_type")
        .agg(F.count("*").alias("records"))
    )


def infer_columns(files: DataFrame) -> DataFrame:
    """Profile every top-level key of the readable files (`file_id`, `content`), without sampling."""
    has_value = F.col("json_type") != "null"
    key_stats = materialize(
        count_key_types(files.select("file_id", "content"))
        .groupBy("key")
        .agg(
            F.array_join(
                F.sort_array(F.collect_set(F.when(has_value, F.col("json_type")))), ","
            ).alias("json_types"),
            F.sum(F.when(has_value, F.col("records")).otherwise(0)).alias("non_null"),
            F.count_distinct("file_id").alias("files"),
            F.sum("records").alias("records"),
        )
    )
    total = key_stats.filter(F.col("key").isNull()).select("records").scalar()
    return key_stats.filter(F.col("key").isNotNull()).select(
        F.col("key").alias("column_name"),
        "json_types",
        "non_null",
        "files",
        total.alias("total_records"),
    )


def filter_json_files(files: DataFrame) -> DataFrame:
    """Return the files whose `file_name` ends in `.json`, which excludes notes and backups."""
    return files.filter(F.col("file_name").endswith(".json"))


def _decode_content(binary_files: DataFrame) -> DataFrame:
    files = binary_files.select("path", F.col("content").cast("string"))
    return files.filter(~F.col("content").eqNullSafe(SUPERSEDED_CONTENT))


def _explode_records(files: DataFrame, records: Column) -> DataFrame:
    metadata_columns = _get_metadata_columns(files)
    exploded = files.select(
        *metadata_columns, F.posexplode(records).alias("record_index", "record")
    )
    return exploded.select(*metadata_columns, "record_index", "record.*")


def _get_metadata_columns(files: DataFrame) -> list[str]:
    return [name for name in files.columns if name != "content"]
