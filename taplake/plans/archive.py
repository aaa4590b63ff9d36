"""The bronze archive: ingestion of landed files and schema evolution for new JSON keys."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taplake.functions.comparisons import quoted
from taplake.schemas import SOURCE_FIELDS
from taplake.sources.dataset import TABLE_SCHEMAS, table_path
from taplake.sources.json_files import parse_string_maps, parse_typed_records
from taplake.sources.landing import FEED_DAY_KEY
from taplake.storage.table import Table
from taplake.storage.workspace import discarding_steps, materialize

SIDE_COLUMN = "record_side"

# Spark takes minutes to plan queries on tables wider than this.
MAX_COLUMNS = 5000

# Separates the readable prefix from the hex-encoded key when a key cannot be used as a column name.
_ESCAPE_CHAR = "~"

_INDEX_BITS = 28


def archive_table(spark: SparkSession, dataset: str) -> Table:
    """Return the dataset's `bronze_records` table, partitioned by `ingest_date`."""
    name = "bronze_records"
    return Table(
        spark,
        table_path(dataset, name),
        TABLE_SCHEMAS[name],
        "ingest_date",
        rebalance=False,
    )


def archive_files(files: DataFrame, archive: Table) -> None:
    """Upsert the records in `files` as the snapshots for their feeds and days, without validation or cleaning.

    `files` has `file_id`, `feed_id`, `ingest_date`, `loaded_at` and `content`. Other feeds and days are
    unchanged. A record's ID depends only on its file ID and its index in the file, so it is stable across
    reruns and late-arriving files. If file IDs are sequential from 0, record IDs increase with both.
    """
    # Rotate rather than shift to preserve all bits when the file ID is a hash.
    rotated = F.shiftleft("file_id", _INDEX_BITS).bitwiseOR(
        F.shiftrightunsigned("file_id", 64 - _INDEX_BITS)
    )
    records = parse_typed_records(files).withColumn(
        "record_id", rotated.bitwiseXOR(F.col("record_index"))
    )
    archive.upsert(records, FEED_DAY_KEY)


def write_union_by_name(bronze: DataFrame, files: DataFrame, path: str) -> Table:
    """Write the union of the archive and the parseable files as a table of string columns, and return it.

    Columns are matched by exact name, and every new key adds a column; see `column_names`. The
    partition column `record_side` marks each row as `archive` or `landed`. Raises ValueError if
    there are more than `MAX_COLUMNS` keys.
    """
    with discarding_steps(bronze.sparkSession):
        landed = materialize(parse_string_maps(files))
        keys = [*SOURCE_FIELDS, *_find_new_keys(landed)]
        values = (
            F.col("record")[key].alias(name)
            for key, name in zip(keys, column_names(keys))
        )
        archived = bronze.select(*SOURCE_FIELDS, F.lit("archive").alias(SIDE_COLUMN))
        combined = landed.select(
            *values, F.lit("landed").alias(SIDE_COLUMN)
        ).unionByName(archived, allowMissingColumns=True)
        table = Table(
            bronze.sparkSession, path, combined.schema, SIDE_COLUMN, rebalance=False
        )
        table.overwrite(combined)
    return table


def column_names(keys: Sequence[str]) -> list[str]:
    """Return the column name for each JSON key, which is usually the key itself.

    Spark column names are case-insensitive. A new key that could collide with another column
    gets its hex encoding as a suffix, as in `ID~4944`, which `column_key` decodes.
    """
    lowercase_counts = Counter(key.lower() for key in [*keys, SIDE_COLUMN])

    def to_column_name(key: str) -> str:
        is_safe = (
            key and key.isascii() and key.isprintable() and _ESCAPE_CHAR not in key
        )
        if key in SOURCE_FIELDS or (is_safe and lowercase_counts[key.lower()] == 1):
            return key
        return "".join(filter(str.isalnum, key)) + _ESCAPE_CHAR + key.encode().hex()

    return list(map(to_column_name, keys))


def column_key(name: str) -> str:
    """Return the original JSON key for a column of the combined table."""
    _, separator, hex_key = name.partition(_ESCAPE_CHAR)
    return bytes.fromhex(hex_key).decode() if separator else name


def compute_column_coverage(combined: DataFrame) -> DataFrame:
    """Return each column's original key, whether it is new, and its non-null counts in archived and landed rows."""
    names = [name for name in combined.columns if name != SIDE_COLUMN]
    non_null_counts = F.array(*(F.count(quoted(name)) for name in names))
    counts_by_side = combined.groupBy(SIDE_COLUMN).agg(
        F.count("*").alias("rows"), non_null_counts.alias("filled")
    )
    side_totals = (
        F.sum(F.when(F.col(SIDE_COLUMN) == side, F.col("non_null")).otherwise(0)).alias(
            f"{side}_non_null"
        )
        for side in ("archive", "landed")
    )
    counts_by_key = F.map_from_arrays(F.lit(list(map(column_key, names))), "filled")
    return (
        counts_by_side.select(
            SIDE_COLUMN,
            "rows",
            F.explode(counts_by_key).alias("column_name", "non_null"),
        )
        .groupBy("column_name")
        .agg(
            (~F.col("column_name").isin(*SOURCE_FIELDS)).alias("is_new"),
            *side_totals,
            F.sum("rows").alias("total_rows"),
        )
    )


def _find_new_keys(landed: DataFrame) -> list[str]:
    keys = landed.select(F.explode(F.map_keys("record")).alias("key")).filter(
        ~F.col("key").isin(*SOURCE_FIELDS)
    )
    new_key_rows = keys.distinct().take(MAX_COLUMNS)
    if len(SOURCE_FIELDS) + len(new_key_rows) > MAX_COLUMNS:
        raise ValueError(
            f"The landed records have more than {MAX_COLUMNS} different keys, too many for one table."
        )
    return sorted(row.key for row in new_key_rows)
