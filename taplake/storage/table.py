"""A path-based table: a plain folder of data files written with Spark's built-in save modes."""

import json
import math
import re
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taplake.functions.comparisons import quoted, row_digest
from taplake.operators.joins import null_safe_join
from taplake.storage.paths import StoragePath
from taplake.storage.workspace import discarding_steps, materialize

# Each compaction task writes about this many files, which limits the number of undersized files.
_FILES_PER_TASK = 4

# Spark's partition overwrite modes.
_WHOLE_TABLE = "static"
_WRITTEN_PARTITIONS = "dynamic"

# Publish each task's output files on task commit instead of on job commit.
_TASK_COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}

# Spark embeds the write job's ID in each data file name.
_JOB_ID_PATTERN = r"part-\d+-([0-9a-f-]{36})[^/]*$"

_DIGEST_COLUMN = "_digest"


class TableNotReadyError(FileNotFoundError):
    """The table does not exist, or its last overwrite did not finish."""


class SchemaMismatchError(ValueError):
    """The DataFrame being written does not match the table's declared schema."""


@dataclass(frozen=True)
class Table:
    """A path-based table with a declared schema (StructType or DDL string) and at most one partition column.

    Writes match columns by name and type. Reads apply the declared schema, so a partition value such
    as `042` remains a string. If a write's tasks fail, existing rows are preserved. New rows may be
    derived from the table itself. Concurrent writers are not supported.

    Disable `rebalance` to avoid a shuffle when each task's rows already belong to one partition. If
    `digest_of` is set, the files also store a digest of those columns, which `append_unseen` reads instead.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    partition_by: str | None = None
    rows_per_file: int = 1_000_000
    file_format: str = "parquet"
    rebalance: bool = True
    digest_of: Sequence[str] = ()

    @cached_property
    def fields(self) -> StructType:
        """The declared schema as a StructType."""
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )

    def exists(self) -> bool:
        """Return whether the table has been written to, even if the write did not complete."""
        return StoragePath(self.spark, self.path).exists() or self._pending.exists()

    def is_finished(self) -> bool:
        """Return whether the table exists and its last overwrite was completed or fully staged."""
        return self._success.exists() or self.has_staged_rows()

    def has_staged_rows(self) -> bool:
        """Return whether a write was interrupted while copying staged rows into the table's folder."""
        return bool(self._pending.read_text())

    def read(self) -> DataFrame:
        """Read all rows. Raises TableNotReadyError if the table is missing or incomplete."""
        if pending := self._pending.read_text():
            staging_path, partitions = json.loads(pending)
            if not self.partition_by:
                return self._scan(staging_path)
            return (
                self._scan(self.path)
                .filter(~self._in_partitions(partitions))
                .unionByName(self._scan(staging_path))
            )
        if not self._success.exists():
            raise TableNotReadyError(f"There is no finished table at {self.path}.")
        return self._scan(self.path)

    def read_or_empty(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table has never been written."""
        return self.read() if self.exists() else self._no_rows()

    def read_partitions(self, partitions: Collection) -> DataFrame:
        """Read the given partitions, pruning all others. Use None to select the null partition."""
        return self.read().filter(self._in_partitions(partitions))

    def partition_sizes(self, df: DataFrame) -> dict:
        """Return the row count of `df` for each partition value."""
        return dict(df.groupBy(self.partition_by).count().collect())

    def create_if_absent(self) -> None:
        """Create an empty table if none exists. Called before inserts so that a failed one leaves a readable table."""
        self.recover()
        if not self.exists():
            self._success.write_text("")
        elif not self.is_finished():
            raise TableNotReadyError(
                f"The last overwrite of {self.path} did not finish."
            )

    def recover(self) -> None:
        """Complete a write that was interrupted after staging. Runs before every write, but never on reads."""
        if pending := self._pending.read_text():
            staged = self._scan(json.loads(pending)[0])
            if self.partition_by:
                self._replace(self._packed(staged), _WRITTEN_PARTITIONS)
            else:
                self._replace(staged, _WHOLE_TABLE)
            self._pending.write_text("")

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table.

        Spark deletes an unpartitioned table before overwriting it, so in that case the new rows are
        first written to a staging folder. Reads use the staged rows until the copy completes.
        """
        self.recover()
        if not self.is_finished():
            self._replace(self._balanced(df), _WHOLE_TABLE)
        elif self.partition_by:
            self.rewrite(df)
        else:
            self._replace_through_staging(df)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        self.create_if_absent()
        self._replace(self._balanced(df), _WRITTEN_PARTITIONS)

    def append(self, df: DataFrame, keep_finished_tasks: bool = False) -> None:
        """Append rows as new files. A failed job commits nothing unless `keep_finished_tasks` is set."""
        self.create_if_absent()
        options = _TASK_COMMIT_OPTIONS if keep_finished_tasks else {}
        self._writer(self._balanced(df)).options(**options).mode("append").save(
            self.path
        )

    def append_unseen(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Append the rows whose key is not already in the table, using null-safe equality.

        Keys must be unique in `df`. Idempotent, even when retried after a failure.
        If `key_cols` includes the partition column, only the partitions present in `df` are searched.
        """
        if not self.exists():
            self.append(df)
            return
        with discarding_steps(self.spark):
            df = self._declared_columns(materialize(df, self.spark))
            self.recover()
            existing = self.read()
            if (
                self.digest_of
                and set(key_cols) == set(self.digest_of)
                and (digests := self._stored_digests())
            ):
                existing, df = digests, df.withColumn(
                    _DIGEST_COLUMN, row_digest(self.digest_of)
                )
                key_cols = [_DIGEST_COLUMN, *({self.partition_by} & set(key_cols))]
            if self.partition_by in key_cols:
                existing = existing.filter(
                    self._in_partitions(self.partition_sizes(df))
                )
            # Semi-join against the batch first to avoid shuffling the table when the batch is small.
            matched_keys = null_safe_join(
                existing.select(*key_cols), df.select(*key_cols), key_cols, "left_semi"
            )
            self.append(null_safe_join(df, matched_keys, key_cols, "left_anti"))

    def upsert(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Upsert `df` on `key_cols`, replacing matching rows regardless of their partition."""
        if not self.exists():
            self.append(df)
            return
        with discarding_steps(self.spark):
            df = self._declared_columns(materialize(df, self.spark))
            self._exchange(df.select(*key_cols).distinct(), df)

    def delete(self, keys: DataFrame) -> None:
        """Delete the rows that match a row in `keys`, using all columns of `keys` as the join key."""
        self._exchange(keys, self._no_rows())

    def rewrite(self, df: DataFrame, partitions: Collection | None = None) -> None:
        """Overwrite the given partitions (default: all) of a partitioned table, truncating those absent from `df`.

        The data is written only once. Spark swaps the partitions one by one after all tasks have succeeded.
        """
        self.recover()
        previous_job_ids = self._writing_jobs()
        self._replace(self._balanced(df), _WRITTEN_PARTITIONS)
        job_id = F.regexp_extract("_metadata.file_name", _JOB_ID_PATTERN, 1)
        stale_rows = self._scan(self.path).filter(
            ~job_id.isin(list(self._writing_jobs() - previous_job_ids))
        )
        if partitions is not None:
            stale_rows = stale_rows.filter(self._in_partitions(partitions))
        for value in self.partition_sizes(stale_rows):
            self._empty_partition(value)

    def repack(self, partitions: Collection) -> None:
        """Compact each given partition into one file, or into nearly full files if it exceeds `rows_per_file`.

        The rows are written to a staging folder first, so a failure at any point causes no data loss.
        """
        self.recover()
        self._replace_through_staging(
            self.read_partitions(partitions), list(partitions)
        )

    @property
    def _staging(self) -> str:
        return f"{self.path.rstrip('/')}.staging"

    @cached_property
    def _pending(self) -> StoragePath:
        """The marker file that points to staged rows waiting to be copied. Cleared once the copy completes."""
        return StoragePath(self.spark, f"{self._staging}/_PENDING")

    @cached_property
    def _success(self) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/_SUCCESS")

    def _in_partitions(self, partitions: Collection) -> Column:
        partition_col = F.col(self.partition_by)
        matches_value = partition_col.isNotNull() & partition_col.isin(
            [value for value in partitions if value is not None]
        )
        return (
            matches_value | partition_col.isNull()
            if None in partitions
            else matches_value
        )

    def _exchange(self, delete_keys: DataFrame, new_rows: DataFrame) -> None:
        """Delete the rows matching `delete_keys` and insert `new_rows`, rewriting only the affected partitions."""
        self.recover()
        key_cols = delete_keys.columns
        existing = self.read()
        retained = null_safe_join(existing, delete_keys, key_cols, "left_anti")
        if self.partition_by:
            deleted = (
                delete_keys
                if self.partition_by in key_cols
                else null_safe_join(existing, delete_keys, key_cols, "left_semi")
            )
            affected_partitions = self.partition_sizes(
                deleted.select(self.partition_by).union(
                    new_rows.select(self.partition_by)
                )
            )
            if affected_partitions:
                self.rewrite(
                    retained.filter(
                        self._in_partitions(affected_partitions)
                    ).unionByName(new_rows),
                    affected_partitions,
                )
        elif not delete_keys.isEmpty():
            self.overwrite(retained.unionByName(new_rows))

    def _replace_through_staging(
        self, df: DataFrame, partitions: list | None = None
    ) -> None:
        staging_path = f"{self._staging}/{uuid.uuid4().hex}"
        try:
            self._declared_columns(df).write.format(self.file_format).mode(
                "errorifexists"
            ).save(staging_path)
        except Exception:
            StoragePath(self.spark, staging_path).remove()
            raise
        self._pending.write_text(json.dumps([staging_path, partitions], default=str))
        self.recover()
        StoragePath(self.spark, staging_path).remove()

    def _writing_jobs(self) -> set[str]:
        """Return the IDs of the jobs that wrote the data files. Files not named by Spark map to an empty string."""
        return {
            "".join(re.findall(_JOB_ID_PATTERN, file))
            for file in self._scan(self.path).inputFiles()
        }

    def _stored_digests(self) -> DataFrame | None:
        """Return the existing rows with their digests, or None if another writer added rows without one."""
        schema_with_digest = StructType([*self.fields]).add(_DIGEST_COLUMN, "binary")
        existing = (
            self.spark.read.format(self.file_format)
            .schema(schema_with_digest)
            .load(self.path)
        )
        return (
            existing
            if existing.filter(F.col(_DIGEST_COLUMN).isNull()).isEmpty()
            else None
        )

    def _empty_partition(self, value) -> None:
        """Truncate a partition with a static overwrite, since a dynamic one skips partitions that receive no rows."""
        reader = self.spark.read.format(self.file_format).schema(self.fields)
        existing = reader.option("partitionOverwriteMode", "static").load(self.path)
        statement = f"INSERT OVERWRITE {{stored}} PARTITION ({self.partition_by} = :value) TABLE {{nothing}}"
        self.spark.sql(
            statement,
            {"value": value},
            stored=existing,
            nothing=self._no_rows().drop(self.partition_by),
        )

    def _no_rows(self) -> DataFrame:
        null_cols = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.fields
        )
        return self.spark.range(1).select(*null_cols).limit(0)

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Coalesce small partitions and split skewed ones, which a plain repartition would send to a single task."""
        df = self._declared_columns(df)
        return (
            df.hint("rebalance", self.partition_by)
            if self.partition_by and self.rebalance
            else df
        )

    def _packed(self, df: DataFrame) -> DataFrame:
        """Repartition for compaction: send each small partition to one task and salt large ones in proportion to size."""
        partition_col = F.col(self.partition_by)
        rows_per_task = self.rows_per_file * _FILES_PER_TASK
        sizes = self.partition_sizes(df)
        salt_counts = {
            value: math.ceil(size / rows_per_task)
            for value, size in sizes.items()
            if size > rows_per_task
        }
        num_salts = F.coalesce(
            *(
                F.when(partition_col.eqNullSafe(value), salt_counts[value])
                for value in salt_counts
            ),
            F.lit(1),
        )
        return df.repartition(partition_col, F.pmod(F.xxhash64(*df.columns), num_salts))

    def _replace(self, df: DataFrame, overwrite_mode: str) -> None:
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        ).save(self.path)
        if not self._success.exists():
            self._success.write_text("")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self.digest_of:
            df = df.withColumn(_DIGEST_COLUMN, row_digest(self.digest_of))
        writer = df.write.format(self.file_format).option(
            "maxRecordsPerFile", self.rows_per_file
        )
        return writer.partitionBy(self.partition_by) if self.partition_by else writer

    def _scan(self, path: str) -> DataFrame:
        df = self.spark.read.format(self.file_format).schema(self.fields).load(path)
        return df.select(*map(quoted, self.fields.names))

    def _declared_columns(self, df: DataFrame) -> DataFrame:
        df = df.select(*map(quoted, self.fields.names))
        expected_schema = self.fields.simpleString()
        actual_schema = df.schema.simpleString()
        if actual_schema != expected_schema:
            raise SchemaMismatchError(
                f"{self.path} declares {expected_schema}, but the rows have {actual_schema}."
            )
        return df
