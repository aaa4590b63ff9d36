"""The landing zone (bronze layer): raw source records for each feed and ingest date.

<folder>/feed_id=7/PART_1_AT_2025_04_11.json    one JSON array of records
<folder>/_log/runs                              the current run and expected total per feed and date
<folder>/_log/failed_runs                       failed runs and their failure reasons
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taplake.operators.rows import explode_sequence
from taplake.operators.sizes import get_target_parallelism
from taplake.storage.named_files import read_named_files, write_file_chunks
from taplake.storage.table import Table

FEED_DAY_KEY = ["feed_id", "ingest_date"]

# A full file is about 0.5 MB.
FILES_PER_TASK = 500

LOG_FOLDER = "_log"

# Tombstone for files left over after a rerun produces fewer parts. It parses as an empty JSON
# array; the folder readers detect it by its padding and exclude it from file counts.
SUPERSEDED_CONTENT = "[" + " \t" * 4 + "]\n"

_RUN_SCHEMA = "run_id long, feed_id long, ingest_date date"


@dataclass(frozen=True)
class LandingZone:
    """Reads and writes a landing folder, locating files through the run log instead of directory listings.

    Set `folder_per` to `run_id` to retain multiple runs for the same feed and date.
    """

    spark: SparkSession
    folder: str
    folder_per: Literal["feed_id", "run_id"] = "feed_id"

    @property
    def slot(self) -> list[str]:
        """The upsert key: a run replaces the files of an earlier run with the same values in these columns."""
        return [self.folder_per, "ingest_date"]

    @property
    def runs(self) -> Table:
        """The run log: the landed run, source-reported total and file count for each feed and date."""
        schema = f"{_RUN_SCHEMA}, expected_total long, parts long"
        return Table(
            self.spark, f"{self.folder}/{LOG_FOLDER}/runs", schema, "ingest_date"
        )

    @property
    def failed_runs(self) -> Table:
        """The log of runs whose extraction failed."""
        schema = f"{_RUN_SCHEMA}, problem string, pages long, pages_stored long"
        return Table(
            self.spark, f"{self.folder}/{LOG_FOLDER}/failed_runs", schema, "ingest_date"
        )

    def landed_runs(self, ingest_dates: Collection[date] | None = None) -> DataFrame:
        """Return the landed runs for `ingest_dates`, or for all dates by default."""
        return (
            self.runs.read()
            if ingest_dates is None
            else self.runs.read_partitions(ingest_dates)
        )

    def not_overtaken(self, runs: DataFrame) -> DataFrame:
        """Filter out runs that would overwrite a newer landed run."""
        landed = self.runs.read_or_empty().select(
            *self.slot, F.col("run_id").alias("landed_run_id")
        )
        is_current = F.col("run_id") >= F.coalesce("landed_run_id", "run_id")
        return (
            runs.join(landed, self.slot, "left")
            .filter(is_current)
            .drop("landed_run_id")
        )

    def store(self, runs: DataFrame, chunks: DataFrame) -> None:
        """Write the files for `runs` from chunks (see `write_file_chunks`) with the `slot` columns and a `part`.

        Other dates are unaffected. Files are never deleted: if an earlier run for the same date
        had more files, the stale ones are overwritten with `SUPERSEDED_CONTENT`.
        """
        if self.runs.exists():
            chunks = chunks.unionByName(
                self._surplus_parts(runs), allowMissingColumns=True
            )
        write_file_chunks(
            chunks.withColumn("relative_path", self._relative_path()), self.folder
        )
        self.runs.upsert(runs, self.slot)

    def copy_from(self, source: "LandingZone", runs: DataFrame) -> None:
        """Copy `runs` and their files from another landing zone using `store`."""
        part = F.split_part("file_name", F.lit("_"), F.lit(2)).cast("long")
        self.store(
            runs, _as_whole_file_chunks(source.files_of(runs).withColumn("part", part))
        )

    def files_of(self, runs: DataFrame) -> DataFrame:
        """Read the files of landed `runs` as `file_id`, `run_id`, `feed_id`, `ingest_date`, `file_name`, `content`.

        A missing file fails the job that reads it.
        """
        missing_file_error = F.raise_error(
            F.concat(
                F.lit(f"A landed file is missing from {self.folder}: "), "relative_path"
            )
        )
        return (
            self._logged_files(runs)
            .withColumn("content", F.coalesce("content", missing_file_error))
            .drop("relative_path")
        )

    def remaining_files_of(self, runs: DataFrame) -> DataFrame:
        """Like `files_of`, but skip missing files so that only the affected run fails validation."""
        return (
            self._logged_files(runs)
            .filter(F.col("content").isNotNull())
            .drop("relative_path")
        )

    def _logged_files(self, runs: DataFrame) -> DataFrame:
        """Read the files of `runs`, partitioned so that one task reads the same part of a feed for up to a month.

        Consecutive snapshots overlap heavily, so each task can deduplicate locally before any shuffle.
        """
        parts = explode_sequence(runs, "part", F.col("parts"), "run_id")
        month = F.trunc("ingest_date", "month")
        # Set the partition count explicitly: the paths are tiny compared to the files, so AQE would coalesce to one task.
        file_paths = parts.repartition(
            get_target_parallelism(self.spark), self.folder_per, "part", month
        ).select(
            F.xxhash64("run_id", "part").alias("file_id"),
            "run_id",
            *FEED_DAY_KEY,
            _file_name().alias("file_name"),
            self._relative_path().alias("relative_path"),
        )
        return read_named_files(file_paths, self.folder)

    def _surplus_parts(self, runs: DataFrame) -> DataFrame:
        """Return tombstone chunks for the files left over when `runs` replace runs with more parts."""
        previous = self.runs.read().select(
            *self.slot, F.col("parts").alias("earlier_parts")
        )
        stale = explode_sequence(
            runs.join(previous, self.slot),
            "number",
            F.col("earlier_parts") - F.col("parts"),
            "run_id",
        )
        stale_parts = stale.select(
            *self.slot, (F.col("parts") + F.col("number")).alias("part")
        )
        return _as_whole_file_chunks(
            stale_parts.withColumn("content", F.lit(SUPERSEDED_CONTENT))
        )

    def _relative_path(self) -> Column:
        return F.format_string(
            f"{self.folder_per}=%d/%s", self.folder_per, _file_name()
        )


def _as_whole_file_chunks(files: DataFrame) -> DataFrame:
    return files.withColumns({"position": F.lit(0), "is_whole": F.lit(True)})


def _file_name() -> Column:
    date_suffix = F.translate(F.col("ingest_date").cast("string"), "-", "_")
    return F.format_string("PART_%d_AT_%s.json", "part", date_suffix)
