"""Run-level and record-level quarantine that keeps invalid data out of silver."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taplake.functions.json_values import parse_array_as_strings, string_value
from taplake.operators.joins import lookup_join
from taplake.quality.rules import FieldRule, find_rule_violations, build_record_schema
from taplake.quality.validation import (
    VIOLATION_SCHEMA,
    validate_files,
    filter_failing_runs,
    evaluate_runs,
    explode_violations,
)
from taplake.schedule import SILVER_TASK
from taplake.schemas import SOURCE_DDL, SOURCE_FIELDS
from taplake.sources.json_files import parse_files
from taplake.sources.landing import FILES_PER_TASK
from taplake.storage.table import Table
from taplake.storage.workspace import materialize

REMEDIATION_BRANCH = "remediation"

# Takes runs and returns their files: `file_id`, `run_id`, `ingest_date`, `file_name` and `content`.
FileReader = Callable[[DataFrame], DataFrame]

FILE_KEY = ["ingest_date", "run_id", "file_id"]
RECORD_KEY = [*FILE_KEY, "record_index"]

_FILE_KEY_SCHEMA = "ingest_date date, run_id long, file_id long"


@dataclass(frozen=True)
class Quarantine:
    """Tables of rejected data awaiting remediation, partitioned by `ingest_date`."""

    spark: SparkSession
    folder: str

    @property
    def files(self) -> Table:
        """Rejected files, with their content unchanged."""
        return self._table("files", "file_name string, content string")

    @property
    def violations(self) -> Table:
        """Violations found in the rejected files."""
        return self._table("violations", VIOLATION_SCHEMA)

    @property
    def records(self) -> Table:
        """Individual rejected records, with the fields that violate a rule."""
        return self._table(
            "records",
            "record_index int, id string, broken_fields string, record_json string",
        )

    @property
    def messages(self) -> Table:
        """Escalations to the ingestion team for each feed and day with no successful attempt, with the last run attempted."""
        schema = "ingest_date date, feed_id long, run_id long, message string"
        return Table(self.spark, f"{self.folder}/messages", schema, "ingest_date")

    def hold(self, files: DataFrame, checked_files: DataFrame) -> None:
        """Idempotently store rejected files and the violations found by `validate_files`."""
        self.files.append_unseen(files, FILE_KEY)
        self.violations.append_unseen(
            explode_violations(checked_files), [*RECORD_KEY, "field_name"]
        )

    def _table(self, name: str, columns_ddl: str) -> Table:
        return Table(
            self.spark,
            f"{self.folder}/{name}",
            f"{_FILE_KEY_SCHEMA}, {columns_ddl}",
            "ingest_date",
        )


def accepted_records_table(spark: SparkSession, path: str) -> Table:
    """Return the table of records that passed every rule, with their position in the landed files."""
    return Table(
        spark,
        path,
        f"{_FILE_KEY_SCHEMA}, record_index int, {SOURCE_DDL}",
        "ingest_date",
        rebalance=False,
    )


def make_table_file_reader(files: DataFrame) -> FileReader:
    """Create a `FileReader` for files stored as table rows."""
    return lambda runs: lookup_join(
        files,
        runs.select("run_id"),
        ["run_id"],
        ["file_id"],
        "left_semi",
        FILES_PER_TASK,
    )


def validate_and_quarantine_runs(
    runs: DataFrame,
    read_files: FileReader,
    rules: Sequence[FieldRule],
    quarantine: Quarantine,
) -> DataFrame:
    """Validate `runs`, quarantine all files and violations of failed runs, and return the verdicts.

    Each verdict includes the run's downstream `branch`. Quarantine writes are idempotent.
    """
    checked_files = materialize(
        validate_files(read_files(runs).select(*FILE_KEY, "content"), rules)
    )
    branch = F.when(F.col("verdict") == 0, SILVER_TASK).otherwise(REMEDIATION_BRANCH)
    verdicts = materialize(
        evaluate_runs(runs, checked_files).withColumn("branch", branch)
    )
    # Any violation fails its run, so all violations can be quarantined without filtering.
    quarantine.hold(read_files(filter_failing_runs(runs, verdicts)), checked_files)
    return verdicts


def build_quarantine_report(verdicts: DataFrame, quarantine: Quarantine) -> DataFrame:
    """Return each run's verdict, branch, `passed_records`, and counts of quarantined files and violations."""
    passed_records = F.when(F.col("branch") == SILVER_TASK, F.col("records"))
    report = verdicts.select(
        "run_id", "verdict", "branch", passed_records.alias("passed_records")
    )
    for name, table in (
        ("quarantined_files", quarantine.files),
        ("quarantined_violations", quarantine.violations),
    ):
        report = report.join(
            table.read().groupBy("run_id").agg(F.count("*").alias(name)),
            "run_id",
            "left",
        )
    return report.fillna(0)


def split_records(
    files: DataFrame,
    rules: Sequence[FieldRule],
    accepted_table: Table,
    quarantine: Quarantine,
) -> None:
    """Accept valid records and quarantine the rest, so one invalid record cannot block its run.

    Unreadable files are quarantined whole. Files are read once, and writes are idempotent.
    """
    classified = materialize(_classify_records(files, rules))

    def select_by_outcome(outcome: str) -> DataFrame:
        return classified.filter(F.col(outcome).isNotNull()).select(
            *RECORD_KEY, f"{outcome}.*"
        )

    accepted_table.append_unseen(select_by_outcome("accepted"), RECORD_KEY)
    quarantine.records.append_unseen(select_by_outcome("rejected"), RECORD_KEY)
    quarantine.files.append_unseen(select_by_outcome("unreadable"), FILE_KEY)


def _classify_records(files: DataFrame, rules: Sequence[FieldRule]) -> DataFrame:
    """Return one row per record or unreadable file, with its data in the `accepted`, `rejected` or `unreadable` column."""
    is_readable = F.col("readable")
    record = F.col("entry.parsed")
    has_violations = F.size("broken") > 0
    entries = F.arrays_zip(
        "parsed", parse_array_as_strings(F.col("content")).alias("text")
    )
    # Drop the content before exploding to avoid copying the whole file into every record.
    per_file = parse_files(files, build_record_schema(rules, *SOURCE_FIELDS)).select(
        *FILE_KEY,
        F.when(~is_readable, F.struct("file_name", "content")).alias("unreadable"),
        F.when(is_readable, entries).alias("entries"),
    )
    records = per_file.select(
        *FILE_KEY,
        "unreadable",
        F.posexplode_outer("entries").alias("record_index", "entry"),
    )

    accepted_struct = F.struct(
        *(record[name].cast("string").alias(name) for name in SOURCE_FIELDS)
    )
    rejected_struct = F.struct(
        string_value(record["id"]).alias("id"),
        F.array_join("broken", ",").alias("broken_fields"),
        F.col("entry.text").alias("record_json"),
    )
    return records.withColumn(
        "broken",
        F.when(record.isNotNull(), find_rule_violations(record, rules)["field_name"]),
    ).select(
        *RECORD_KEY,
        "unreadable",
        F.when(record.isNotNull() & ~has_violations, accepted_struct).alias("accepted"),
        F.when(has_violations, rejected_struct).alias("rejected"),
    )
