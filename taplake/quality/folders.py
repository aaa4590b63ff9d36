"""Full validation of landing folders from any producer, based on their actual contents rather than a log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taplake.operators.joins import lookup_join
from taplake.quality.rules import DEFAULT_RULES, FieldRule
from taplake.quality.validation import validate_files, evaluate_runs, explode_violations
from taplake.storage.named_files import list_folders, read_named_files
from taplake.storage.paths import require_disjoint_paths
from taplake.storage.workspace import materialize

_FILE_KEY = ["folder", "file_name"]


def check_folders(
    root: str,
    folders: DataFrame,
    report_path: str,
    rules: Sequence[FieldRule] = DEFAULT_RULES,
) -> DataFrame:
    """Validate each of `folders` as one run, write a violation report, and return a summary of every file found.

    `folders` has one row per `folder`, relative to `root`, with its `expected_total`; a null total
    fails validation. Files are listed recursively, including empty ones, but dot-prefixed files and
    subfolders are skipped. A file that is not a UTF-8 JSON array of objects fails only its own folder.
    Input files are never modified. `report_path` must be a new folder outside `root`. Violations are
    written there as Parquet, ordered by folder, file name and record.

    Returns one row per file with its `folder`, `file_name`, `size_bytes`, `readable` flag, `records` count,
    row count in the written report (`report_rows`) and its folder's `verdict`. An empty or missing folder
    yields one row with only the folder and verdict, since object stores cannot distinguish the two.
    """
    spark = folders.sparkSession
    require_disjoint_paths(spark, root, report_path)
    folders = materialize(folders.select("folder", "expected_total"))
    listed_files = list_folders(folders, root).withColumn(
        "relative_path", F.concat_ws("/", *_FILE_KEY)
    )
    files = read_named_files(listed_files, root).select(
        *_FILE_KEY, "size_bytes", F.try_validate_utf8("content").alias("content")
    )
    checked_files = materialize(validate_files(files, rules))

    violations = explode_violations(checked_files.drop("size_bytes"))
    violations.orderBy(*_FILE_KEY, "record_index", "field_name").write.mode(
        "errorifexists"
    ).parquet(report_path)
    written_report = spark.read.schema(violations.schema).parquet(report_path)
    report_counts = written_report.groupBy(*_FILE_KEY).agg(
        F.count("*").alias("report_rows")
    )
    file_summary = (
        checked_files.drop("violations")
        .join(report_counts, _FILE_KEY, "left")
        .fillna(0, ["report_rows"])
    )

    verdicts = materialize(evaluate_runs(folders, checked_files, key="folder"))
    with_verdicts = lookup_join(
        file_summary, verdicts.select("folder", "verdict"), ["folder"], ["file_name"]
    )
    return with_verdicts.unionByName(
        verdicts.filter("files = 0").select("folder", "verdict"),
        allowMissingColumns=True,
    )
