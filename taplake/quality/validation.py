"""Validation of landed files: record counts against the expected total, keys and types against the field rules.

Each file is parsed and validated within its own row, so only counts and violations are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taplake.functions.json_values import json_type
from taplake.operators.joins import lookup_join
from taplake.quality.rules import FieldRule, find_rule_violations, build_record_schema
from taplake.sources.json_files import file_status, parse_files, read_all_files
from taplake.storage.workspace import materialize

VIOLATION_SCHEMA = (
    "record_index int, field_name string, issue string, expected string, actual string"
)
VERDICT_SCHEMA = (
    "run_id long, files long, unreadable_files long, records long, expected_total long, violations long, "
    "count_flag int, type_flag int, verdict int"
)


def validate_files(files: DataFrame, rules: Sequence[FieldRule]) -> DataFrame:
    """Validate each file, replacing `content` with a `readable` flag, a `records` count and its `violations`.

    Violations follow `VIOLATION_SCHEMA`. An unreadable file has a single `malformed_file` violation.
    """

    def get_record_violations(record: Column, index: Column) -> Column:
        def build_violation_struct(violation: Column) -> Column:
            return F.struct(
                index.alias("record_index"),
                violation["field_name"].alias("field_name"),
                F.when(violation["value"].isNull(), "missing_key")
                .otherwise("wrong_type")
                .alias("issue"),
                violation["expected"].alias("expected"),
                json_type(violation["value"]).alias("actual"),
            )

        return F.transform(find_rule_violations(record, rules), build_violation_struct)

    violations = F.flatten(F.transform("parsed", get_record_violations))
    malformed = F.array(
        F.from_json(F.lit('{"issue": "malformed_file"}'), VIOLATION_SCHEMA)
    )
    return parse_files(files, build_record_schema(rules)).select(
        *files.drop("content").columns,
        "readable",
        "records",
        F.coalesce(violations, malformed).alias("violations")
    )


def explode_violations(validated_files: DataFrame) -> DataFrame:
    """Return one row per violation found by `validate_files`, with the file's metadata columns."""
    # An inner explode would make the optimizer validate every file twice, once just to see if it has violations.
    exploded = validated_files.select("*", F.inline_outer("violations")).filter(
        F.col("issue").isNotNull()
    )
    return exploded.drop("readable", "records", "violations")


def evaluate_runs(
    runs: DataFrame, validated_files: DataFrame, key: str = "run_id"
) -> DataFrame:
    """Return a `VERDICT_SCHEMA` row for each run (`key`, `expected_total`), including runs with no files.

    `count_flag` is 1 unless the record count matches the expected total. `type_flag` is 1 for any
    violation or unreadable file. The verdict is their sum, and only 0 passes.
    """
    readable = F.col("readable")
    run_stats = validated_files.groupBy(key).agg(
        F.count("*").alias("files"),
        F.count_if(~readable).alias("unreadable_files"),
        F.sum("records").alias("records"),
        F.sum(F.when(readable, F.size("violations")).otherwise(0)).alias("violations"),
    )
    return (
        runs.join(run_stats, key, "left")
        .fillna(0, run_stats.columns)
        .select(
            key,
            "files",
            "unreadable_files",
            "records",
            "expected_total",
            "violations",
            (~F.col("records").eqNullSafe(F.col("expected_total")))
            .cast("int")
            .alias("count_flag"),
            (F.col("violations") + F.col("unreadable_files") > 0)
            .cast("int")
            .alias("type_flag"),
        )
        .withColumn("verdict", F.col("count_flag") + F.col("type_flag"))
    )


def validate_folder(
    spark: SparkSession, folder: str, expected_total: int, rules: Sequence[FieldRule]
) -> tuple[DataFrame, DataFrame]:
    """Validate all files under a folder, from any writer, as one run. Return the verdict and violations by `path`."""
    run = spark.range(1).select(
        F.col("id").alias("run_id"),
        F.lit(expected_total).cast("long").alias("expected_total"),
    )
    validated = materialize(validate_files(read_all_files(spark, folder), rules))
    return evaluate_runs(run, validated.withColumn("run_id", F.lit(0))).drop(
        "run_id"
    ), explode_violations(validated)


def filter_passing_runs(runs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the runs that passed validation and can be promoted to silver."""
    return runs.join(verdicts.filter(F.col("verdict") == 0), "run_id", "left_semi")


def filter_failing_runs(runs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the runs that failed validation and need remediation."""
    return runs.join(verdicts.filter(F.col("verdict") > 0), "run_id", "left_semi")


def count_records(files: DataFrame) -> DataFrame:
    """Replace each file's `content` with its `status`, its `records` count and the total for its run."""
    metadata_columns = files.drop("content").columns
    file_counts = materialize(
        parse_files(files).select(
            *metadata_columns, file_status().alias("status"), "records"
        )
    )
    run_totals = file_counts.groupBy("run_id").agg(
        F.sum("records").alias("run_records")
    )
    return lookup_join(file_counts, run_totals, ["run_id"], ["file_id"])


def compute_size_histogram(files: DataFrame) -> DataFrame:
    """Return a histogram of records per file, with the total file and record counts."""
    grouped_by_size = parse_files(files.select("content")).groupBy(
        F.col("records").alias("records_in_file")
    )
    histogram = materialize(grouped_by_size.agg(F.count("*").alias("files")))
    return histogram.withColumns(
        {
            "total_files": histogram.agg(F.sum("files")).scalar(),
            "total_records": histogram.agg(
                F.sum(F.col("files") * F.col("records_in_file"))
            ).scalar(),
        }
    )
