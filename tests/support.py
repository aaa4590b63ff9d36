"""Shared helpers for building test data and comparing results."""

import json
import math
from collections.abc import Iterable
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from taplake.schemas import SOURCE_FIELDS
from taplake.sources.dataset import TABLE_SCHEMAS
from taplake.sources.fetchers import latest_responses
from taplake.sources.paged_api import PagedSource


def record(listing_id: str | None, **fields) -> dict:
    """Build a synthetic source record with valid defaults, overridden by `fields`."""
    required = dict(
        name=f"Brewery {listing_id}",
        brewery_type="micro",
        postal_code="12345",
        country="Examplia",
    )
    location = dict(city="Sampleton", state="North", state_province="North")
    return {
        **dict.fromkeys(SOURCE_FIELDS),
        "id": listing_id,
        **required,
        **location,
        **fields,
    }


def to_json_array(*elements) -> str:
    return json.dumps(list(elements))


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write a Parquet dataset, leaving unspecified tables empty. Schema parsing requires an active SparkSession."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def make_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from `rows`, using Arrow so that its plan needs no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_table_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the given dataset table."""
    return make_df(spark, TABLE_SCHEMAS[table_name], rows)


def make_snapshots(*daily_records: list[dict], feed_id: int = 1) -> list[dict]:
    """Build bronze rows for consecutive daily snapshots, starting on `day(1)`."""
    return [
        dict(
            fields,
            record_id=feed_id * 10_000 + day_number * 1000 + index,
            feed_id=feed_id,
            ingest_date=day(day_number),
        )
        for day_number, records in enumerate(daily_records, start=1)
        for index, fields in enumerate(records)
    ]


def day(day_number: int) -> date:
    return date(2025, 4, day_number)


def make_recorded_api(
    spark: SparkSession, *runs: tuple, page_size: int = 2
) -> PagedSource:
    """Build a source that replays each (run ID, feed ID, date, total, page bodies) run. A None body is a timeout."""
    metadata, responses = [], []
    for run_id, feed_id, ingest_date, total, bodies in runs:
        body = json.dumps({"total": total})
        metadata.append(
            dict(
                run_id=run_id,
                feed_id=feed_id,
                ingest_date=ingest_date,
                status_code=200,
                body=body,
            )
        )
        for page, body in enumerate(bodies, start=1):
            status = body and 200
            responses.append(
                dict(
                    response_id=len(responses),
                    run_id=run_id,
                    page=page,
                    status_code=status,
                    body=body,
                )
            )
    responses_df = make_table_df(spark, "api_pages", responses)
    return PagedSource(
        make_table_df(spark, "api_meta", metadata),
        latest_responses(responses_df),
        page_size,
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, selecting only `columns` if given."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def get_shuffle_metrics(
    df: DataFrame, column: str, metric: str = "shuffleRecordsWritten"
) -> list[int]:
    """Execute `df` and return `metric` (records written by default) for each shuffle that includes `column`."""
    df.collect()
    metric_values = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames()):
            metric_values.append(node.metrics().apply(metric).value())
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            nodes += [
                node.children().apply(index) for index in range(node.children().size())
            ]
    return metric_values


def run_sql(dataset: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against a dataset and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{dataset}/{name}.parquet'"
            )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def run_sql_as_dicts(dataset: str, statement: str) -> list[dict]:
    columns, rows = run_sql(dataset, statement)
    return [dict(zip(columns, row)) for row in rows]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring row order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        approx_row = tuple(
            pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )
        assert (
            actual_row == expected_row or actual_row == approx_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def great_circle_m(point1: tuple[float, float], point2: tuple[float, float]) -> float:
    """Return the haversine distance in metres between two (latitude, longitude) pairs."""
    (lat1, lon1), (lat2, lon2) = map(math.radians, point1), map(math.radians, point2)
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(min(1.0, math.sqrt(math.sin((lat1 - lat2) / 2) ** 2 + lon_term)))
    )


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using depth-first search."""
    neighbours = {node: [] for node in nodes}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    labels = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = start
                stack += neighbours[node]
    return labels


def list_data_files(folder: Path | str) -> set[Path]:
    return set(Path(folder).rglob("part-*.parquet"))


def count_stored_rows(folder: Path | str) -> int:
    return sum(pq.read_metadata(file).num_rows for file in list_data_files(folder))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def to_sort_key(value):
        return (
            (0,)
            if value is None
            else (1, round(value, 6) if isinstance(value, float) else value)
        )

    return sorted(map(tuple, rows), key=lambda row: tuple(map(to_sort_key, row)))
