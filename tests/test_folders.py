"""Tests for validating externally written folders. The malformed files are synthetic."""

import pyarrow.parquet as pq
import pytest

from taplake.cli import VALIDATION_FAILED, main
from taplake.quality.folders import check_folders
from tests.support import to_json_array, make_df, record, collect_tuples

TOTALS_SCHEMA = "folder string, expected_total long"
VALID_CONTENT = to_json_array(record("a"), record("a")).encode()
INVALID_CONTENT = to_json_array(*[record("b", name=None)] * 11).encode()
NON_UTF8_CONTENT = VALID_CONTENT.replace(b"Brewery", b"Br\xe4uery")


def write_files(root, contents):
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)


def test_check_folders_reports_all_files_and_writes_violations_in_order(
    spark, tmp_path, many_tasks
):
    root = tmp_path / "landing"
    report_dir = tmp_path / "report"
    contents = {
        "fine/1 ü%20.json": VALID_CONTENT,
        "fine/.draft": b"[",
        "mixed/1.json": INVALID_CONTENT,
        "mixed/_2": b"",
        "mixed/deep/er/3.json": NON_UTF8_CONTENT,
        "unlisted/1.json": b"[",
    }
    write_files(root, contents)
    (root / "empty").mkdir()
    totals_df = make_df(
        spark,
        TOTALS_SCHEMA,
        [("fine", 2), ("mixed", 12), ("empty", 0), ("missing", None)],
    )

    assert collect_tuples(check_folders(str(root), totals_df, str(report_dir))) == [
        ("empty", None, None, None, None, None, 0),
        ("fine", "1 ü%20.json", len(VALID_CONTENT), True, 2, 0, 0),
        ("missing", None, None, None, None, None, 1),
        ("mixed", "1.json", len(INVALID_CONTENT), True, 11, 11, 2),
        ("mixed", "_2", 0, False, 0, 1, 2),
        ("mixed", "deep/er/3.json", len(NON_UTF8_CONTENT), False, 0, 1, 2),
    ]
    violations = [
        row
        for part_file in sorted(report_dir.glob("part-*"))
        for row in pq.read_table(part_file).to_pylist()
    ]
    expected = [
        *(("1.json", index) for index in range(11)),
        ("_2", None),
        ("deep/er/3.json", None),
    ]
    assert [(row["file_name"], row["record_index"]) for row in violations] == expected
    assert {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    } == contents


def test_check_folders_rejects_report_path_inside_input_root(spark, tmp_path):
    with pytest.raises(ValueError, match="overlap"):
        check_folders(
            str(tmp_path), make_df(spark, TOTALS_SCHEMA, []), str(tmp_path / "report")
        )


@pytest.mark.parametrize("total, status", [(2, 0), (3, VALIDATION_FAILED)])
def test_cli_reads_expected_totals_from_csv(spark, tmp_path, total, status):
    write_files(
        tmp_path,
        {"landing/a/1.json": VALID_CONTENT, "totals.csv": f"a,{total}\n".encode()},
    )
    paths = [str(tmp_path / name) for name in ("landing", "totals.csv", "report")]
    assert main(["check-folders", *paths], spark) == status
