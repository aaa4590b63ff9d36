"""End-to-end tests for the CLI."""

import re
from pathlib import Path

import pytest
from taplake.cli import VALIDATION_FAILED, main
from tests.support import to_json_array, record, collect_tuples


def test_individual_commands_run_on_any_json_folder(spark, tmp_path, capsys):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "first.json").write_text(to_json_array(record("a")))
    assert main(["silver", str(tmp_path), "--format", "orc"], spark) == 0
    (tmp_path / "landing" / "second.json").write_text(
        to_json_array(record("a"), record("b", **{"new.key": 1}))
    )
    for command in ("watch", "compact", "gold", "inspect"):
        assert main([command, str(tmp_path), "--format", "orc"], spark) == 0
    assert collect_tuples(
        spark.read.orc(str(tmp_path / "gold")), "city", "breweries_count"
    ) == [("sampleton", 2)]
    output = capsys.readouterr().out
    assert "Compacted countries: ['examplia']" in output and "total_breweries" in output

    assert main(["inspect", str(tmp_path), "--format", "orc", "--infer"], spark) == 0
    assert "new.key: long" in capsys.readouterr().out
    assert main(["check-folder", str(tmp_path / "landing"), "3"], spark) == 0
    assert (
        main(["check-folder", str(tmp_path / "landing"), "2"], spark)
        == VALIDATION_FAILED
    )


def test_check_folder_writes_all_violations_in_order(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "all.json").write_text(
        to_json_array(*[record("a", name=None)] * 45)
    )
    assert main(
        ["check-folder", f"{tmp_path}/landing", "45", "--report", f"{tmp_path}/report"],
        spark,
    )
    violations = spark.read.csv(f"{tmp_path}/report", header=True).collect()
    assert [(int(row.record_index), row.field_name) for row in violations] == [
        (index, "name") for index in range(45)
    ]
