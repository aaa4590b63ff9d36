"""Tests for reading, validating and quarantining landing files. The malformed files are synthetic."""

import json

import pytest
from taplake.quality.rules import DEFAULT_RULES, FieldRule, load_rules
from taplake.quality.validation import (
    validate_files,
    count_records,
    explode_violations,
    validate_folder,
)
from taplake.sources.dataset import read_table
from taplake.sources.json_files import (
    read_folder,
    parse_records_with_lineage,
    parse_typed_records,
)
from tests.support import (
    to_json_array,
    day,
    make_df,
    record,
    make_table_df,
    collect_tuples,
)

FILE_CONTENTS = [
    to_json_array(record("a")),
    to_json_array(record("b")),
    to_json_array(record("c"), record("d", name=None, city=5)),
    '[{"id": "cut off',
]


@pytest.fixture
def files(spark):
    rows = [
        dict(
            file_id=index,
            run_id=index,
            ingest_date=day(1),
            file_name="PART_1.json",
            content=content,
        )
        for index, content in enumerate(FILE_CONTENTS)
    ]
    return make_table_df(spark, "landing_files", rows)


def test_default_rules_match_sample_dataset(spark, sample):
    assert sorted(load_rules(read_table(spark, sample, "field_rules"))) == sorted(
        DEFAULT_RULES
    )


def test_malformed_file_yields_null_row_or_raises_in_strict_mode(spark, tmp_path):
    (tmp_path / "good.json").write_text(
        json.dumps([{"id": 7, "name": {"a": [1, 2]}, "ID": "x"}], indent=2)
    )
    (tmp_path / "cut.txt").write_text('[{"id": "a"}, {"id"')
    records_df = parse_typed_records(read_folder(spark, str(tmp_path)))
    assert collect_tuples(records_df, "id", "name") == [
        (None, None),
        ("7", '{"a":[1,2]}'),
    ]
    assert (
        parse_typed_records(
            read_folder(spark, str(tmp_path), "*.json"), strict=True
        ).count()
        == 1
    )
    with pytest.raises(Exception, match="Not a JSON array of objects.*cut.txt"):
        parse_typed_records(read_folder(spark, str(tmp_path)), strict=True).count()


def test_rules_support_arbitrary_keys_and_types(spark):
    rules = [FieldRule("a.b", "number", False), FieldRule("Tags", "array", True)]
    content = to_json_array(
        {"a.b": 1.5, "Tags": None}, {"a.b": None, "tags": []}, {"a.b": "1", "Tags": {}}
    )
    single_file_df = make_df(spark, "content string", [(content,)])
    assert collect_tuples(
        explode_violations(validate_files(single_file_df, rules))
    ) == [
        (1, "Tags", "missing_key", "array or null", None),
        (1, "a.b", "wrong_type", "number", "null"),
        (2, "Tags", "wrong_type", "array or null", "object"),
        (2, "a.b", "wrong_type", "number", "string"),
    ]
    assert explode_violations(validate_files(single_file_df, [])).isEmpty()


def test_folder_is_validated_as_one_run_including_unexpected_files(spark, tmp_path):
    (tmp_path / "PART_1.json").write_text(FILE_CONTENTS[0])
    assert collect_tuples(
        validate_folder(spark, str(tmp_path), 1, DEFAULT_RULES)[0], "files", "verdict"
    ) == [(1, 0)]

    (tmp_path / "PART_1.json.bak").write_text(FILE_CONTENTS[2])
    verdict_df, violations_df = validate_folder(spark, str(tmp_path), 1, DEFAULT_RULES)
    assert collect_tuples(verdict_df, "files", "records", "verdict") == [(2, 3, 2)]
    backup_uri = f"file:{tmp_path}/PART_1.json.bak"
    assert collect_tuples(violations_df, "path", "record_index", "field_name") == [
        (backup_uri, 1, "city"),
        (backup_uri, 1, "name"),
    ]


def test_files_spark_would_skip_fail_folder_validation(spark, tmp_path):
    (tmp_path / "deep" / "_er").mkdir(parents=True)
    contents = {
        "PART_1.json": FILE_CONTENTS[0],
        "PART_2.json": "",
        "deep/_er/_PART_3.json": FILE_CONTENTS[3],
        ".hidden": "x",
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    verdict_df, violations_df = validate_folder(spark, str(tmp_path), 1, DEFAULT_RULES)
    assert collect_tuples(verdict_df, "files", "unreadable_files", "verdict") == [
        (3, 2, 1)
    ]
    assert collect_tuples(violations_df, "path") == [
        (f"file:{tmp_path}/{name}",) for name in list(contents)[1:3]
    ]


def test_trailing_text_after_first_json_value_is_invalid(spark):
    suffixes = [
        '],"x":[1',
        '],"closed":true}',
        "]}}",
        ']},"envelope":{"x":[[]',
        "],[",
        ",[]",
        ']},"y":{"z":[',
    ]
    rows = [
        (index, 1, '[{"id":"a"}]' + suffix) for index, suffix in enumerate(suffixes)
    ]
    files_df = make_df(spark, "file_id long, run_id long, content string", rows)
    assert set(collect_tuples(count_records(files_df), "status", "records")) == {
        ("invalid_json", 0)
    }
    assert collect_tuples(parse_typed_records(files_df), "id") == [(None,)] * len(
        suffixes
    )
