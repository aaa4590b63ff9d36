"""Remediation: repair quarantined records with recoverable violations and move them to the accepted table.

A violation is recoverable if the fix is unambiguous: a number where a string is expected, a missing
nullable key, or a value that the record holds under another key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taplake.functions.json_values import json_type
from taplake.functions.text import empty_to_null
from taplake.operators.rows import with_column_evaluated_once
from taplake.quality.quarantine import RECORD_KEY, Quarantine
from taplake.quality.rules import FieldRule, find_rule_violations, build_record_schema
from taplake.schemas import SOURCE_FIELDS
from taplake.storage.table import Table
from taplake.storage.workspace import materialize

# Maps a field to an equivalent key to read when the field is missing or null.
FALLBACK_KEYS = {
    "postal_code": "zip",
    "state": "state_province",
    "state_province": "state",
}


def repair_records(
    rejected: DataFrame,
    rules: Sequence[FieldRule],
    fallback_keys: Mapping[str, str] = FALLBACK_KEYS,
) -> DataFrame:
    """Repair and revalidate rows of `Quarantine.records`.

    Returns each record's key, source fields, original `broken_fields` and `unmended_fields`, which
    lists the fields that still violate a rule, or is null if there are none.
    """
    record_schema = build_record_schema(rules, *SOURCE_FIELDS, *fallback_keys.values())
    original = F.col("given")
    repaired = F.col("mended")
    values = {name: original[name] for name in SOURCE_FIELDS}
    values |= {
        rule.field_name: _repair_value(
            original, rule, fallback_keys.get(rule.field_name)
        )
        for rule in rules
    }

    records = with_column_evaluated_once(
        rejected, "given", F.from_json("record_json", record_schema)
    )
    records = with_column_evaluated_once(
        records,
        "mended",
        F.struct(*(value.alias(name) for name, value in values.items())),
    )
    return records.select(
        *RECORD_KEY,
        *(repaired[name].cast("string").alias(name) for name in SOURCE_FIELDS),
        "broken_fields",
        empty_to_null(
            F.array_join(find_rule_violations(repaired, rules)["field_name"], ",")
        ).alias("unmended_fields"),
    )


def reprocess_quarantined_records(
    quarantine: Quarantine, accepted_table: Table, rules: Sequence[FieldRule]
) -> DataFrame:
    """Move fully repaired records to `accepted_table`, and return the `repair_records` result for all quarantined records.

    Records are appended before being deleted from the quarantine, so failures lose no data and reruns add no duplicates.
    """
    repair_results = materialize(repair_records(quarantine.records.read(), rules))
    valid_records = repair_results.filter(F.col("unmended_fields").isNull())
    accepted_table.append_unseen(valid_records, RECORD_KEY)
    quarantine.records.delete(valid_records.select(*RECORD_KEY))
    return repair_results


def _repair_value(record: Column, rule: FieldRule, fallback_key: str | None) -> Column:
    value = record[rule.field_name]
    if fallback_key:
        value = F.coalesce(
            F.when(~F.is_variant_null(value), value), record[fallback_key], value
        )
    if rule.json_type == "string":
        value = F.when(
            json_type(value) == "number", value.cast("string").cast("variant")
        ).otherwise(value)
    return F.coalesce(value, F.parse_json(F.lit("null"))) if rule.allows_null else value
