"""Field rules: the required keys of every landed record and their JSON types."""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from taplake.functions.json_values import type_code, type_codes
from taplake.schemas import SOURCE_FIELDS
from taplake.sources.dataset import read_table

# The source fields that may be JSON null.
_OPTIONAL_FIELDS = (
    "address_1",
    "address_2",
    "address_3",
    "longitude",
    "latitude",
    "phone",
    "website_url",
    "street",
)

# Cap the rule count: rules are configuration (one per field) and are embedded in the query plan.
_MAX_RULES = 1000

_RULE_LIST_TYPE = "array<struct<field_name:string,expected:string,codes:array<string>>>"


class FieldRule(NamedTuple):
    """The key `field_name` must be present with a value of type `json_type`, or null if `allows_null`."""

    field_name: str
    json_type: str
    allows_null: bool

    @property
    def allowed_types(self) -> tuple[str, ...]:
        """The JSON types that satisfy this rule."""
        return (self.json_type, "null") if self.allows_null else (self.json_type,)


DEFAULT_RULES = tuple(
    FieldRule(name, "string", name in _OPTIONAL_FIELDS) for name in SOURCE_FIELDS
)


def load_rules(rules_df: DataFrame) -> list[FieldRule]:
    """Collect rules from a DataFrame with the columns of `FieldRule`."""
    rows = rules_df.select(*FieldRule._fields).take(_MAX_RULES + 1)
    if len(rows) > _MAX_RULES:
        raise ValueError(
            f"Expected one rule per field, but the table has over {_MAX_RULES} rows."
        )
    return [FieldRule(*row) for row in rows]


def read_rules(spark: SparkSession, dataset: str) -> list[FieldRule]:
    """Read the rules from a dataset's `field_rules` table."""
    return load_rules(read_table(spark, dataset, "field_rules"))


def build_record_schema(rules: Sequence[FieldRule], *extra_fields: str) -> StructType:
    """Build the record schema for `find_rule_violations`. VARIANT preserves JSON types and distinguishes null from missing."""
    field_names = dict.fromkeys([*(rule.field_name for rule in rules), *extra_fields])
    return StructType([StructField(name, VariantType()) for name in field_names])


def find_rule_violations(record: Column, rules: Sequence[FieldRule]) -> Column:
    """Return the rule violations of a record parsed with `build_record_schema`, ordered by field name.

    Each is a struct of the `field_name`, the `expected` types and the `value`, which is null for a missing key.
    """
    rules = sorted(rules)
    rule_specs = [
        dict(
            field_name=rule.field_name,
            expected=" or ".join(rule.allowed_types),
            codes=type_codes(rule.allowed_types),
        )
        for rule in rules
    ]
    rule_array = F.from_json(F.lit(json.dumps(rule_specs)), _RULE_LIST_TYPE)
    values = F.array(*(record[rule.field_name] for rule in rules)).cast(
        "array<variant>"
    )

    def check_rule(rule: Column, value: Column) -> Column:
        is_valid = F.array_contains(rule["codes"], type_code(value)).eqNullSafe(True)
        return F.when(~is_valid, rule.dropFields("codes").withField("value", value))

    return F.array_compact(F.zip_with(rule_array, values, check_rule))
