"""Strict JSON parsing and schemaless access to JSON values through Spark's VARIANT type."""

import json
import re
import secrets
from collections.abc import Callable, Collection

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from taplake.functions.comparisons import quoted

# Maps the first three letters of a VARIANT's SQL type to its JSON type name.
_JSON_TYPES = {
    "STR": "string",
    "VOI": "null",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "ARR": "array",
    "OBJ": "object",
}

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Marks content inserted by this module. Randomized to avoid collisions with input data.
_SENTINEL = secrets.token_hex(8)

# Spark reformats all numbers except plain integers. The first pattern is a cheap pre-check for affected numbers.
_LOSSY_NUMBER_PATTERN = r"[:,\[]\s*+(?:-?\d++[.eE]|-0)"
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)

_ELEMENT_PREFIX_PATTERN = re.compile(r"\s*[\[,]\s*")


def parse_json_strict(text: Column | str, data_type: DataType) -> Column:
    """Parse exactly one JSON value of `data_type` in a single pass. Return null for any other input.

    By default, `from_json` ignores trailing content and converts type mismatches to nulls. The
    input is therefore wrapped in an envelope that surfaces these errors, with an end marker that
    the parser reaches only after consuming the whole input. Input that closes the envelope early
    or injects another entry is detected because it changes the envelope's keys.
    """
    keys = [f"{_SENTINEL}:text", f"{_SENTINEL}:end"]
    envelope = F.concat(
        F.lit(f'{{"envelope":{{"{keys[0]}":['), text, F.lit(f'],"{keys[1]}":[]}}}}')
    )
    schema = (
        StructType()
        .add("envelope", MapType(StringType(), ArrayType(data_type)))
        .add("error", StringType())
    )

    def unwrap_envelope(parsed: Column) -> Column:
        values = parsed["envelope"][keys[0]]
        is_valid = (
            (F.map_keys(parsed["envelope"]) == F.lit(keys))
            & parsed["error"].isNull()
            & (F.size(values) == 1)
        )
        return F.when(is_valid, values[0])

    return _evaluate_once(
        F.from_json(envelope, schema, _STRICT_OPTIONS), unwrap_envelope
    )


def escape_numbers(text: Column, schema: StructType | None = None) -> Column:
    """Escape JSON numbers to preserve their formatting when parsed as strings. Undo with `restore_numbers`.

    Spark would round-trip them through a double, turning 12345678.9 into 1.23456789E7 and 1e400 into
    a string, so they are wrapped in sentinel-delimited strings. Invalid JSON stays invalid. The
    input is returned unchanged if `schema` has any non-string fields.
    """
    if any(field.dataType != StringType() for field in schema or []):
        return text
    escaped = F.regexp_replace(
        text, _NEXT_NUMBER_PATTERN, f'$1"<{_SENTINEL}$2:{_SENTINEL}>"'
    )
    return F.when(text.rlike(_LOSSY_NUMBER_PATTERN), escaped).otherwise(text)


def restore_numbers(value: Column) -> Column:
    """Restore the original numeric literals in a string parsed from `escape_numbers` output."""
    return F.when(
        value.contains(_SENTINEL),
        F.regexp_replace(value, f'"?<{_SENTINEL}|:{_SENTINEL}>"?', ""),
    ).otherwise(value)


def restore_number_fields(schema: StructType) -> dict[str, Column]:
    """Return a `restore_numbers` expression for each string column in `schema`, keyed by column name."""
    string_columns = (field.name for field in schema if field.dataType == StringType())
    return {name: restore_numbers(F.col(quoted(name))) for name in string_columns}


def parse_array_as_strings(text: Column) -> Column:
    """Parse a JSON array into compact JSON strings, preserving the original number formatting."""
    return F.transform(
        F.from_json(escape_numbers(text), "array<string>"), restore_numbers
    )


def parse_object_array(text: Column | str, record_type: DataType) -> Column:
    """Parse a JSON array of objects into structs or maps. Return null for any other input."""
    elements = parse_json_strict(text, ArrayType(record_type))
    return _evaluate_once(
        elements,
        lambda parsed: F.when(
            F.forall(parsed, lambda element: element.isNotNull()), parsed
        ),
    )


def parse_array_as_structs(text: Column | str, schema: StructType) -> Column:
    """Parse any JSON array into structs, with null for non-object elements. Return null for any other input."""
    per_element_fallback = F.zip_with(
        parse_json_strict(text, ArrayType(VariantType())),
        F.from_json(text, "array<string>"),
        lambda value, value_text: F.when(
            json_type(value) == "object", F.from_json(value_text, schema)
        ),
    )
    # Parsing the whole array fails only if it contains a scalar or a nested array, which is rare.
    return F.coalesce(parse_json_strict(text, ArrayType(schema)), per_element_fallback)


def array_length(text: Column | str) -> Column:
    """Return the length of a JSON array, or null for any other input."""
    return F.array_size(parse_json_strict(text, ArrayType(StringType())))


def element_ids(text: Column | str) -> Column:
    """Extract `id` from each element of a JSON array, with null where it is missing or not a JSON string."""
    elements = parse_array_as_structs(text, StructType().add("id", VariantType()))
    return F.transform(elements, lambda element: string_value(element["id"]))


def document_type(text: Column | str) -> Column:
    """Return the `json_type` of the input if it is exactly one JSON value, otherwise null."""
    return json_type(parse_json_strict(text, VariantType()))


def json_type(value: Column | str) -> Column:
    """Return a VARIANT's JSON type (null, string, number, boolean, array or object), or SQL null if it is missing."""
    type_names = F.from_json(F.lit(json.dumps(_JSON_TYPES)), "map<string,string>")
    return type_names[type_code(value)]


def type_code(value: Column | str) -> Column:
    """Return a VARIANT's three-letter type code, which is cheaper to check than its `json_type`."""
    return F.substring(F.schema_of_variant(value), 1, 3)


def type_codes(json_types: Collection[str]) -> list[str]:
    """Return every `type_code` that maps to one of the given JSON types."""
    return [code for code, name in _JSON_TYPES.items() if name in json_types]


def string_value(value: Column) -> Column:
    """Return a VARIANT's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def slice_json_array(
    array_text: Column, length: Column, start: Column, stop: Column
) -> Column:
    """Return the raw text of elements `start` to `stop` (exclusive) of a valid JSON array, without brackets.

    Spark's JSON functions would reformat numbers and escape sequences. A full-array slice just
    strips the brackets, so only arrays that need a partial slice are sent to the pandas UDF.
    """
    is_full_slice = (start == 0) & (stop == length)
    partial_slice = _slice_arrays(F.when(~is_full_slice, array_text), start, stop)
    return F.when(is_full_slice, without_brackets(array_text)).otherwise(partial_slice)


def without_brackets(array_text: Column) -> Column:
    """Strip the outer brackets from a valid JSON array, preserving the raw text of its elements."""
    trimmed = F.btrim(array_text, F.lit(" \t\r\n"))
    return F.substring(trimmed, 2, F.length(trimmed) - 2)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, binding `value` to a lambda variable so that repeated references evaluate it only once."""
    return F.transform(F.array(value), func)[0]


def _slice_elements(array_text: str, start: int, stop: int) -> str:
    decoder = json.JSONDecoder()
    start_offsets, end_offset = [], 0
    for _ in range(stop):
        start_offsets.append(
            _ELEMENT_PREFIX_PATTERN.match(array_text, end_offset).end()
        )
        _, end_offset = decoder.raw_decode(array_text, start_offsets[-1])
    return array_text[start_offsets[start] : end_offset]


@F.pandas_udf(StringType())
def _slice_arrays(texts: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.Series:
    slices = [
        _slice_elements(text, int(start), int(stop)) if isinstance(text, str) else None
        for text, start, stop in zip(texts, starts, stops)
    ]
    return pd.Series(slices, dtype=object)
