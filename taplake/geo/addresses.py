"""Parse free-form address lines into components and standardize them per country.

Abbreviations are expanded for all countries. Postal code format and house number position
(before or after the road) vary by country, so both follow the country's most common convention.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taplake.functions.text import clean_country, empty_to_null
from taplake.operators.joins import lookup_join
from taplake.storage.workspace import materialize

ADDRESS_FIELDS = (
    "address_1",
    "address_2",
    "address_3",
    "street",
    "postal_code",
    "country",
)

# Common road type abbreviations, mapped to their canonical forms.
ROAD_TYPES = {
    "av": "Avenue",
    "ave": "Avenue",
    "blvd": "Boulevard",
    "cir": "Circle",
    "ct": "Court",
    "dr": "Drive",
    "hwy": "Highway",
    "ln": "Lane",
    "pkwy": "Parkway",
    "pl": "Place",
    "rd": "Road",
    "sq": "Square",
    "st": "Street",
    "ter": "Terrace",
    "trl": "Trail",
}

# Directional prefixes and suffixes of road names, mapped to their canonical forms.
DIRECTIONS = {
    "n": "North",
    "ne": "Northeast",
    "e": "East",
    "se": "Southeast",
    "s": "South",
    "sw": "Southwest",
    "w": "West",
    "nw": "Northwest",
}

# Unit and PO box designators, mapped to their canonical forms.
UNIT_WORDS = {
    "#": "Unit",
    "apartment": "Apartment",
    "apt": "Apartment",
    "bldg": "Building",
    "building": "Building",
    "fl": "Floor",
    "floor": "Floor",
    "po box": "PO Box",
    "ste": "Suite",
    "suite": "Suite",
    "unit": "Unit",
}

_HOUSE_NUMBER = r"(\d+[a-z]?(?:[-/]\d+[a-z]?)?)"
_LEADING_NUMBER = rf"^{_HOUSE_NUMBER}[ ,]+"
# A number after one of these words is a route number, not a house number.
_TRAILING_NUMBER = rf"(?<!highway|hwy|route)[ ,]+{_HOUSE_NUMBER}$"
_UNIT = rf"(?:^|[ ,]+)({'|'.join(UNIT_WORDS)})(?:(?<=#)|(?![a-z]))[ .#]*([a-z]?\d[\w-]*|[a-z](?=\.?,|$))\.?(?=[ ,]|$)"
# Matches the German "str." and "strasse" variants, which are often the suffix of a compound word.
_GERMAN_STREET = r"(?:str\.?|strasse)(?= |$)"
_TRAILING_POSTAL_CODE = r", ?(\d{5}(?:-\d{4})?|\d\d-\d{3})$"


def standardize_addresses(df: DataFrame) -> DataFrame:
    """Return the address components and `standard_address` for raw records with `id` and `ADDRESS_FIELDS`.

    `unit` lists the units from all address lines. Any other text in lines 2 and 3 is kept in `addition`.
    """
    components_df = materialize(split_addresses(df))
    postal_formats_df = _mode_per_group(
        components_df, ["country", "postal_shape"], "postal_layout"
    )
    number_positions_df = _mode_per_group(components_df, ["country"], "number_leads")
    enriched_df = components_df.drop("postal_layout", "number_leads")
    enriched_df = lookup_join(
        enriched_df, postal_formats_df, ["country", "postal_shape"], ["id"], "left"
    )
    enriched_df = lookup_join(
        enriched_df, number_positions_df, ["country"], ["id"], "left"
    )

    street_line = F.when(
        ~F.col("number_leads"), F.concat_ws(" ", "road", "house_number")
    ).otherwise(F.concat_ws(" ", "house_number", "road"))
    full_address = F.concat_ws(
        ", ", empty_to_null(street_line), "unit", "addition", "postal_code"
    )
    return enriched_df.withColumn(
        "postal_code",
        _apply_format_mask(F.col("postal_symbols"), F.col("postal_layout")),
    ).select(
        "id",
        "country",
        "house_number",
        "road",
        "unit",
        "postal_code",
        empty_to_null(full_address).alias("standard_address"),
        "addition",
    )


def split_addresses(df: DataFrame) -> DataFrame:
    """Extract the postal code, units and house number from each address line, treating the remainder as the road."""
    line = F.col("line")
    postal_code = F.col("postal_code")
    secondary_lines = F.concat_ws(
        ", ", _clean_text("address_2"), _clean_text("address_3")
    )
    parsed_df = (
        df.withColumn(
            "line", F.coalesce(_clean_text("address_1"), _clean_text("street"))
        )
        .withColumns(
            {
                "postal_code": F.upper(
                    F.coalesce(
                        _clean_text("postal_code"),
                        _extract_or_null(line, _TRAILING_POSTAL_CODE),
                    )
                ),
                "line": _remove_pattern(line, _TRAILING_POSTAL_CODE),
            }
        )
        .withColumns(
            {
                "unit": _extract_units(F.concat_ws(", ", line, secondary_lines)),
                "addition": F.initcap(_remove_pattern(secondary_lines, _UNIT)),
                "line": _remove_pattern(line, _UNIT),
            }
        )
        .withColumns(
            {
                "leading": _extract_or_null(line, _LEADING_NUMBER),
                "trailing": _extract_or_null(line, _TRAILING_NUMBER),
            }
        )
    )
    has_leading_number = F.col("leading").isNotNull()
    road = F.when(has_leading_number, _remove_pattern(line, _LEADING_NUMBER)).otherwise(
        _remove_pattern(line, _TRAILING_NUMBER)
    )
    postal_chars = empty_to_null(F.regexp_replace(postal_code, "[^A-Z0-9]", ""))
    return parsed_df.withColumn("road", road).select(
        "id",
        clean_country("country").alias("country"),
        F.upper(F.coalesce("leading", "trailing")).alias("house_number"),
        F.when(F.coalesce("leading", "trailing").isNotNull(), has_leading_number).alias(
            "number_leads"
        ),
        _standardize_road(F.col("road")).alias("road"),
        "unit",
        "addition",
        postal_chars.alias("postal_symbols"),
        F.regexp_replace(
            F.regexp_replace(postal_chars, "[A-Z]", "A"), "[0-9]", "9"
        ).alias("postal_shape"),
        F.regexp_replace(postal_code, "[A-Z0-9]", "X").alias("postal_layout"),
    )


def _clean_text(text: Column | str) -> Column:
    """Lowercase, collapse whitespace and trim surrounding punctuation. Return null if the result is empty."""
    return empty_to_null(
        F.btrim(F.regexp_replace(F.lower(text), r"[\s\p{Z}]+", " "), F.lit(" .,;-"))
    )


def _extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    return empty_to_null(F.regexp_extract(text, pattern, group))


def _remove_pattern(text: Column, pattern: str) -> Column:
    return _clean_text(F.regexp_replace(text, pattern, ""))


def _lookup_spelling(word: Column, canonical_forms: Mapping[str, str]) -> Column:
    return F.from_json(F.lit(json.dumps(canonical_forms)), "map<string,string>")[word]


def _extract_units(text: Column) -> Column:
    """Extract the distinct units as a comma-separated string, in canonical form and in order of appearance."""
    designators, unit_ids = (
        F.regexp_extract_all(text, F.lit(_UNIT), group) for group in (1, 2)
    )
    units = F.zip_with(
        designators,
        unit_ids,
        lambda designator, unit_id: F.concat_ws(
            " ", _lookup_spelling(designator, UNIT_WORDS), F.upper(unit_id)
        ),
    )
    return empty_to_null(F.array_join(F.array_distinct(units), ", "))


def _standardize_road(road: Column) -> Column:
    """Expand abbreviations in a road name and convert it to title case.

    "St." is not expanded when more of the name follows (it means "Saint"), nor is the letter in "E Street".
    """
    words = F.split(F.regexp_replace(road, _GERMAN_STREET, "straße"), " ")

    def expand_abbreviation(word: Column, index: Column) -> Column:
        stripped_word = F.btrim(word, F.lit(".,"))
        words_after = F.size(words) - index - 1
        precedes_direction = (words_after == 1) & F.get(words, index + 1).isin(
            *DIRECTIONS
        )
        road_type = F.when(
            (index > 0) & ((words_after == 0) | precedes_direction),
            _lookup_spelling(stripped_word, ROAD_TYPES),
        )
        direction = F.when(
            (F.size(words) > 2) & ((index == 0) | (words_after == 0)),
            _lookup_spelling(stripped_word, DIRECTIONS),
        )
        return F.coalesce(road_type, direction, word)

    return F.initcap(F.array_join(F.transform(words, expand_abbreviation), " "))


def _mode_per_group(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the most frequent non-null value of `value_col` in each group."""
    counts_df = df.dropna(subset=value_col).groupBy(*group_cols, value_col).count()
    return counts_df.groupBy(*group_cols).agg(
        F.max_by(value_col, F.struct("count", value_col)).alias(value_col)
    )


def _apply_format_mask(chars: Column, mask: Column) -> Column:
    """Fill the X placeholders in a format mask such as `XX-XXX` with the characters of `chars`."""

    def fill_placeholder(mask_char: Column, index: Column) -> Column:
        char = F.substring(
            chars, F.regexp_count(F.left(mask, index + 1), F.lit("X")), 1
        )
        return F.when(mask_char == "X", char).otherwise(mask_char)

    return F.when(
        chars.isNotNull(),
        F.array_join(F.transform(F.split(mask, ""), fill_placeholder), ""),
    )
