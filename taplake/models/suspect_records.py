"""Histogram-based outlier score (HBOS) for raw records, based on Goldstein and Dengel, KI 2012.

Each record is mapped to categorical features, such as its phone number format or geographic grid
cell. Value frequencies are computed from the data, for some features within a context such as the
country. A record's score sums the rarity of its values, in bits, relative to the most frequent ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taplake.functions.coordinates import parse_coordinate
from taplake.functions.text import clean_text, phone_number
from taplake.operators.joins import lookup_join
from taplake.operators.ordering import running_totals
from taplake.operators.rows import stack
from taplake.schemas import BREWERY_TYPES, PLACE_FIELDS, SOURCE_FIELDS
from taplake.storage.workspace import materialize

_MAP_CELL_DEGREES = 10

# Rarity up to this many bits relative to the most frequent value is normal variation and is not scored.
_RARITY_THRESHOLD_BITS = 4.0


def score_records(bronze: DataFrame) -> DataFrame:
    """Rank distinct raw records by descending outlier score.

    Returns each record's lowest `record_id`, `id`, `name`, `score` in bits, one-based `suspect_rank`
    and `reasons`, which lists the anomalous features by descending contribution.
    """
    records = materialize(
        bronze.groupBy(*SOURCE_FIELDS).agg(F.min("record_id").alias("record_id"))
    )
    hashed_features = {
        name: {"context": F.xxhash64(F.lit(name), context), "value": F.xxhash64(value)}
        for name, (context, value) in _build_features().items()
    }
    features_df = materialize(
        records.select("record_id", stack("trait", hashed_features))
    )
    sorted_contributions = F.sort_array(
        F.collect_list(F.struct(-F.col("bits"), "trait"))
    )
    scores = (
        lookup_join(
            features_df,
            _find_rare_values(features_df),
            ["context", "value"],
            ["record_id"],
        )
        .groupBy("record_id")
        .agg(
            F.sum("bits").cast("double").alias("score"),
            F.array_join(sorted_contributions["trait"], ",").alias("reasons"),
        )
    )
    scored_df = (
        records.select("record_id", "id", "name")
        .join(scores, "record_id", "left")
        .fillna({"score": 0.0})
    )
    ranked_df = running_totals(
        scored_df, [], [F.desc("score"), "record_id"], {"suspect_rank": F.lit(1)}
    )
    return ranked_df.select(
        "record_id", "id", "name", "score", "suspect_rank", "reasons"
    )


def _find_rare_values(features_df: DataFrame) -> DataFrame:
    """Return values that are rare in their context. `bits` is a decimal so that sums are order-independent."""
    histogram = features_df.groupBy("context", "value").count()
    max_counts = histogram.groupBy("context").agg(F.max("count").alias("peak"))
    bits = F.log2(F.col("peak") / F.col("count")) - _RARITY_THRESHOLD_BITS
    joined_df = lookup_join(histogram, max_counts, ["context"], ["value"])
    return joined_df.select(
        "context", "value", bits.cast("decimal(9,4)").alias("bits")
    ).filter(F.col("bits") > 0)


def _build_features() -> dict[str, tuple[Column, Column]]:
    """Map each feature name to its (context, value) expressions."""
    no_context = F.lit("")
    country = clean_text("country")
    state = F.concat_ws("/", country, clean_text("state"))
    brewery_type = F.col("brewery_type")
    grid_cell = (
        F.floor(parse_coordinate(axis) / _MAP_CELL_DEGREES)
        for axis in ("latitude", "longitude")
    )
    return {
        "id_shape": (no_context, F.regexp_replace("id", "[0-9a-f]", "x")),
        "name_length": (no_context, _length_bucket("name")),
        "name_symbols": (no_context, _special_characters("name")),
        "brewery_type": (
            no_context,
            F.when(brewery_type.isin(*BREWERY_TYPES), "known").otherwise(brewery_type),
        ),
        "address_symbols": (country, _special_characters("address_1")),
        "street_agreement": (
            no_context,
            F.col("street").eqNullSafe(F.col("address_1")),
        ),
        "state_agreement": (
            no_context,
            F.col("state").eqNullSafe(F.col("state_province")),
        ),
        "place_gaps": (
            no_context,
            F.array(*(F.coalesce(name, F.lit("")) == "" for name in PLACE_FIELDS)),
        ),
        **{f"{name}_spelling": (_letters(name), F.col(name)) for name in PLACE_FIELDS},
        "postal_code_shape": (
            country,
            F.regexp_replace(
                F.regexp_replace("postal_code", r"\p{L}", "A"), r"\d", "9"
            ),
        ),
        "phone_digits": (
            country,
            F.when(
                F.col("phone").isNotNull(),
                F.length(F.concat_ws("", phone_number("phone"))),
            ),
        ),
        "url_length": (no_context, _length_bucket("website_url")),
        "coordinate_format": (
            country,
            F.regexp_replace(F.concat_ws("/", "latitude", "longitude"), r"-?\d+", "9"),
        ),
        "position": (state, F.array(*grid_cell)),
    }


def _length_bucket(col_name: str) -> Column:
    """Bucket string length on a base-4 logarithmic scale."""
    return F.floor(F.log2(F.length(col_name) + 1) / 2)


def _special_characters(col_name: str) -> Column:
    """Return the distinct characters other than letters, digits, single spaces and common punctuation."""
    matches = F.regexp_extract_all(col_name, F.lit(r"[^\p{L}\p{M}\p{N} .,'&#-]|  "), 0)
    return F.array_join(F.sort_array(F.array_distinct(matches)), "")


def _letters(col_name: str) -> Column:
    return F.lower(F.regexp_replace(col_name, r"[^\p{L}\p{N}]", ""))
