"""Listing fields and the declared schemas of the bronze, silver and gold layers."""

from pyspark.sql.types import StringType, StructField, StructType

# The record fields returned by the directory API. All are strings at the source.
SOURCE_FIELDS = (
    "id",
    "name",
    "brewery_type",
    "address_1",
    "address_2",
    "address_3",
    "city",
    "state_province",
    "postal_code",
    "country",
    "longitude",
    "latitude",
    "phone",
    "website_url",
    "state",
    "street",
)

# The values of brewery_type that the directory defines.
BREWERY_TYPES = (
    "micro",
    "brewpub",
    "planning",
    "closed",
    "regional",
    "contract",
    "taproom",
    "large",
    "nano",
    "proprietor",
    "bar",
)

# The maximum valid absolute value of each coordinate, in degrees.
COORDINATE_LIMITS = {"latitude": 90.0, "longitude": 180.0}

SILVER_FIELDS = tuple(name for name in SOURCE_FIELDS if name != "state_province")
LISTING_ATTRIBUTES = tuple(name for name in SILVER_FIELDS if name != "id")
PLACE_FIELDS = ("country", "state", "city")
GOLD_KEYS = ("brewery_type", *PLACE_FIELDS)

SOURCE_SCHEMA = StructType([StructField(name, StringType()) for name in SOURCE_FIELDS])

# The columns of each layer as DDL strings, used to compose the table schemas.
SOURCE_DDL = ", ".join(f"{name} string" for name in SOURCE_FIELDS)
CONFORMED_SCHEMA = ", ".join(
    f"{name} {'double' if name in COORDINATE_LIMITS else 'string'}"
    for name in SILVER_FIELDS
)
SILVER_SCHEMA = f"{CONFORMED_SCHEMA}, last_updated_silver timestamp"
GROUP_SCHEMA = ", ".join(f"{name} string" for name in GOLD_KEYS)
COUNT_SCHEMA = f"{GROUP_SCHEMA}, breweries_count int"
GOLD_SCHEMA = f"{COUNT_SCHEMA}, last_updated_gold timestamp"
