"""The catalog schema and column constants shared across the library."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Catalog columns in file order, as (name, data type, display title).
_COLUMN_SPECS = (
    ("appid", LongType(), "App ID"),
    ("name", StringType(), "App Name"),
    ("short_description", StringType(), "Description"),
    ("developer", StringType(), "Developer"),
    ("publisher", StringType(), "Publisher"),
    ("genre", StringType(), "Genre"),
    ("tags", StringType(), "Tags"),
    ("type", StringType(), "Type"),
    ("categories", StringType(), "Categories"),
    ("owners", StringType(), "Owners"),
    ("positive_reviews", LongType(), "Positive Reviews"),
    ("negative_reviews", LongType(), "Negative Reviews"),
    ("price", LongType(), "Price"),
    ("initial_price", LongType(), "Initial Price"),
    ("discount", DoubleType(), "Discount"),
    ("ccu", LongType(), "CCU"),
    ("languages", StringType(), "Languages"),
    ("platforms", StringType(), "Platforms"),
    ("release_date", StringType(), "Release Date"),
    ("required_age", IntegerType(), "Required Age"),
    ("website", StringType(), "Website"),
    ("header_image", StringType(), "Header Image"),
)

CATALOG_SCHEMA = StructType(
    [StructField(name, data_type) for name, data_type, _ in _COLUMN_SPECS]
)
CATALOG_COLUMNS = tuple(CATALOG_SCHEMA.names)
COLUMN_TITLES = {name: title for name, _, title in _COLUMN_SPECS}

# Selects all columns when used in a column list.
WILDCARD = "*"

# Default feature columns for clustering and plotting. Prices are in cents.
FEATURES = ("price", "positive_reviews", "negative_reviews")

# Columns that identify a catalog row. An appid can be duplicated or null, so the unique
# row_no (the row's position in its source) determines which row comes "first".
IDENTITY_COLUMNS = ("row_no", "appid", "name")
