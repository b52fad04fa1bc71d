"""Explicit schemas of the input tables and the column lists shared by jobs."""

from pyspark.sql import types as T

CARDS_SCHEMA = T.StructType(
    [
        T.StructField("player_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("data_version", T.StringType()),
        T.StructField("position", T.StringType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("pc_prices", T.StringType()),
        T.StructField("xbox_prices", T.StringType()),
        T.StructField("ps_prices", T.StringType()),
        T.StructField("games", T.StringType()),
        T.StructField("goals", T.StringType()),
        T.StructField("assists", T.StringType()),
        T.StructField("yellow", T.StringType()),
        T.StructField("red", T.StringType()),
        T.StructField("top_chem", T.StringType()),
        T.StructField("pace", T.IntegerType()),
        T.StructField("shooting", T.IntegerType()),
        T.StructField("passing", T.IntegerType()),
        T.StructField("dribbling", T.IntegerType()),
        T.StructField("defending", T.IntegerType()),
        T.StructField("physicality", T.IntegerType()),
        T.StructField("skill_moves", T.IntegerType()),
        T.StructField("weak_foot", T.IntegerType()),
        T.StructField("height_cm", T.IntegerType()),
        T.StructField("club_id", T.LongType()),
        T.StructField("league_id", T.LongType()),
        T.StructField("nation_id", T.LongType()),
        T.StructField("resource_ids", T.StringType()),
        T.StructField("added_on", T.StringType()),
        T.StructField("scrape_date", T.StringType()),
        T.StructField("scraped_url", T.StringType()),
    ]
)

PRICE_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("batch_file", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("new_pc_prices", T.StringType()),
        T.StructField("new_xbox_prices", T.StringType()),
        T.StructField("new_ps_prices", T.StringType()),
        T.StructField("scraped_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

SERIES_LINES_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

CARD_KEY = ["dataset", "player_id"]

# Platforms in report order, each with its history column in cards, its
# replacement column in price_updates and its place in the packed triples.
PLATFORMS = ["pc", "xbox", "ps"]
HISTORY_COLUMN = {"pc": "pc_prices", "xbox": "xbox_prices", "ps": "ps_prices"}
UPDATE_COLUMN = {"pc": "new_pc_prices", "xbox": "new_xbox_prices", "ps": "new_ps_prices"}
TRIPLE_PLACE = {"ps": 0, "xbox": 1, "pc": 2}

# Numeric card attributes passed through as model features.
ATTRIBUTE_COLUMNS = [
    "rating",
    "pace",
    "shooting",
    "passing",
    "dribbling",
    "defending",
    "physicality",
    "skill_moves",
    "weak_foot",
    "height_cm",
]
STAT_COLUMNS = ["games", "goals", "assists"]
CATEGORY_COLUMNS = ["data_version", "position"]

FEATURE_TABLE_COLUMNS = (
    ["dataset", "player_id", "pos", "name"]
    + CATEGORY_COLUMNS
    + ATTRIBUTE_COLUMNS
    + STAT_COLUMNS
    + ["price", "future_price", "price_change"]
)

# Model inputs: every numeric feature-table column except the key, the
# position in the history, the current price and the label columns.
MODEL_FEATURES = CATEGORY_COLUMNS + ATTRIBUTE_COLUMNS + STAT_COLUMNS
LABEL = "price_change"
