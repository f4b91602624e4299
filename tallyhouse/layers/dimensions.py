"""Clean the five dimension feeds (silver) and build the three dimension tables (gold).

Each cleaner normalizes before deduplicating, so that keys which differ only in formatting
collapse into one row instead of causing fan-out in downstream fact joins. Columns that a function
doesn't reference, such as lineage metadata, pass through unchanged.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.bookkeeping import SOURCE_FILE
from tallyhouse.feeds import BRANDS, CALENDAR, CATEGORIES, CUSTOMERS, PRODUCTS, Feed
from tallyhouse.functions.columns import (
    built_once,
    corrected,
    date_key,
    flag,
    named,
    remove_symbol,
)
from tallyhouse.functions.parsing import read_date, read_decimal, read_int
from tallyhouse.operators.dedup import first_per_key
from tallyhouse.operators.joins import join_dimension

NOT_AVAILABLE = "Not Available"
NO_REGION = "other"
# Key of the placeholder dimension row for facts with a null foreign key.
UNKNOWN_MEMBER = "(unknown)"

# Maps the brand feed's long-form category codes to the codes used by the category feed.
CATEGORY_CODES = {"GROCERY": "GRCY", "BOOKS": "BKS", "TOYS": "TOY"}

# Corrections for misspelled materials in the product feed.
MATERIALS = {"Coton": "Cotton", "Alumium": "Aluminum", "Ruber": "Rubber"}

# The sales regions of each country, and the states that they cover.
SALES_REGIONS = {
    "India": {
        "West": ["MH", "GJ", "RJ"],
        "South": ["KA", "TN", "TS", "AP", "KL"],
        "North": ["UP", "WB", "DL"],
    },
    "Australia": {
        "SouthEast": ["VIC"],
        "West": ["WA"],
        "East": ["NSW"],
        "NorthEast": ["QLD"],
    },
    "United Kingdom": {
        "England": ["ENG"],
        "Wales": ["WLS"],
        "Northern Ireland": ["NIR"],
        "Scotland": ["SCT"],
    },
    "United States": {
        "NorthEast": ["MA", "NJ", "NY"],
        "South": ["FL", "TX"],
        "West": ["CA"],
    },
    "United Arab Emirates": {"Abu Dhabi": ["AUH"], "Dubai": ["DU"], "Sharjah": ["SHJ"]},
    "Singapore": {"Singapore": ["SG"]},
    "Canada": {"West": ["BC", "AB"], "East": ["ON", "QC", "NS"], "Other": ["IL"]},
}

# Corrections for misspelled country names in the customer feed.
COUNTRY_CORRECTIONS = {"United Arab Emirated": "United Arab Emirates"}


@built_once
def _brand_rules() -> dict[str, Column]:
    return {
        "brand_code": F.nullif(
            F.regexp_replace("brand_code", "[^A-Za-z0-9]", ""), F.lit("")
        ),
        "brand_name": F.trim("brand_name"),
        "category_code": corrected(F.col("category_code"), CATEGORY_CODES),
    }


@built_once
def _category_rules() -> dict[str, Column]:
    return {"category_code": F.upper("category_code")}


@built_once
def _calendar_rules() -> dict[str, Column]:
    return {
        "date": read_date(F.col("date")),
        "year": read_int(F.col("year")),
        "day_name": F.initcap("day_name"),
        "quarter": read_int(F.col("quarter")),
        "week_of_year": F.abs(read_int(F.col("week_of_year"))),
    }


@built_once
def _product_rules() -> dict[str, Column]:
    return {
        "category_code": F.upper("category_code"),
        "brand_code": F.upper("brand_code"),
        "material": corrected(F.col("material"), MATERIALS),
        "weight_grams": read_int(remove_symbol(F.col("weight_grams"), "g")),
        "length_cm": read_decimal(F.translate("length_cm", ",", "."), "float"),
        "rating_count": F.coalesce(F.abs(read_int(F.col("rating_count"))), F.lit(0)),
    }


# Silver column transformations, by feed name.
COLUMN_RULES: dict[str, Callable[[], dict[str, Column]]] = {
    BRANDS.name: _brand_rules,
    CATEGORIES.name: _category_rules,
    CUSTOMERS.name: dict,
    CALENDAR.name: _calendar_rules,
    PRODUCTS.name: _product_rules,
}


def _clean_and_deduplicate(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Clean and deduplicate by key. Exports are unordered, so keep the row that sorts first."""
    cleaned = bronze.withColumns(COLUMN_RULES[feed.name]()).dropna(
        subset=list(feed.keys)
    )
    sort_columns = [
        name
        for name in (*feed.columns, SOURCE_FILE)
        if name in bronze.columns and name not in feed.keys
    ]
    return first_per_key(cleaned, feed.keys, sort_columns)


def clean_brands(bronze: DataFrame) -> DataFrame:
    """Return one row per brand, with an alphanumeric code, trimmed name and standard category."""
    return _clean_and_deduplicate(bronze, BRANDS)


def clean_categories(bronze: DataFrame) -> DataFrame:
    """Return one row per uppercase category code."""
    return _clean_and_deduplicate(bronze, CATEGORIES)


def clean_products(bronze: DataFrame) -> DataFrame:
    """Return one row per product with numeric measures, uppercase codes and corrected materials."""
    return _clean_and_deduplicate(bronze, PRODUCTS)


def clean_customers(bronze: DataFrame) -> DataFrame:
    """Return one row per customer ID, preferring rows with a phone number."""
    return _clean_and_deduplicate(bronze, CUSTOMERS).fillna({"phone": NOT_AVAILABLE})


def clean_calendar(bronze: DataFrame) -> DataFrame:
    """Return one row per valid date, with a capitalized day name and labels (Q1-2024, W7-2024)."""

    def format_period(prefix: str, period_col: str) -> Column:
        return F.coalesce(
            F.concat(F.lit(prefix), period_col, F.lit("-"), "year"), F.lit("")
        )

    dates = _clean_and_deduplicate(bronze, CALENDAR).withColumnRenamed(
        "week_of_year", "week"
    )
    return dates.withColumns(
        {"quarter": format_period("Q", "quarter"), "week": format_period("W", "week")}
    )


CLEANERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    BRANDS.name: clean_brands,
    CATEGORIES.name: clean_categories,
    CUSTOMERS.name: clean_customers,
    CALENDAR.name: clean_calendar,
    PRODUCTS.name: clean_products,
}


def join_brand_categories(brands: DataFrame, categories: DataFrame) -> DataFrame:
    """Add category names to silver brands, dropping brands with no matching category."""
    return brands.join(
        categories.select("category_code", "category_name"), "category_code"
    ).select("brand_code", "brand_name", "category_code", "category_name")


def dim_products(
    products: DataFrame, brands: DataFrame, categories: DataFrame
) -> DataFrame:
    """Enrich silver products with their brand name and that brand's category name."""
    brand_lookup = join_brand_categories(brands, categories).drop("category_code")
    enriched = join_dimension(products, brand_lookup, ["brand_code"]).fillna(
        NOT_AVAILABLE, subset=["brand_name", "category_name"]
    )
    return _move_columns_first(
        enriched,
        [
            "product_id",
            "sku",
            "category_code",
            "category_name",
            "brand_code",
            "brand_name",
        ],
    )


def dim_customers(customers: DataFrame) -> DataFrame:
    """Enrich silver customers with the sales region for their country and state."""
    region_by_state = {
        country: {
            state: region for region, states in regions.items() for state in states
        }
        for country, regions in SALES_REGIONS.items()
    }
    # Embed the lookup in the plan as a constant map to avoid a join and a shuffle.
    lookup = F.from_json(
        F.lit(json.dumps(region_by_state)), "map<string, map<string, string>>"
    )
    region = lookup[corrected(F.col("country"), COUNTRY_CORRECTIONS)][F.col("state")]
    enriched = customers.withColumn("region", F.coalesce(region, F.lit(NO_REGION)))
    return _move_columns_first(enriched, [*CUSTOMERS.columns, "region"])


def fill_missing_key(facts: DataFrame, key: str) -> DataFrame:
    """Replace null foreign keys with the unknown member key."""
    return facts.fillna({key: UNKNOWN_MEMBER})


def with_inferred_members(
    dimension: DataFrame, facts: DataFrame, key: str
) -> DataFrame:
    """Add a placeholder row, flagged ``is_inferred``, for each fact key not yet in the dimension.

    This includes the unknown member if any fact has a null key. After ``fill_missing_key``, each
    fact therefore joins to exactly one row of this dimension.
    """
    fact_keys = fill_missing_key(facts, key).select(key).distinct()
    unmatched_keys = fact_keys.join(dimension, key, "left_anti")
    return dimension.withColumn("is_inferred", F.lit(False)).unionByName(
        unmatched_keys.withColumn("is_inferred", F.lit(True)), allowMissingColumns=True
    )


def dim_date(calendar: DataFrame) -> DataFrame:
    """Enrich the silver calendar with an integer date key, month name and weekend flag."""
    dates = calendar.withColumns(
        {
            "date_id": date_key(F.col("date")),
            "month_name": F.date_format("date", "MMMM"),
            "is_weekend": flag(F.col("day_name").isin("Saturday", "Sunday")),
        }
    )
    return _move_columns_first(
        dates, ["date_id", "date", "year", "month_name", "day_name", "is_weekend"]
    )


def _move_columns_first(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(
        *columns, *[named(name) for name in df.columns if name not in columns]
    )


# Maps each gold dimension to its builder function and silver source tables.
GOLD_DIMENSIONS: dict[str, tuple[Callable[..., DataFrame], tuple[Feed, ...]]] = {
    "dim_products": (dim_products, (PRODUCTS, BRANDS, CATEGORIES)),
    "dim_customers": (dim_customers, (CUSTOMERS,)),
    "dim_date": (dim_date, (CALENDAR,)),
}
