"""Sales aggregates that are updated incrementally as order lines arrive or change."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.layers import summary
from tallyhouse.layers.facts import ITEMS, PRICE_COLUMNS
from tallyhouse.operators.joins import join_dimensions
from tallyhouse.operators.rollup import Rollup
from tallyhouse.sources.file_stream import Stream
from tallyhouse.sources.table import Table
from tallyhouse.streaming.runner import Progress
from tallyhouse.streaming.totals import upsert_and_aggregate
from tallyhouse.warehouse import GOLD, Warehouse

_SALES_MEASURES = ("line_count", "units_sold", "net_sales")


def aggregate_order_line_stream(
    warehouse: Warehouse, name: str, rollup: Rollup, bronze: Stream
) -> Table:
    """Update the gold table ``name`` directly from raw order lines, counting each line once.

    The job runs independently of silver and keeps its own copy of the few columns it needs.
    """
    fact = ITEMS.only(rollup.reads)
    totals = warehouse.table(GOLD, name)
    upsert_and_aggregate(
        bronze.transform(fact.clean),
        fact.silver_rule,
        warehouse.audit(f"{name}_lines", preimages=True),
        totals,
        rollup,
        Progress(warehouse.checkpoints / GOLD / name),
    )
    return totals


def _with_sales(silver: DataFrame) -> DataFrame:
    return silver.withColumns(
        {
            "currency": F.col("unit_price_currency"),
            "line_count": F.lit(1),
            "units_sold": F.col("quantity"),
            "net_sales": ITEMS.gold_columns()["net_amount"],
        }
    )


def _hourly_contributions(silver: DataFrame) -> DataFrame:
    order_ts = F.col("order_ts")
    # Truncate arithmetically so the session time zone and DST don't affect the result.
    hour = F.timestamp_add(
        "HOUR", F.hour(order_ts), order_ts.cast("date").cast("timestamp_ntz")
    )
    return _with_sales(silver.filter(order_ts.isNotNull())).withColumn(
        "hour_start", hour
    )


def _daily_contributions(silver: DataFrame) -> DataFrame:
    gold_columns = ITEMS.gold_columns()
    return silver.withColumns(
        {name: gold_columns[source] for name, source in summary.SOURCE_COLUMNS.items()}
    )


HOURLY_SALES = Rollup(
    _hourly_contributions,
    reads=("order_ts", *PRICE_COLUMNS),
    groups=("hour_start", "currency"),
    sums=_SALES_MEASURES,
)

# Unlike the rolling refresh, this summary picks up late changes to any date, however old.
EXACT_DAILY_SUMMARY = Rollup(
    _daily_contributions,
    reads=("dt", *PRICE_COLUMNS),
    groups=summary.GROUP_KEYS,
    sums=tuple(summary.TOTALS),
    day="dt",
)


def sales_by_region_and_category(
    dim_customers: DataFrame, dim_products: DataFrame
) -> Rollup:
    """Build a sales rollup by customer region and product category as of each line's arrival."""
    dimensions = {
        ("customer_id",): dim_customers.select("customer_id", "region"),
        ("product_id",): dim_products.select("product_id", "category_name"),
    }

    def enrich(silver: DataFrame) -> DataFrame:
        lines = join_dimensions(silver, dimensions, row_key=ITEMS.feed.keys)
        return _with_sales(lines).withColumn("last_order_ts", F.col("order_ts"))

    return Rollup(
        enrich,
        reads=("order_ts", "customer_id", "product_id", *PRICE_COLUMNS),
        groups=("region", "category_name", "currency"),
        sums=_SALES_MEASURES,
        maxima=("last_order_ts",),
    )
