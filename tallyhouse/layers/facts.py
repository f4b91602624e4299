"""Clean the three fact feeds (silver) and derive their measures (gold).

Streaming jobs and batch views share these functions, so their logic stays consistent.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import feeds
from tallyhouse.bookkeeping import ARRIVAL, SOURCE_VERSION
from tallyhouse.feeds import Feed
from tallyhouse.functions.columns import (
    built_once,
    corrected,
    date_key,
    flag,
    remove_symbol,
)
from tallyhouse.functions.parsing import (
    read_date,
    read_decimal,
    read_int,
    read_timestamp,
)
from tallyhouse.operators.upsert import Keep, MergeRule

RETURN_POLICY_DAYS = 15

# Quantities that the order feed writes as words.
QUANTITY_WORDS = {"Two": "2"}

# Display names for sales channels in reports.
CHANNEL_NAMES = {"web": "Website", "app": "Mobile"}

# Carriers that serve the domestic market.
DOMESTIC_CARRIERS = ["ECOMEXPRESS", "DELHIVERY", "XPRESSBEES", "BLUEDART"]

# The composite key of a gold order line.
LINE_KEY = ("transaction_id", "seq_no")

# Source columns used to calculate an order line's amounts.
PRICE_COLUMNS = (
    "quantity",
    "unit_price",
    "unit_price_currency",
    "discount_pct",
    "tax_amount",
)

type Columns = Callable[[], dict[str, Column]]


@dataclass(frozen=True)
class Fact:
    """Rules for transforming a fact feed into silver and gold tables.

    ``keep`` selects whether deduplication retains the first or last row to arrive for each key. A
    row matching an earlier one on all ``repeat_columns`` is a redelivery and is always dropped.
    """

    feed: Feed
    column_rules: Columns
    gold_columns: Columns
    gold_keys: tuple[str, ...]
    keep: Keep = "first"
    repeat_columns: tuple[str, ...] = ()
    policy_days: int | None = None

    @property
    def name(self) -> str:
        return self.feed.name

    @property
    def options(self) -> str:
        """A human-readable description of the settings that affect stored rows."""
        policy = (
            "" if self.policy_days is None else f", {self.policy_days} days to return"
        )
        return f"keep {self.keep}{policy}"

    @property
    def silver_rule(self) -> MergeRule:
        return MergeRule(self.feed.keys, ARRIVAL, self.keep)

    @property
    def repeat_rule(self) -> MergeRule:
        return MergeRule(self.repeat_columns, ARRIVAL, "first", null_safe=True)

    @property
    def gold_rule(self) -> MergeRule:
        return MergeRule(self.gold_keys, SOURCE_VERSION, "last")

    def only(self, columns: Collection[str]) -> "Fact":
        """The same fact for a job that needs just the key and some other columns of the feed."""
        required = {*self.feed.keys, *self.repeat_columns, *columns}
        types = {
            name: dtype for name, dtype in self.feed.types.items() if name in required
        }
        return replace(self, feed=replace(self.feed, types=types))

    def clean(self, bronze: DataFrame) -> DataFrame:
        """Drop rows with a null in any key column and apply the cleaning rules."""
        keys = list(self.feed.keys)
        rules = self.column_rules()
        value_columns = [
            rules[name].alias(name) if name in rules else name
            for name in self.feed.columns
            if name not in keys
        ]
        return bronze.dropna(subset=keys).select(*keys, *value_columns, ARRIVAL)

    def to_silver(self, bronze: DataFrame) -> DataFrame:
        """Clean and deduplicate a full bronze table in a single batch."""
        if self.repeat_columns:
            return self.silver_rule.winners(
                self.repeat_rule.winners(self.clean(bronze))
            )
        return self.clean(self.silver_rule.winners(bronze))

    def to_gold(self, silver: DataFrame, *extra_columns: Column | str) -> DataFrame:
        """Project silver rows to the gold schema, appending any ``extra_columns``."""
        return silver.select(*self.in_gold(*self.gold_columns()), *extra_columns)

    def in_gold(self, *names: str) -> list[Column]:
        """Return the expressions that derive the named gold columns from silver rows."""
        columns = self.gold_columns()
        return [columns[name].alias(name) for name in names]


@built_once
def _item_rules() -> dict[str, Column]:
    return {
        "quantity": read_int(corrected(F.col("quantity"), QUANTITY_WORDS)),
        "unit_price": read_decimal(remove_symbol(F.col("unit_price"), "$")),
        "discount_pct": read_decimal(remove_symbol(F.col("discount_pct"), "%")),
        "channel": corrected(F.col("channel"), CHANNEL_NAMES),
        "coupon_code": F.lower(F.trim("coupon_code")),
    }


@built_once
def _item_gold_columns() -> dict[str, Column]:
    # Discounts are rounded up in floating point, so operation order matters: 7% of 700 gives 50.
    gross = F.col("quantity") * F.col("unit_price")
    raw_discount = gross * (F.col("discount_pct") / 100)
    # discount_amount is null on bigint overflow. A double that large needs no rounding anyway.
    discount = F.when(F.abs(raw_discount) < 2.0**63, F.ceil(raw_discount))
    return {
        "date_id": date_key(F.col("dt")),
        "transaction_date": F.col("dt"),
        "transaction_ts": F.col("order_ts"),
        "transaction_id": F.col("order_id"),
        "customer_id": F.col("customer_id"),
        "seq_no": F.col("item_seq"),
        "product_id": F.col("product_id"),
        "channel": F.col("channel"),
        "coupon_code": F.col("coupon_code"),
        "coupon_flag": flag(F.col("coupon_code").isNotNull()),
        "unit_price_currency": F.col("unit_price_currency"),
        "quantity": F.col("quantity"),
        "unit_price": F.col("unit_price"),
        "gross_amount": gross,
        "discount_percent": F.col("discount_pct"),
        "discount_amount": discount,
        "tax_amount": F.col("tax_amount"),
        "net_amount": gross - F.coalesce(discount, raw_discount) + F.col("tax_amount"),
    }


@built_once
def _return_rules() -> dict[str, Column]:
    return {
        "order_dt": read_date(F.col("order_dt")),
        "return_ts": read_timestamp(F.col("return_ts")),
        "reason": F.upper(F.trim("reason")),
    }


@built_once
def _return_gold_columns(policy_days: int) -> dict[str, Column]:
    return_days = F.datediff(F.col("return_ts").cast("date"), "order_dt")
    return {
        "date_id": date_key(F.col("order_dt")),
        "return_date": F.col("return_ts"),
        "order_date": F.col("order_dt"),
        "transaction_id": F.col("order_id"),
        "reason": F.col("reason"),
        "return_days": return_days,
        "within_policy": flag(return_days <= policy_days),
        "is_late_return": flag(return_days > policy_days),
    }


@built_once
def _shipment_rules() -> dict[str, Column]:
    return {
        "order_dt": read_date(F.col("order_dt")),
        "carrier": F.upper(F.trim("carrier")),
    }


@built_once
def _shipment_gold_columns() -> dict[str, Column]:
    day_name = F.dayname("order_dt")
    is_domestic = F.col("carrier").isin(DOMESTIC_CARRIERS)
    return {
        "date_id": date_key(F.col("order_dt")),
        "shipment_id": F.col("shipment_id"),
        "order_date": F.col("order_dt"),
        "transaction_id": F.col("order_id"),
        "carrier": F.col("carrier"),
        "carrier_group": F.when(is_domestic, "Domestic").otherwise("International"),
        "order_day_name": day_name,
        "is_weekend": flag(day_name.isin("Sat", "Sun")),
    }


def build_returns_fact(policy_days: int) -> Fact:
    """Build the returns fact. Returns are within policy up to ``policy_days`` after the order."""
    return Fact(
        feeds.ORDER_RETURNS,
        _return_rules,
        partial(_return_gold_columns, policy_days),
        gold_keys=("transaction_id",),
        keep="last",
        repeat_columns=("order_id", "order_dt", "return_ts"),
        policy_days=policy_days,
    )


ITEMS = Fact(feeds.ORDER_ITEMS, _item_rules, _item_gold_columns, LINE_KEY)
CORRECTED_ITEMS = replace(ITEMS, keep="last")
RETURNS = build_returns_fact(RETURN_POLICY_DAYS)
SHIPMENTS = Fact(
    feeds.ORDER_SHIPMENTS,
    _shipment_rules,
    _shipment_gold_columns,
    ("transaction_id", "shipment_id"),
)

FACTS = (ITEMS, RETURNS, SHIPMENTS)
