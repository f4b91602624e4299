"""Join returns to their order lines, regardless of arrival order.

A return may arrive months before or after its lines, so a stream-stream join would need unbounded
state for both feeds. The silver tables already hold that data, so the two change feeds are only
used to identify which orders to reprocess.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.layers.facts import ITEMS, PRICE_COLUMNS, RETURNS, Fact
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.upsert import MergeRule
from tallyhouse.sources.file_stream import Batch, Stream
from tallyhouse.sources.table import Table
from tallyhouse.streaming.runner import Progress, process_pending_batches
from tallyhouse.warehouse import GOLD, SILVER, Warehouse

# Non-key columns of a silver order line that are needed to compute a refund.
LINE_COLUMNS = ("product_id", *PRICE_COLUMNS)

_NAME = "returned_lines"


def returned_lines(
    lines: DataFrame, returns: DataFrame, returns_fact: Fact = RETURNS
) -> DataFrame:
    """Price the silver lines of returned orders and add each return's reason and timing."""
    priced_lines = lines.select(
        *ITEMS.in_gold("transaction_id", "seq_no", "product_id"),
        F.col("unit_price_currency").alias("currency"),
        *ITEMS.in_gold("quantity", "net_amount"),
    )
    return_details = returns.select(
        *returns_fact.in_gold(
            "transaction_id", "reason", "return_days", "within_policy"
        )
    )
    return join_dimension(priced_lines, return_details, ["transaction_id"], "inner")


def update_returned_lines(warehouse: Warehouse, returns_fact: Fact = RETURNS) -> Table:
    """Upsert the refund lines for every order whose lines or return changed in silver."""
    lines = warehouse.table(SILVER, ITEMS.name)
    returns = warehouse.table(SILVER, returns_fact.name)
    target = warehouse.table(GOLD, _NAME)

    def stream_changed_orders(table: Table) -> Stream:
        return table.change_stream().transform(
            lambda changes: changes.select("order_id")
        )

    def write_batch(orders: DataFrame, batch: Batch | None) -> None:
        returned = returns.read_around(orders, ["order_id"]).join(
            orders.distinct(), "order_id", "left_semi"
        )
        matched = returned_lines(
            lines.read_around(returned, ["order_id"]), returned, returns_fact
        )
        target.merge(matched, MergeRule(ITEMS.gold_keys), batch)

    source = stream_changed_orders(lines).union(stream_changed_orders(returns))
    process_pending_batches(
        source, write_batch, [target], Progress(warehouse.checkpoints / GOLD / _NAME)
    )
    return target
