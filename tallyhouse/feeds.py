"""Declared schemas and keys of the shop's eight source feeds."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Feed:
    """A source feed definition. ``types`` maps its columns, in order, to Spark type names."""

    name: str
    keys: tuple[str, ...]
    types: dict[str, str]

    @property
    def columns(self) -> list[str]:
        return list(self.types)


BRANDS = Feed(
    "brands",
    keys=("brand_code",),
    types={"brand_code": "string", "brand_name": "string", "category_code": "string"},
)

CATEGORIES = Feed(
    "categories",
    keys=("category_code",),
    types={"category_code": "string", "category_name": "string"},
)

CUSTOMERS = Feed(
    "customers",
    keys=("customer_id",),
    types={
        "customer_id": "string",
        "phone": "string",
        "country_code": "string",
        "country": "string",
        "state": "string",
    },
)

CALENDAR = Feed(
    "calendar",
    keys=("date",),
    types={
        "date": "date",
        "year": "int",
        "day_name": "string",
        "quarter": "int",
        "week_of_year": "int",
    },
)

PRODUCTS = Feed(
    "products",
    keys=("product_id",),
    types={
        "product_id": "string",
        "sku": "string",
        "category_code": "string",
        "brand_code": "string",
        "color": "string",
        "size": "string",
        "material": "string",
        "weight_grams": "string",
        "length_cm": "string",
        "width_cm": "string",
        "height_cm": "string",
        "rating_count": "int",
    },
)

ORDER_ITEMS = Feed(
    "order_items",
    keys=("order_id", "item_seq"),
    types={
        "order_id": "bigint",
        "item_seq": "int",
        "dt": "date",
        "order_ts": "timestamp_ntz",
        "customer_id": "string",
        "product_id": "string",
        "quantity": "string",
        "unit_price": "string",
        "unit_price_currency": "string",
        "discount_pct": "string",
        "tax_amount": "double",
        "channel": "string",
        "coupon_code": "string",
    },
)

ORDER_RETURNS = Feed(
    "order_returns",
    keys=("order_id",),
    types={
        "order_id": "bigint",
        "order_dt": "string",
        "return_ts": "string",
        "reason": "string",
    },
)

ORDER_SHIPMENTS = Feed(
    "order_shipments",
    keys=("order_id", "shipment_id"),
    types={
        "shipment_id": "bigint",
        "order_id": "bigint",
        "order_dt": "string",
        "carrier": "string",
    },
)

DIMENSION_FEEDS = (BRANDS, CATEGORIES, CUSTOMERS, CALENDAR, PRODUCTS)
FACT_FEEDS = (ORDER_ITEMS, ORDER_RETURNS, ORDER_SHIPMENTS)
FEEDS = {feed.name: feed for feed in DIMENSION_FEEDS + FACT_FEEDS}
