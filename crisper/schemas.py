"""Schemas for the raw inputs and processed files, as mappings of column name to data type."""

from collections.abc import Mapping

Columns = Mapping[str, str]

# Category matching is case- and whitespace-sensitive.
PERISHABLE_CATEGORIES = ("Fruits & Vegetables", "Dairy", "Seafood", "Groceries")

# A listing is one product in one store. The intended inventory grain is one row per listing per day.
LISTING_KEYS = ["store_id", "product_id"]
LISTING_DAY_KEYS = [*LISTING_KEYS, "day"]

STOCK_REPORT_SCHEMA = {
    "store_id": "string",
    "product_id": "string",
    "category": "string",
    "store_region": "string",
    "inventory_level": "bigint",
    "units_sold": "bigint",
    "units_ordered": "bigint",
    "demand_forecast": "double",
    "price": "double",
    "discount": "int",
    "weather_condition": "string",
    "holiday_promotion": "int",
    "competitor_pricing": "double",
    "seasonality": "string",
}
CARD_HOLDER_SCHEMA = {
    "card_tenure": "double",
    "num_promoted": "bigint",
    "avg_bal": "double",
}
READINGS_SCHEMA = {"meantemp": "double", "humidity": "double"}

SALES_SCHEMA = {
    "line_no": "bigint",
    "product_id": "string",
    "product_name": "string",
    "category": "string",
    "unit_price": "string",
    "stock_quantity": "bigint",
    "date_received": "string",
}
CHUNK_SCHEMA = {"day": "date", **STOCK_REPORT_SCHEMA}
COMBINED_WEATHER_SCHEMA = {
    "row_no": "bigint",
    "weather_date": "string",
    **READINGS_SCHEMA,
    "wind_speed": "double",
}
CLEAN_WEATHER_SCHEMA = {
    "row_no": "bigint",
    "day": "date",
    **READINGS_SCHEMA,
    "wind_speed": "double",
}
WEEKLY_PROMOTIONS_SCHEMA = {
    "synthetic_week": "int",
    "resp": "bigint",
    "num_promoted": "bigint",
    "avg_bal": "double",
}

RAW_TABLE_SCHEMAS = {
    "store_inventory": {
        "line_no": "bigint",
        "inventory_date": "string",
        **STOCK_REPORT_SCHEMA,
    },
    "product_receipts": SALES_SCHEMA,
    "spoilage_labels": {"receipt_line_no": "bigint", "spoiled": "int"},
    "weather_history": {
        "line_no": "bigint",
        "weather_date": "string",
        **READINGS_SCHEMA,
    },
    "weather_recent": {
        "line_no": "bigint",
        "weather_date": "string",
        **READINGS_SCHEMA,
        "wind_speed": "double",
    },
    "promo_customers": {
        "customer_id": "bigint",
        "resp": "bigint",
        **CARD_HOLDER_SCHEMA,
    },
    "promo_targets": {"customer_id": "bigint", **CARD_HOLDER_SCHEMA},
    "chunk_messages": {
        "message_id": "bigint",
        "enqueued_at": "timestamp_ntz",
        "body": "string",
    },
    "handover_bundles": {
        "bundle_id": "bigint",
        "received_at": "timestamp_ntz",
        "payload": "string",
    },
    "product_terms": {
        "line_no": "bigint",
        "product_id": "string",
        "shelf_life_days": "int",
        "purchase_cents": "bigint",
        "sale_cents": "bigint",
    },
    "store_capacity": {
        "line_no": "bigint",
        "store_id": "string",
        "capacity_units": "bigint",
    },
    "central_supply": {
        "line_no": "bigint",
        "product_id": "string",
        "day_no": "int",
        "units": "bigint",
    },
}

# Maps column names to the headers used by the stores' systems in daily inventory files.
CHUNK_HEADERS = {
    "day": "Date",
    "store_id": "Store ID",
    "product_id": "Product ID",
    "category": "Category",
    "store_region": "Region",
    "inventory_level": "Inventory Level",
    "units_sold": "Units Sold",
    "units_ordered": "Units Ordered",
    "demand_forecast": "Demand Forecast",
    "price": "Price",
    "discount": "Discount",
    "weather_condition": "Weather Condition",
    "holiday_promotion": "Holiday/Promotion",
    "competitor_pricing": "Competitor Pricing",
    "seasonality": "Seasonality",
}

# Alternative source column names, normalized to snake_case.
COLUMN_ALIASES = {
    "category": "catagory",
    "store_region": "region",
    "day": "date",
    "inventory_date": "date",
    "weather_date": "date",
    "line_no": "row_no",
}


def to_ddl(columns: Columns) -> str:
    """Build a DDL schema string for Spark readers."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns.items())


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"
