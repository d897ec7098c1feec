"""Declared schemas of the five raw inputs and of the main result tables."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I, TS = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TRANSACTIONS = _schema(
    ("order_id", S), ("user_id", S), ("product_id", S), ("price", D),
    ("quantity", L), ("timestamp", TS), ("channel", S),
)
PRODUCT_METADATA = _schema(
    ("product_id", S), ("category", S), ("claims", S), ("ingredient_tags", S), ("pack_size", S),
)
CONSUMER_INSIGHTS = _schema(("user_id", S), ("persona", S), ("income_bracket", S))
GEOGRAPHY_OCCASION = _schema(("order_id", S), ("state", S), ("city_tier", S), ("occasion", S))
COMPETITOR_PRICING = _schema(("competitor_product_id", S), ("price", D), ("timestamp", TS))

RAW_TABLES: dict[str, T.StructType] = {
    "transactions": TRANSACTIONS,
    "product_metadata": PRODUCT_METADATA,
    "consumer_insights": CONSUMER_INSIGHTS,
    "geography_occasion": GEOGRAPHY_OCCASION,
    "competitor_pricing": COMPETITOR_PRICING,
}

CLEAN_TRANSACTIONS = _schema(
    ("order_id", S), ("user_id", S), ("product_id", S), ("price", D), ("quantity", L),
    ("revenue", D), ("order_ts", TS), ("channel", S),
)

MASTER_COLUMNS = [
    "order_id", "user_id", "product_id", "price", "quantity", "revenue", "order_ts", "channel",
    "category", "pack_size", "is_high_protein", "is_plant_based", "is_low_sugar",
    "persona", "income_bracket", "state", "occasion", "tier_rank",
]

RECOMMENDATION_COLUMNS = [
    "product_id", "category", "pack_size", "current_price", "recommended_price",
    "price_change_abs", "price_change_pct", "current_revenue", "expected_revenue",
    "revenue_impact", "current_units", "expected_units", "elasticity", "elasticity_class",
    "demand_cliff_price", "action", "risk_level",
]

RECOMMENDATIONS = _schema(
    ("product_id", S), ("category", S), ("pack_size", S), ("current_price", D),
    ("recommended_price", D), ("price_change_abs", D), ("price_change_pct", D),
    ("current_revenue", D), ("expected_revenue", D), ("revenue_impact", D),
    ("current_units", L), ("expected_units", D), ("elasticity", D), ("elasticity_class", S),
    ("demand_cliff_price", D), ("action", S), ("risk_level", S),
)
