"""Continuous versions of the order cleaning, category reports and competitor market."""

from pricewise.streaming.orders import (
    category_revenue_stream,
    clean_orders_stream,
    current_kept_rows,
    daily_category_revenue_stream,
)
from pricewise.streaming.market import competitor_market_stream

__all__ = [
    "category_revenue_stream", "clean_orders_stream", "current_kept_rows",
    "daily_category_revenue_stream", "competitor_market_stream",
]
