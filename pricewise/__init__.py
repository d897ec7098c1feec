"""pricewise: price-elasticity analytics and price recommendations on Apache Spark.

The library cleans raw order, catalog, buyer, geography and competitor tables,
joins them into one analysis table, estimates each product's price elasticity
of demand, finds the price bands where demand falls away, and recommends a
price per product with projected volume, revenue impact and a risk label.

Every step is a DataFrame -> DataFrame function built from Spark's own
functions, so Catalyst plans it and the work is spread over the cluster.
"""

from pricewise.config import PricingConfig

__all__ = ["PricingConfig"]
