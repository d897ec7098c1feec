"""Results do not depend on partitioning or row order; basic output invariants hold."""

from __future__ import annotations

from pyspark.sql import functions as F

from pricewise import jobs
from pricewise.config import DEFAULT
from pricewise.operators import elasticity
from pricewise.plans.run import PricingRun


def _model_rows(spark, folder, partitions: int, shuffle_input: bool):
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        run = PricingRun(spark, folder, DEFAULT)
        master = run.master
        if shuffle_input:
            master = master.repartition(partitions * 2).orderBy(F.rand(3))
        return sorted(tuple(r) for r in elasticity.product_elasticity(master).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_model_is_independent_of_partitioning(spark, sf001):
    assert _model_rows(spark, sf001, 3, False) == _model_rows(spark, sf001, 13, True)


def test_recommendation_invariants(spark, sf001):
    recs = jobs.price_recommendations(spark, sf001).collect()
    assert len({r.product_id for r in recs}) == len(recs)
    assert all(abs(r.elasticity) <= 3 for r in recs)
    assert all(r.expected_units >= 0 for r in recs)
    impacts = [r.revenue_impact for r in recs]
    assert impacts == sorted(impacts, reverse=True)
    master_products = jobs.master_row_check(spark, sf001).collect()[0].products
    assert len(recs) == master_products
