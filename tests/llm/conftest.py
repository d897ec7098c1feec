"""Settings under which adaptive execution splits hot keys of small tables."""

import pytest


@pytest.fixture
def splits_hot_keys(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50KB"}
    for key, value in settings.items():
        spark.conf.set(key, value)

    def split(found) -> bool:
        found.collect()
        return "skew=true" in found._jdf.queryExecution().executedPlan().toString()

    yield split
    for key in settings:
        spark.conf.unset(key)
