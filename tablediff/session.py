"""Spark settings that suit table reconciliation, and a session builder that applies them.

Comparisons are shuffle-heavy joins and aggregations over whole tables, so the settings
turn on adaptive execution (runtime re-planning, partition coalescing, skew-join
splitting, runtime broadcast of sides that turn out small) and pin the session time zone.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(shuffle_partitions: int) -> dict[str, str]:
    """Settings for a reconciliation session; ``shuffle_partitions`` sizes the initial
    shuffle (adaptive execution coalesces it to fit the data at run time)."""
    return {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }


def build_session(master: str, app: str, shuffle_partitions: int, **extra: str) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in {**recommended_conf(shuffle_partitions), **extra}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
