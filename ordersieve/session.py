"""A SparkSession configured for the audit jobs.

Adaptive execution matters here: it splits skewed join partitions (a hot
order id or a re-sent export), coalesces small shuffle partitions and turns
joins with small sides into broadcasts after measuring them at runtime.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ordersieve", conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the audit defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
