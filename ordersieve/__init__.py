"""ordersieve: clean, audit and summarize messy retail order exports on Spark.

The library turns raw store exports (and web-shop CSV lines) into a cleaned,
deduplicated order table, a data-quality report and sales KPIs, using only
built-in Spark expressions. See ``plans.audit.OrderAudit`` for the preset
and ``plans.jobs`` for ready-to-run jobs.
"""

__version__ = "0.1.0"
