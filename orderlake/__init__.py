"""orderlake: a Spark-native order-data lakehouse.

Raw order records and order lines land as a typed Bronze table, are cleaned
into Silver, aggregated into two monthly Gold marts, loaded into a star schema
with stable surrogate keys, and checked by data-quality and KPI reports.

Every step is a composable DataFrame operation; Catalyst plans the joins,
aggregations and windows, and nothing is collected to the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
