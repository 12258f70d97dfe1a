"""quotelake: market and event analytics as composable PySpark DataFrame jobs.

Batch and streaming jobs value investment portfolios from quote feeds, keep their
daily history, and answer statistical, calendar and top-k questions over stock
bars, fund prices, trade ticks, flight legs, earthquake reports and number files.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "jobs", "streaming"]
