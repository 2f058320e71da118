"""quoteflow: market-quote analytics on Apache Spark.

Decodes raw quote feeds into typed tables, cleans poll snapshots, computes
market, exchange and industry statistics, ranks movers, finds rising streaks,
maintains keyed serving tables and forecasts prices for every symbol at once.
Every operator is a function from DataFrames to a DataFrame; streaming jobs
reuse the batch operators inside Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
