"""tillcraft: retail analytics jobs on Spark.

Cleans a raw sales feed, joins it to the shopper register and product
catalogue, and computes sales metrics, bought-together recommendations,
RFM customer segments, review sentiment with complaint phrases, seasonal
daily revenue forecasts, and seeded sampling and column synthesis.

Layout:
    sources/    table readers and writers (Parquet, CSV with quarantine)
    functions/  Column-level helpers (parsing, labels, text, hashing draws)
    operators/  DataFrame -> DataFrame operators, grouped by subject
    plans/      jobs that read a folder of tables and compose operators
    streaming/  Structured Streaming versions of the feed jobs
"""

__version__ = "0.1.0"
