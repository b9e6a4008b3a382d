"""Yearly trend analytics over daily share prices, written as Spark jobs.

The library turns raw price and company files into typed daily bars and
derives yearly reports from them: per stock (change, price range, mean
volume), per industry and sector (price-weighted change, top gainer, most
traded stock) and groups of companies whose yearly trends matched.

Layout:

- ``functions``  column expressions shared by every job (rounding, parsing)
- ``sources``    readers for raw files, bar lines and parquet tables, and sinks
- ``operators``  DataFrame-to-DataFrame transformations
- ``plans``      one job per report, taking a SparkSession and a data folder
- ``streaming``  Structured Streaming versions that keep reports current
"""

__version__ = "0.1.0"
