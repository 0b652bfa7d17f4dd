"""roadsight: Spark-native analytics for traffic-offence reports.

The package cleans raw offence reports, profiles them, builds gap-free daily
series, ranks enforcement sites by risk, trains and evaluates classifiers and
daily forecasters with MLlib, and turns forecasts into a day-by-day outlook.

Layout:
    sources    declared schemas, table readers and writers
    functions  column expressions (clock decoding, calendar parts, bands)
    operators  DataFrame-in, DataFrame-out building blocks
    plans      whole jobs that read a folder of tables and return a result
    streaming  the incremental (Structured Streaming) forms of the ingest jobs
"""

__version__ = "0.1.0"
