"""readerpulse: subscriber engagement and churn analytics on Spark DataFrames.

Modules:
    spec        rule tables and the frozen run specification
    functions   column expressions (weeks, devices, sections, rounding)
    sources     declared schemas, readers, ingest, table sinks
    operators   DataFrame -> DataFrame jobs (usage, bands, churn, sections, reports, ...)
    plans       named jobs over a folder of input tables, the whole run, backfill
    streaming   Structured Streaming loaders and live aggregates
"""

__version__ = "0.1.0"
