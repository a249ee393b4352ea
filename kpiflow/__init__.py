"""kpiflow: batch and streaming trip analytics on Spark.

Described jobs read Parquet, CSV, JSON and ORC tables, transform them with
Spark SQL or with the operators in this package (validation and quarantine,
zone enrichment, ride-hailing KPIs, year-over-year growth, feed parsing), and
write one or many results with control over save mode, partitions and files.
"""

__version__ = "0.1.0"
