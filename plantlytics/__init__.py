"""plantlytics: factory analytics on Spark.

Production orders, machine stops, inspections, maintenance work, stock
movements and sensor telemetry flow through bronze/silver/gold ingestion,
data-quality checks and a star schema with versioned dimensions into
equipment-effectiveness, reliability, yield, process-control, energy,
inventory and financial measures.  Every operator is a function from
DataFrames to DataFrames (or streams); ``plantlytics.jobs`` wires them to
Parquet tables on disk.
"""

DEFAULT_AS_OF = "2024-12-31 00:00:00"
