"""fleetlake: a Spark-native analytics library for vehicle fleet data.

It lands vehicle snapshots and maintenance logs (CSV) and sensor readings
(JSON) from a stage, keeps curated tables current with appends and upserts,
masks identifying columns by role, and serves a star schema with daily
rollups, diagnostics and alerts.  Everything is expressed with Spark
DataFrames and Structured Streaming so that it scales out with the data.
"""

__version__ = "0.1.0"
