"""fleetlake: a Spark-native lake and analytics toolkit for vehicle and IoT telemetry.

Five JSON feeds (vehicle, GPS, traffic camera, weather, emergency) arrive as keyed
broker messages. The package lands them in a checkpointed Parquet lake with
Structured Streaming, curates and validates them, catalogs the lake, and answers
batch and streaming questions over it. Side inputs cover a vehicle registry with
its change stream, account records, and files landed in a pickup folder.

Everything is written against the public DataFrame, SQL and Structured Streaming
APIs; functions take and return DataFrames so they compose with ``DataFrame.transform``.
"""

__version__ = "0.1.0"
