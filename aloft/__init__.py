"""aloft: fleet telemetry analytics on Spark.

Decodes drone sensor messages, builds per-drone time series, flags crashes and
dip-and-recover malfunctions, and maintains the alert, archive and status outputs
that operators use. Every job is a plain function over Spark DataFrames, so the
same operators run on stored tables and inside Structured Streaming batches.
"""

__version__ = "0.1.0"
