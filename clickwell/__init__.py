"""clickwell: click-through-rate analytics on Apache Spark.

Loads labelled impression logs, samples and splits them, profiles them,
builds missing-value, count and target-encoded features, trains
class-weighted boosted trees with Spark MLlib and evaluates click scores
with exact metrics and curves. Every row-level step is a Spark job that
returns a DataFrame, so the same code serves a sample and a full log.
"""

__version__ = "0.1.0"
