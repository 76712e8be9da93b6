"""bucketwise: batch and streaming analytics over retail orders and daily birth counts.

The library loads CSV drops against declared schemas (dropping malformed lines),
stores tables bucketed on their join key so that later joins need no shuffle,
totals and profiles them, saves pipeline stages that a later run can resume
from, and generates related test tables at any size. Every operator is a plain
function from DataFrames to a DataFrame built on Spark's public DataFrame API.
"""

__version__ = "0.1.0"
