"""Streaming deduplication."""

from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Rows are looked up individually in the state store, so tasks do not build a hash table of their batch partition.
    """
    return stream.dropDuplicates()
