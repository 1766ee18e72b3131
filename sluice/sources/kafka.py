"""Topics of a Kafka broker as a stream, for the jobs over messages.

Spark's Kafka connector has to be on the session's class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators.messages import kafka_source_options, starting_offsets_json


def subscribe(spark: SparkSession, servers: str, topics: list[str], security: dict | None = None,
              **options: str) -> DataFrame:
    """Follow ``topics`` from their earliest offsets; ``options`` such as ``maxOffsetsPerTrigger`` go to the reader.

    A query that restarts on its checkpoint goes on where it stopped.
    """
    found = kafka_source_options(servers, topics, security=security)
    return spark.readStream.format("kafka").options(**found, **options).load()


def replay(spark: SparkSession, servers: str, starts: DataFrame, security: dict | None = None,
           **options: str) -> DataFrame:
    """Follow topic partitions from stored offsets.

    ``starts`` holds ``topic``, ``partition`` and ``next_offset``, one row for
    each partition to read, as ``operators.messages.stored_offsets`` gives them.
    """
    import json

    rows = [tuple(r) for r in starts.select("topic", "partition", "next_offset").collect()]
    offsets = starting_offsets_json(rows)
    parts = {topic: sorted(map(int, own)) for topic, own in json.loads(offsets).items()}
    found = kafka_source_options(servers, starting=offsets, assign=json.dumps(parts), security=security)
    return spark.readStream.format("kafka").options(**found, **options).load()
