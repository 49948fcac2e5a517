"""The hourly loads run continuously: each extract file landing in a folder is applied once.

Files are read with Structured Streaming, one per micro-batch, and added to a :class:`FactStore`. Its log
names the files applied, so a batch that Spark repeats after a crash changes nothing. The order in
which files land does not matter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from palletwise import config
from palletwise.plans.loads import HourlyLoad, add_file
from palletwise.sources.store import FactStore


def load_stream(spark: SparkSession, load: HourlyLoad, landing: str, schema: StructType, store: FactStore, checkpoint: str,
                now: dt.datetime = config.DEFAULT_NOW, until_done: bool = True) -> StreamingQuery:
    """Start (or resume) ``load`` over files landing in ``landing``; with ``until_done`` stop after those there.

    A file with two rows for one fact row stops the stream unapplied.
    """
    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        add_file(load, store, batch, now)

    files = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("latestFirst", "false").parquet(landing)
    writer = files.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if until_done else writer.trigger(processingTime="1 minute")).start()
