"""The orders topic: publish order messages and read them back as a stream.

Two transports share one record shape, ``(seq, arrival_ts, value)``:

* a folder of parquet files, written in ascending ``seq`` order and read
  with Spark's file stream source (``maxFilesPerTrigger`` sets the batch
  size); the files' modification times are set in ``seq`` order, since the
  file source hands out files oldest first;
* a Kafka topic (``orders`` by default), written without a message key and
  read from the earliest offset.  Offsets repeat across partitions, so ``seq``
  is the whole arrival position (timestamp, partition, offset), which orders
  the records of all partitions.  The Kafka connector is not bundled with Spark, so these two functions need
  ``spark-sql-kafka`` on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderstar import schemas as S

DEFAULT_TOPIC = "orders"

#: Bytes of topic files that a micro-batch takes.
BATCH_BYTES = 16 << 30


def write_topic_folder(records: DataFrame, folder: str, files: int | None = None) -> None:
    """Write records (seq, arrival_ts, value) to ``folder`` in seq order, as many files as Spark finds fit or ``files``.

    A range partitioning on ``seq`` gives each file a contiguous seq range
    (part 0 the smallest); the files then get increasing modification times
    so a file stream source replays them in seq order.
    """
    by = [files, "seq"] if files else ["seq"]
    ordered = records.select("seq", "arrival_ts", "value").repartitionByRange(*by).sortWithinPartitions("seq")
    ordered.write.mode("errorifexists").parquet(folder)
    _stamp_in_name_order(records.sparkSession, folder)


def _stamp_in_name_order(spark: SparkSession, folder: str) -> None:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = sorted(
        (s.getPath() for s in fs.listStatus(path) if s.getPath().getName().startswith("part-")),
        key=lambda p: p.getName(),
    )
    base = max(s.getModificationTime() for s in fs.listStatus(path)) - 1000 * len(parts)
    for i, p in enumerate(parts):
        fs.setTimes(p, base + 1000 * i, -1)


def stored_log(path: str) -> str:
    """A path by which a stream can read a stored message table, be it one file or a folder of files."""
    return f"{path[:-1]}[{path[-1]}]"


def read_topic_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The records of a topic folder as a batch DataFrame."""
    return spark.read.schema(S.MESSAGE_LOG).parquet(folder)


def stream_topic_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None, schema: T.StructType = S.MESSAGE_LOG
) -> DataFrame:
    """The records of a topic folder as a stream, from the first file on.

    A micro-batch takes ``files_per_batch`` files or, by default, as many as make
    up ``BATCH_BYTES``, so a folder of many small files needs few batches.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*limit).parquet(folder)


def in_arrival_order(records: DataFrame) -> DataFrame:
    """Topic records (timestamp, partition, offset, value) as messages (seq, arrival_ts, value).

    ``seq`` is a struct of timestamp, partition and offset: unique in the topic,
    and greater for a later arrival whichever partition it came through.
    """
    position = F.struct("timestamp", "partition", "offset")
    return records.select(position.alias("seq"), F.col("timestamp").alias("arrival_ts"), "value")


def stream_kafka(spark: SparkSession, bootstrap_servers: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The orders topic as a stream of (seq, arrival_ts, value), from the earliest offset."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )
    return in_arrival_order(raw)


def publish_kafka(records: DataFrame, bootstrap_servers: str, topic: str = DEFAULT_TOPIC) -> None:
    """Write each record's value (UTF-8 bytes, no key) to the Kafka topic, in seq order."""
    ordered = records.select("seq", F.col("value").cast("binary").alias("value")).orderBy("seq")
    (
        ordered.select("value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
