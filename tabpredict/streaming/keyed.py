"""Keyed tables kept up to date by upserts, and the file-stream plumbing the ingestion jobs share.

A keyed table is partitioned by a column that every key determines (a year, or a
hash bucket of the key). An upsert reads only the partitions the incoming rows
touch, merges them with the incoming rows and writes them to a new folder. Last of
all it writes a small list that names the current folder of each partition, and
gives it its name in one step. A stop at any moment leaves either the old table or
the new one, and replaying the batch then yields the same table. Folders that
are no longer listed stay, as readers may still use them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _file_system(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    place, fs = _file_system(spark, path)
    return fs.exists(place)


def hash_bucket(key: Sequence[str], buckets: int) -> F.Column:
    """A partition number fixed by the key alone."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(buckets)).cast("int")


_PART = "_part"


def _current_folders(spark: SparkSession, path: str) -> tuple[int, dict[str, str]]:
    """Number of the newest list of a keyed table (0 for a new table), and the folder of each partition."""
    lists = f"{path}/lists"
    if not path_exists(spark, lists):
        return 0, {}
    place, fs = _file_system(spark, lists)
    numbers = [int(f.getPath().getName()) for f in fs.listStatus(place) if f.getPath().getName().isdigit()]
    if not numbers:
        return 0, {}
    lines = spark.read.text(f"{lists}/{max(numbers):012d}").collect()
    return max(numbers), dict(line["value"].split("\t") for line in lines)


def read_keyed(spark: SparkSession, path: str, parts: Sequence | None = None) -> DataFrame | None:
    """The current rows of a keyed table, all or of some partitions; None if there are none."""
    _, folders = _current_folders(spark, path)
    wanted = folders if parts is None else {str(p) for p in parts} & set(folders)
    return spark.read.parquet(*sorted(folders[p] for p in wanted)) if wanted else None


def upsert(spark: SparkSession, path: str, incoming: DataFrame, partition_col: str,
           merge: Callable[[DataFrame, DataFrame | None], DataFrame]) -> None:
    """Merge ``incoming`` into the keyed table at ``path``; only the touched partitions are written anew.

    ``merge(incoming, existing_rows_of_touched_partitions)`` returns the new
    rows of those partitions (``existing`` is None where there are none).
    """
    touched = [str(r[0]) for r in incoming.select(partition_col).distinct().collect()]
    if not touched:
        return
    number, folders = _current_folders(spark, path)
    version = f"{path}/data/{uuid.uuid4().hex}"
    merged = merge(incoming, read_keyed(spark, path, touched))
    merged.withColumn(_PART, F.coalesce(F.col(partition_col).cast("string"), F.lit("None"))).write.partitionBy(_PART).parquet(version)
    folders |= {part: f"{version}/{_PART}={part}" for part in touched}
    draft = f"{path}/lists/draft-{uuid.uuid4().hex}"
    spark.createDataFrame(sorted(folders.items()), "part string, folder string").select(
        F.concat_ws("\t", "part", "folder")).coalesce(1).write.text(draft)
    place, fs = _file_system(spark, draft)
    if not fs.rename(place, spark._jvm.org.apache.hadoop.fs.Path(f"{path}/lists/{number + 1:012d}")):
        raise RuntimeError(f"another writer has changed {path}")


def file_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType):
    """Stream the deliveries ``<name>*.parquet`` that arrive in ``folder``, with a declared schema.

    A delivery is one Parquet file, or a folder of them as Spark writes it.
    """
    return spark.readStream.schema(schema).parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def run_to_end(stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None],
               output_mode: str = "append") -> None:
    """Process everything available now through ``on_batch``, then stop; progress lives in ``checkpoint``."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
