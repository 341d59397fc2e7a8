"""Keyed upsert tables maintained by Structured Streaming over Parquet.

Parquet has no MERGE, so a keyed table is a change log plus a merge on read:

* every micro-batch is reduced to one row per key and written to ``changes/batch_id=<id>``
  with a plain overwrite of that one folder. Spark's checkpoint replays an unfinished batch
  with the same id, so a restart rewrites the same folder: nothing is lost or repeated;
* the current table is ``latest_by_key`` over the change folders, the same partial aggregate
  the batch jobs use; ``compact`` folds the log into a snapshot named for the last batch it
  covers, and later reads skip the folded change folders by a partition filter.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.versions import latest_by_key


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of ``folder``, or folders of them, that match ``glob``, as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{glob}")


class KeyedTable:
    """A keyed table kept as per-batch change folders; the latest ``order`` value wins."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], order: str, schema: T.StructType):
        self.spark, self.path, self.keys, self.order, self.schema = spark, path.rstrip("/"), list(keys), order, schema

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        reduced = latest_by_key(batch.select(*self.schema.names), self.keys, self.order)
        reduced.write.mode("overwrite").parquet(f"{self.path}/changes/batch_id={batch_id}")

    def _snapshot_upto(self) -> int | None:
        """Last batch id the newest snapshot covers (``snapshot/upto=<id>``), if any."""
        ids = [int(n.split("=", 1)[1]) for n in _list_dirs(self.spark, f"{self.path}/snapshot")
               if n.startswith("upto=")]
        return max(ids) if ids else None

    def changes(self, after: int | None = None) -> DataFrame:
        """Change rows, only of batches after ``after`` (a partition filter: older folders are
        not read)."""
        rows = self.spark.read.schema(
            T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType())])
        ).parquet(f"{self.path}/changes")
        return rows if after is None else rows.where(F.col("batch_id") > F.lit(after))

    def all_rows(self, before: int | None = None) -> DataFrame:
        """Every stored version not yet folded away: the newest snapshot plus later changes.

        With ``before``, only changes of earlier batches: what a batch that is replayed after a stop found when it
        first ran, without the folder that it is about to replace."""
        upto = self._snapshot_upto()
        rows = self.changes(upto)
        rows = (rows if before is None else rows.where(F.col("batch_id") < F.lit(before))).select(*self.schema.names)
        if upto is not None:
            rows = rows.unionByName(self.spark.read.schema(self.schema).parquet(f"{self.path}/snapshot/upto={upto}"))
        return rows

    def current(self) -> DataFrame:
        """One row per key: the greatest ``order`` over the snapshot and later batches."""
        return latest_by_key(self.all_rows(), self.keys, self.order)

    def current_for(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Like ``current`` but only for the given keys: the rows of those keys are picked out
        (a semi-join against the small key set) before the merge, so a micro-batch aggregates
        the keys it touches rather than the whole table."""
        rows = self.all_rows(before).join(keys.select(*self.keys), self.keys, "left_semi")
        return latest_by_key(rows, self.keys, self.order)

    def compact(self, min_batches: int = 1) -> bool:
        """Fold the change log into a new snapshot once ``min_batches`` batches arrived after the
        last one. Each snapshot is a new folder named for the last batch it covers, so readers
        of the previous snapshot are never disturbed and nothing is deleted. Run it between
        stream runs, not during one. Returns whether a snapshot was written."""
        if not _exists(self.spark, f"{self.path}/changes"):
            return False
        upto = self._snapshot_upto()
        newer = self.changes(upto).agg(F.max("batch_id"), F.countDistinct("batch_id")).first()
        if newer[0] is None or newer[1] < min_batches:
            return False
        self.current().write.mode("overwrite").parquet(f"{self.path}/snapshot/upto={newer[0]}")
        return True


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def run_to_end(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
               name: str | None = None) -> None:
    """Process everything available now through ``sink``, checkpointed, then stop."""
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query: StreamingQuery = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
