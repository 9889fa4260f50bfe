"""The user store kept current from the user database's change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meterline import schemas
from meterline.operators.history import changed_users, newest_changes
from meterline.sources.store import FileStore


def change_feed(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Changes stored as Parquet files in ``folder``, read as a stream."""
    reader = spark.readStream.schema(schemas.USER_CHANGE)
    return (reader.option("pathGlobFilter", glob) if glob else reader).parquet(folder)


def start_user_sync(changes: DataFrame, store: FileStore, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Apply a stream of changes to the stored user table.

    The store keeps the newest change of every id in ``user_changes``, deletions
    too, so an older change that comes late alters nothing. The user table is
    replaced in one commit per micro-batch. Both steps give the same result when
    a micro-batch is run again, so a restart loses and repeats nothing."""

    def apply(batch: DataFrame, _: int) -> None:
        known = store.read(schemas.CHANGE_TABLE)
        store.replace_all(schemas.CHANGE_TABLE, newest_changes(known.unionByName(batch.select(*known.columns))))
        store.replace_all(schemas.USER_TABLE, changed_users(store.read(schemas.USER_TABLE), store.read(schemas.CHANGE_TABLE)))

    writer = changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    return (writer.trigger(**trigger) if trigger else writer).start()
