"""Upkeep of what is stored: copies, conflicting metrics, and erased users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from meterline import schemas
from meterline.sources.lake import lake_table
from meterline.sources.partitioned import PartitionedTable, partition_name
from meterline.sources.store import FileStore

METRIC_TABLES = (schemas.HOURLY_TABLE, schemas.MINUTE_TABLE)
_CLEAN = "clean"


def with_conflicts(metrics: DataFrame) -> DataFrame:
    """``metrics``, without copies, with ``conflict``: whether another row has
    the same time, id and type but not the same value."""
    same_key = Window.partitionBy("timestamp", "id", "type")
    return metrics.withColumn("conflict", F.count(F.lit(1)).over(same_key) > 1)


def clean_metrics(store: FileStore) -> list[str]:
    """Remove the copies that reruns and replays left in the stored metrics.

    Every hour that changed since the last upkeep is rewritten without copies, in
    one file if it is small, and all of them appear in one commit. Rows that
    conflict stay, and are listed in ``metric_conflicts``. Run it while no writer
    is at work. Returns superseded folders of earlier runs, for removal by your
    retention policy; those of this run are removed."""
    left = []
    for name in METRIC_TABLES:
        table = store.table(name)
        changed = {part: entry for part, entry in table.snapshot().parts.items()
                   if len(entry) > 1 or not next(iter(entry)).startswith(f"{_CLEAN}.")}
        if changed:
            table.rewrite(changed, lambda rows: rows.distinct(), label=_CLEAN)
        left += table.remove_superseded()
    store.replace_all(schemas.CONFLICT_TABLE, metrics_with_conflicts(store).where("conflict"))
    return left


def metrics_with_conflicts(store: FileStore) -> DataFrame:
    """Both stored metric tables, cleaned before, with ``table_name`` and ``conflict``."""
    columns = ["table_name", *schemas.METRIC.fieldNames(), "conflict"]
    hourly, minutes = (with_conflicts(store.read(name)).withColumn("table_name", F.lit(label)).select(*columns)
                       for name, label in zip(METRIC_TABLES, ("bytes_hourly", "bytes_stream")))
    return hourly.unionByName(minutes)


def erase_ids(table: PartitionedTable, ids: DataFrame, where: Column | None = None) -> list[str]:
    """Erase the rows whose ``id`` is one of ``ids`` (and for which ``where``
    holds). Only partitions with such rows are rewritten, in one commit; the
    others keep their files. Returns what :func:`clean_metrics` does."""
    doomed = ids.select(F.col("id").alias("_erased")).distinct()
    match = F.col("id") == F.col("_erased")
    if where is not None:
        match &= where
    hit = table.read().join(doomed, on=match, how="left_semi").select(*table.keys).distinct().collect()
    now = table.snapshot().parts
    chosen = {part: now[part] for part in (partition_name(table.keys, row) for row in hit)}
    if chosen:
        table.rewrite(chosen, lambda rows: rows.join(doomed, on=match, how="left_anti"), label="erased")
    return table.remove_superseded()


def erase_users(ids: DataFrame, lake_path: str, archive_path: str, store: FileStore) -> list[str]:
    """Erase users' records from the lake and its archive, and their device
    totals from the minute table. Totals by antenna, app and email stay."""
    lakes = [lake_table(ids.sparkSession, path) for path in (lake_path, archive_path)]
    for table in lakes:
        if not table.snapshot().number:
            raise ValueError(f"{table.path} has no snapshots, so nothing could be erased from it; land its rows in a new lake first")
    return [*(folder for table in lakes for folder in erase_ids(table, ids)),
            *erase_ids(store.table(schemas.MINUTE_TABLE), ids, F.col("type") == schemas.DEVICE_BYTES)]
