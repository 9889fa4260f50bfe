"""Command line: ``python -m meterline <command> ...`` (or via spark-submit).

Commands
  speed-layer   run the streaming speed layer until it is stopped
  batch-hour    run the batch layer for one hour
  backfill      run the batch layer for every hour in the lake
  provision     create the serving tables and load seed users
  load-users    load arriving user records (new ids only)
  sync-users    follow the user database's change feed until stopped
  clean-metrics  remove copies from the stored metrics and list conflicting ones
  erase-users   erase the usage of users that the change feed has deleted
  compact-lake  merge newly landed files of the lake into few large ones
  rebuild-minutes  run a stored topic through the speed layer into a new store

The store is a folder (``--store``) or a database (``--jdbc-url`` with
``--jdbc-user`` and ``--jdbc-password-file``; the password is read from the
file and never printed).
"""

from __future__ import annotations

import argparse
import sys
from pathlib import Path

from meterline import schemas
from meterline.session import build_session


def _store(spark, args):
    if args.jdbc_url:
        from meterline.sources.jdbc_store import JdbcStore
        password = Path(args.jdbc_password_file).read_text().strip()
        return JdbcStore(spark, args.jdbc_url, args.jdbc_user, password, driver=args.jdbc_driver)
    from meterline.sources.store import FileStore
    return FileStore(spark, args.store)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="meterline", description=__doc__.split("\n")[0])
    p.add_argument("--store", help="serving store folder")
    p.add_argument("--jdbc-url")
    p.add_argument("--jdbc-user")
    p.add_argument("--jdbc-password-file")
    p.add_argument("--jdbc-driver")
    sub = p.add_subparsers(dest="command", required=True)

    s = sub.add_parser("speed-layer")
    s.add_argument("--bootstrap-servers", required=True)
    s.add_argument("--topic", default="antenna-usage")
    s.add_argument("--lake", required=True)
    s.add_argument("--checkpoints", required=True)
    s.add_argument("--window-seconds", type=int, default=60)
    s.add_argument("--delay-seconds", type=int, default=15)
    s.add_argument("--trigger", default="1 minute", help="processing-time interval")
    s.add_argument("--lake-writers-per-hour", type=int,
                   help="at most so many lake files per hour and micro-batch; every task writes its own by default")

    for name in ("batch-hour", "backfill"):
        b = sub.add_parser(name)
        b.add_argument("--lake", required=True)
        b.add_argument("--archive", required=True)
        if name == "batch-hour":
            b.add_argument("--hour", required=True, help="ISO-8601 hour, any UTC offset")

    for name in ("provision", "load-users"):
        u = sub.add_parser(name)
        u.add_argument("--users", required=True, help="Parquet folder or file of user records")

    c = sub.add_parser("compact-lake")
    c.add_argument("--lake", required=True)

    r = sub.add_parser("rebuild-minutes")
    r.add_argument("--records", required=True, help="folder of the topic's broker records in Parquet")
    r.add_argument("--checkpoints", required=True, help="a stopped rebuild goes on from here")

    y = sub.add_parser("sync-users")
    y.add_argument("--changes", required=True, help="folder that gets the change feed in Parquet")
    y.add_argument("--checkpoints", required=True)
    y.add_argument("--trigger", default="1 minute", help="processing-time interval")

    sub.add_parser("clean-metrics")

    e = sub.add_parser("erase-users")
    e.add_argument("--lake", required=True)
    e.add_argument("--archive", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command != "compact-lake" and not (args.store or args.jdbc_url):
        parser.error("give the serving store: --store FOLDER or --jdbc-url URL")
    if args.jdbc_url and not (args.jdbc_user and args.jdbc_password_file):
        parser.error("--jdbc-url needs --jdbc-user and --jdbc-password-file")
    if args.jdbc_url and args.command in ("sync-users", "clean-metrics", "erase-users"):
        parser.error(f"{args.command} works on a store folder: give --store FOLDER")
    spark = build_session(app_name=f"meterline-{args.command}")
    cmd = args.command
    if cmd == "compact-lake":
        from meterline.sources.lake import compact_lake
        print(f"merged {compact_lake(spark, args.lake)} commits")
        return 0
    store = _store(spark, args)
    if cmd == "speed-layer":
        from meterline.streaming.speed_layer import kafka_source, start_speed_layer
        raw = kafka_source(spark, args.bootstrap_servers, args.topic)
        start_speed_layer(raw, store, args.checkpoints, lake_path=args.lake,
                          window_seconds=args.window_seconds, delay_seconds=args.delay_seconds,
                          trigger={"processingTime": args.trigger},
                          lake_writers_per_hour=args.lake_writers_per_hour)
        spark.streams.awaitAnyTermination()
    elif cmd in ("batch-hour", "backfill"):
        from meterline.plans.batch_layer import run_backfill, run_hour
        from meterline.sources.lake import read_lake
        lake = read_lake(spark, args.lake)
        store.create_tables()
        users = store.read(schemas.USER_TABLE)
        if cmd == "batch-hour":
            run_hour(lake, users, store, args.archive, args.hour)
        else:
            run_backfill(lake, users, store, args.archive)
    elif cmd in ("provision", "load-users"):
        from meterline.operators.users import load_users, provision
        users = spark.read.parquet(args.users).select(*schemas.USER.fieldNames())
        if cmd == "provision":
            print("created:", ", ".join(provision(store, users)) or "nothing")
        else:
            store.create_tables()
            load_users(store, users)
    elif cmd == "rebuild-minutes":
        from meterline.plans.jobs import run_speed_layer
        from meterline.sources.fs import FileSystem
        from meterline.streaming.speed_layer import file_source
        store.create_tables()
        begun = FileSystem(spark, args.checkpoints).exists(f"{args.checkpoints}/metrics/metadata")
        if not begun and not store.read(schemas.MINUTE_TABLE).isEmpty():
            sys.exit("the minute table has rows, which a rebuild would double; rebuild into a new store")
        records = spark.read.schema(schemas.BROKER_RECORD).parquet(args.records)
        run_speed_layer(file_source(spark, args.records), records, store, args.checkpoints)
    elif cmd == "sync-users":
        from meterline.streaming.user_sync import change_feed, start_user_sync
        store.create_tables()
        start_user_sync(change_feed(spark, args.changes), store, args.checkpoints,
                        {"processingTime": args.trigger}).awaitTermination()
    elif cmd in ("clean-metrics", "erase-users"):
        from meterline.plans.upkeep import clean_metrics, erase_users
        store.create_tables()
        gone = store.read(schemas.CHANGE_TABLE).where("deleted")
        left = clean_metrics(store) if cmd == "clean-metrics" else erase_users(gone, args.lake, args.archive, store)
        print("superseded folders of earlier runs, to be deleted once no reader needs them:", *left or ["none"], sep="\n")
    return 0


if __name__ == "__main__":
    sys.exit(main())
