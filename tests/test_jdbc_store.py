"""The JDBC store's commit transactions, against a fake connection that
records statements (no database is started)."""

from datetime import datetime, timezone

import pytest

from meterline import schemas
from meterline.sources.jdbc_store import JdbcStore


class FakeStatement:
    def __init__(self, conn, sql):
        self.conn, self.sql, self.params = conn, sql, {}

    def setString(self, i, v):
        self.params[i] = v

    def executeUpdate(self):
        self.conn.log.append((self.sql, dict(self.params)))
        if self.conn.fail_on and self.conn.fail_on in self.sql:
            raise RuntimeError("statement failed")
        if "meterline_commits (tag)" in self.sql:
            tag = self.params[1]
            if tag in self.conn.tags:
                return 0
            self.conn.pending.add(tag)
            return 1
        return 5

    def close(self):
        pass


class FakeConnection:
    def __init__(self, tags, fail_on=None):
        self.tags, self.pending, self.log, self.fail_on = tags, set(), [], fail_on
        self.committed = self.rolled_back = False

    def prepareStatement(self, sql):
        return FakeStatement(self, sql)

    def setAutoCommit(self, flag):
        pass

    def commit(self):
        self.tags |= self.pending
        self.committed = True

    def rollback(self):
        self.rolled_back = True

    def close(self):
        pass


@pytest.fixture
def store(spark, monkeypatch):
    # Address and credentials are made up for the test; no connection is opened.
    s = JdbcStore(spark, "jdbc:postgresql://db.invalid/usage", "user", "secret")
    tags, conns = set(), []

    def connect(fail_on=None):
        conn = FakeConnection(tags, s.fail_on)
        conns.append(conn)
        return conn

    s.fail_on = None
    s.conns = conns
    monkeypatch.setattr(s, "_connect", connect)
    monkeypatch.setattr(s, "_stage", lambda table, df: f"{table}_stage_x")
    monkeypatch.setattr(s, "_drop", lambda staging: None)
    return s


def _sql(store):
    return [sql for c in store.conns for sql, _ in c.log]


def test_tagged_append_inserts_once(spark, store):
    df = spark.createDataFrame([], schemas.METRIC)
    assert store.append(schemas.MINUTE_TABLE, df, tag="speed-1")
    assert not store.append(schemas.MINUTE_TABLE, df, tag="speed-1")
    inserts = [s for s in _sql(store) if s.startswith("INSERT INTO bytes ")]
    assert len(inserts) == 1 and "FROM bytes_stage_x" in inserts[0]
    assert all(c.committed for c in store.conns)


def test_minutes_and_alerts_of_a_micro_batch_are_both_stored_once(spark, store):
    for _ in range(2):
        store.append(schemas.MINUTE_TABLE, spark.createDataFrame([], schemas.METRIC), tag="speed-1")
        store.append(schemas.ALERT_TABLE, spark.createDataFrame([], schemas.QUOTA_ALERT), tag="speed-1")
    inserts = [s.split()[2] for s in _sql(store) if s.startswith("INSERT INTO") and "meterline_commits" not in s]
    assert inserts == ["bytes", "quota_alerts"]


def test_replace_deletes_the_hours_then_inserts_in_one_transaction(spark, store):
    hour = datetime(2026, 2, 26, 19, tzinfo=timezone.utc)
    store.replace_hours(schemas.HOURLY_TABLE, spark.createDataFrame([], schemas.METRIC), [hour])
    (conn,) = store.conns
    assert [s.split()[0] for s, _ in conn.log] == ["DELETE", "INSERT"]
    assert "FROM bytes_hourly_hours_stage_x" in conn.log[0][0] and conn.committed


def test_failed_replace_rolls_back(spark, store):
    store.fail_on = "INSERT INTO bytes_hourly"
    with pytest.raises(RuntimeError):
        store.replace_hours(schemas.HOURLY_TABLE, spark.createDataFrame([], schemas.METRIC),
                            [datetime(2026, 2, 26, 19, tzinfo=timezone.utc)])
    (conn,) = store.conns
    assert conn.rolled_back and not conn.committed


def test_wrong_table_kind_is_refused(spark, store):
    df = spark.createDataFrame([], schemas.METRIC)
    with pytest.raises(ValueError):
        store.append(schemas.HOURLY_TABLE, df)
    with pytest.raises(ValueError):
        store.replace_hours(schemas.MINUTE_TABLE, df, [])


def test_hours_past_year_9999_are_replaced(spark, store, monkeypatch):
    staged = {}
    monkeypatch.setattr(store, "_stage", lambda table, df: staged.update({table: df}) or table)
    far = spark.sql("SELECT timestamp_seconds(1772409600000) AS timestamp")
    store.replace_hours(schemas.HOURLY_TABLE, spark.createDataFrame([], schemas.METRIC), far)
    hours = staged["bytes_hourly_hours"].selectExpr("unix_seconds(timestamp) AS s").collect()
    assert [r.s for r in hours] == [1772409600000]
