"""Relational sinks reached over JDBC, for dashboard tools and the raw table.

Rows are written in batches (``batchsize``) by every task in parallel. Any JDBC
URL works; for tests an embedded in-memory Derby database, private to the Spark
process and opened without a server, stands in for the real one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import date

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from rankwatch.session import ensure_worker_imports

DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"
DEFAULT_BATCH = 10_000


def embedded_url(name: str | None = None) -> str:
    """A private in-memory Derby database URL (valid within one local Spark process)."""
    return f"jdbc:derby:memory:{name or 'rankwatch_' + uuid.uuid4().hex[:10]};create=true"


URL_SETTING = "spark.rankwatch.jdbc.url"


def target_url(spark: SparkSession) -> str:
    """The database that jobs write to, from the setting ``spark.rankwatch.jdbc.url``.

    Only a session in local mode may leave it out: it gets a private in-memory
    database, which executors of a cluster could not share.
    """
    url = spark.conf.get(URL_SETTING, None)
    if url:
        return url
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {URL_SETTING} to the address of the target database")
    return embedded_url()


def _props(url: str, properties: dict | None) -> dict:
    props = dict(properties or {})
    if url.startswith("jdbc:derby:"):
        props.setdefault("driver", DERBY_DRIVER)
    return props


def write_table(df: DataFrame, url: str, table: str, mode: str = "append",
                batch_size: int = DEFAULT_BATCH, properties: dict | None = None,
                create_columns: str | None = None) -> None:
    """Write ``df`` to ``table`` in batches; ``overwrite`` replaces the table."""
    writer = df.write.option("batchsize", batch_size)
    if create_columns:
        writer = writer.option("createTableColumnTypes", create_columns)
    writer.jdbc(url, table, mode=mode, properties=_props(url, properties))


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
               ranges: tuple[str, int, int, int] | None = None) -> DataFrame:
    """Read a table; ``ranges`` (column, low, high, parts) reads it over several connections.

    Rows beyond the bounds, and those without a value, are read too.
    """
    split = {}
    if ranges:
        split = dict(zip(("column", "lowerBound", "upperBound", "numPartitions"), ranges))
    return spark.read.jdbc(url, table, properties=_props(url, properties), **split)


def count_rows(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> int:
    """Row count computed by the database itself."""
    q = f"(SELECT COUNT(*) AS N FROM {table}) counted"
    return int(spark.read.jdbc(url, q, properties=_props(url, properties)).first()[0])


# Replacing dates. Spark may run a task again after its rows were committed, so tasks write to a
# table of the run, and one transaction moves the rows of one attempt of each task to the target.

TASK_COLS = ("load_task", "load_attempt")


def with_attempts(rows: DataFrame) -> DataFrame:
    """Rows marked with the task that writes them and with its attempt."""
    ensure_worker_imports(rows.sparkSession)

    def mark(batches):
        task = TaskContext.get()
        for batch in batches:
            numbers = [pa.array([n] * batch.num_rows, kind) for n, kind in ((task.partitionId(), pa.int32()), (task.taskAttemptId(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *numbers], [*batch.schema.names, *TASK_COLS])

    return rows.mapInArrow(mark, StructType([*rows.schema, StructField(TASK_COLS[0], IntegerType()), StructField(TASK_COLS[1], LongType())]))


def move_statements(source: str, target: str, columns: Iterable[str], dates: Iterable[date] = (), quote: str = '"') -> list[str]:
    """SQL that deletes ``dates`` from the target and inserts the source's rows, one attempt per task."""
    name = lambda column: f"{quote}{column}{quote}"
    listed, (task, attempt) = ", ".join(map(name, columns)), map(name, TASK_COLS)
    return [
        *(f"DELETE FROM {target} WHERE {name('date_extract')} = CAST('{day.isoformat()}' AS DATE)" for day in dates),
        f"INSERT INTO {target} ({listed}) SELECT {listed} FROM {source} WHERE {attempt} IN (SELECT MIN({attempt}) FROM {source} GROUP BY {task})",
    ]


def connect(spark: SparkSession, url: str, properties: dict | None = None):
    """A connection of Spark's driver process, with transactions that must be committed."""
    jvm = spark.sparkContext._jvm
    given = jvm.java.util.Properties()
    for key, value in _props(url, properties).items():
        given.setProperty(key, str(value))
    connection = jvm.java.sql.DriverManager.getConnection(url, given)
    connection.setAutoCommit(False)
    return connection


def publish_dates(facts: DataFrame, channels: DataFrame, dates: Iterable[date], url: str, properties: dict | None = None) -> None:
    """Replace ``dates`` of the database's VIDEOS table and add the channels that its CHANNELS table lacks.

    Both tables are created if absent, and change together or not at all.
    """
    spark = facts.sparkSession
    for table, rows in (("CHANNELS", channels), ("VIDEOS", facts)):
        write_table(rows.limit(0), url, table, properties=properties)
    held = read_table(spark, url, "CHANNELS", properties).select("channel_id")
    new = channels.join(facts.select("channel_id").distinct(), "channel_id", "left_semi").join(held, "channel_id", "left_anti")
    run, connection = uuid.uuid4().hex[:12].upper(), connect(spark, url, properties)
    written = []
    try:
        statement = connection.createStatement()
        quote = connection.getMetaData().getIdentifierQuoteString().strip()
        moves = []
        for table, rows, replaced in (("CHANNELS", new, ()), ("VIDEOS", facts, dates)):
            written.append(f"{table}_{run}")
            write_table(with_attempts(rows), url, written[-1], properties=properties)
            moves += move_statements(written[-1], table, rows.columns, replaced, quote)
        for move in moves:
            statement.executeUpdate(move)
        connection.commit()
    except BaseException:
        connection.rollback()
        raise
    finally:
        for table in written:
            if connection.getMetaData().getTables(None, None, table, None).next():
                connection.createStatement().executeUpdate(f"DROP TABLE {table}")
        connection.commit()
        connection.close()
