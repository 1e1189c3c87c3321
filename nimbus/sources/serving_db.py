"""The serving table: staged in full, then upserted changed-only.

Two sinks share one interface. :class:`JdbcServingSink` targets PostgreSQL:
Gold is written to a staging table over JDBC (hour as wall-clock text, so no
driver can shift it), then one set-based ``INSERT ... ON CONFLICT`` runs in a
transaction. Both check Gold against the serving table's constraints first.
:class:`TableServingSink` keeps the serving table as Parquet and applies the
same change set with a Spark join, for places without a database.
"""

import os
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.operators.audit import serving_contract
from nimbus.operators.serving import serving_change_set, serving_upsert, staging_rows
from nimbus.schemas import DATE_PARTITION, DEFAULT_ZONE, GOLD_COLUMNS, GOLD_KEY, GOLD_METRICS, SERVING_SCHEMA
from nimbus.sources.tables import LayerTable, UpsertRule, write_table
from nimbus.sources.workspace import delete_own_path, new_run_dir

# The five settings a JDBC export needs, all required.
DB_SETTINGS = ["SERVING_DB_HOST", "SERVING_DB_PORT", "SERVING_DB_NAME", "SERVING_DB_USER", "SERVING_DB_PASSWORD"]


class ServingContractError(ValueError):
    """Gold breaks a constraint of the serving table; nothing was written."""


def check_contract(gold: DataFrame, zone: str) -> None:
    """Raise if a required value is missing or two hours share a wall-clock key."""
    broken = {r.rule: r.violations for r in serving_contract(gold, zone).collect() if r.violations}
    if broken:
        raise ServingContractError(", ".join(f"{rule}: {n} row(s)" for rule, n in broken.items()))


def serving_table_ddl(table: str) -> str:
    """The serving table: wall-clock hour, zoned stamp, composite primary key."""
    metrics = ",\n".join(f"    {m} DOUBLE PRECISION" for m in GOLD_METRICS[:-1])
    return (f"CREATE TABLE IF NOT EXISTS {table} (\n"
            "    hour TIMESTAMP NOT NULL,\n"
            "    latitude DOUBLE PRECISION NOT NULL,\n"
            "    longitude DOUBLE PRECISION NOT NULL,\n"
            f"{metrics},\n"
            "    observation_count BIGINT NOT NULL,\n"
            "    updated_at TIMESTAMPTZ NOT NULL,\n"
            "    PRIMARY KEY (hour, latitude, longitude)\n)")


def serving_upsert_sql(table: str, staging: str) -> str:
    """Insert new hours; rewrite an hour only when a metric is distinct."""
    cols = ", ".join(GOLD_COLUMNS)
    select = ", ".join(["CAST(hour AS TIMESTAMP)"] + GOLD_COLUMNS[1:])
    sets = ",\n    ".join(f"{c} = EXCLUDED.{c}" for c in GOLD_METRICS + ["updated_at"])
    differs = "\n   OR ".join(f"{table}.{m} IS DISTINCT FROM EXCLUDED.{m}" for m in GOLD_METRICS)
    return (f"INSERT INTO {table} ({cols})\nSELECT {select}\nFROM {staging}\n"
            f"ON CONFLICT (hour, latitude, longitude)\nDO UPDATE SET\n    {sets}\n"
            f"WHERE {differs}")


def driver_connection(spark: SparkSession, sink: "JdbcServingSink"):
    """A connection by the sink's JDBC driver, also one shipped with the application."""
    jvm = spark.sparkContext._jvm
    no_types, no_values = (spark.sparkContext._gateway.new_array(kind, 0) for kind in (jvm.java.lang.Class, jvm.java.lang.Object))
    loader = jvm.java.lang.Thread.currentThread().getContextClassLoader()
    driver = loader.loadClass(sink.driver).getDeclaredConstructor(no_types).newInstance(no_values)
    settings = jvm.java.util.Properties()
    for name, value in sink.connection().items():
        settings.setProperty(name, value)
    return driver.connect(sink.url, settings)


@dataclass
class JdbcServingSink:
    """PostgreSQL serving table reached over JDBC."""

    url: str
    user: str
    password: str
    table: str = "weather_hourly"
    staging_table: str = "weather_hourly_staging"
    driver: str = "org.postgresql.Driver"
    # At most this many concurrent connections load the staging table, each
    # inserting in batches of ``batch_size`` rows.
    write_connections: int = 8
    batch_size: int = 10_000
    # Opens the connection of the upsert, ``(spark, sink) -> java.sql.Connection``.
    connect: Callable = None

    @classmethod
    def from_env(cls, environ=os.environ, **kwargs) -> "JdbcServingSink":
        missing = [k for k in DB_SETTINGS if not environ.get(k)]
        if missing:
            raise KeyError(f"missing serving database settings: {', '.join(missing)}")
        host, port, name, user, password = (environ[k] for k in DB_SETTINGS)
        return cls(url=f"jdbc:postgresql://{host}:{port}/{name}", user=user, password=password, **kwargs)

    def connection(self) -> dict:
        """The options that Spark's writer and the upsert's session share."""
        return {"user": self.user, "password": self.password, "driver": self.driver}

    def stage(self, gold: DataFrame, zone: str) -> None:
        """Replace the staging table with all of Gold."""
        (staging_rows(gold, zone).write.format("jdbc").mode("overwrite")
         .options(url=self.url, dbtable=self.staging_table, createTableColumnTypes="hour VARCHAR(19)",
                  numPartitions=self.write_connections, batchsize=self.batch_size, **self.connection())
         .save())

    def run_together(self, spark: SparkSession, *statements: str) -> int:
        """Run all statements or none; returns the rows the last one affected.

        Leaving before the commit, for whatever reason, takes everything back
        and passes the reason on; after it there is nothing to take back.
        """
        with ExitStack() as leaving:
            session = (self.connect or driver_connection)(spark, self)
            leaving.callback(session.close)
            session.setAutoCommit(False)
            leaving.callback(session.rollback)
            affected = [session.prepareStatement(sql).executeUpdate() for sql in statements]
            session.commit()
            return affected[-1]

    def export(self, spark: SparkSession, gold: DataFrame, zone: str = DEFAULT_ZONE) -> int:
        """Check and stage Gold, then upsert it; returns affected rows."""
        check_contract(gold, zone)
        self.stage(gold, zone)
        return self.run_together(spark, serving_table_ddl(self.table), serving_upsert_sql(self.table, self.staging_table))


class ServingTable(LayerTable):
    """Serving rows as Parquet, partitioned by the date of their wall-clock hour."""

    # The change set is known, so every row of it is written.
    rule = UpsertRule(GOLD_KEY, GOLD_COLUMNS, lambda target, source: source,
                      lambda target, source: serving_upsert(source, target).drop("written"), "true",
                      lambda rows: rows["hour"].cast("date"))
    schema = SERVING_SCHEMA


@dataclass
class TableServingSink:
    """Serving table kept as Parquet at ``path``; staging at ``staging_path``."""

    path: str
    staging_path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return ServingTable(spark, self.path).read()

    def create_from(self, rows: DataFrame) -> None:
        """Write serving rows as the table's whole content."""
        ServingTable(rows.sparkSession, self.path).create_from(rows)

    def stage(self, gold: DataFrame, zone: str) -> None:
        """Replace the staging table with ``gold``, hour as wall-clock text."""
        write_table(staging_rows(gold, zone), self.staging_path)

    def export(self, spark: SparkSession, gold: DataFrame, zone: str = DEFAULT_ZONE) -> int:
        """Stage Gold, then write new and changed hours; returns affected rows.

        Gold is checked against the table's constraints first. Only the dates
        of ``gold`` are compared, and only those with changes are rewritten. A
        missing serving table is created.
        """
        check_contract(gold, zone)
        self.stage(gold, zone)
        table = ServingTable(spark, self.path)
        table.settle()
        staged = table.dated(spark.read.parquet(self.staging_path).withColumn("hour", F.col("hour").cast("timestamp_ntz")))
        dates = [r[0] for r in staged.select(DATE_PARTITION).distinct().collect()]
        run = new_run_dir(spark, "serving-changes")
        serving_change_set(staged, table.read_dates(dates)).write.parquet(run)
        changes = spark.read.parquet(run)
        affected = changes.count()
        table.write_changes(changes)
        delete_own_path(spark, run)
        return affected
