"""Intermediate tables of the corpus jobs, kept in the cluster's shared folder."""

from pyspark.sql import DataFrame

from nimbus.sources.workspace import delete_own_path, new_run_dir


# Rows that Spark hands to Python at once, and its own default for it.
BATCH_ROWS, DEFAULT_BATCH_ROWS = 1_000, 10_000
_BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


def use_small_batches(spark) -> None:
    """Texts have no length limit, so let few of them be in memory at once. A
    number that the session was given stays."""
    if int(spark.conf.get(_BATCH_CONF)) == DEFAULT_BATCH_ROWS:
        spark.conf.set(_BATCH_CONF, str(BATCH_ROWS))


class RunTables:
    """Tables written by one run under ``spark.checkpoint.dir``.

    Writing a table cuts lineage: a lost executor repeats only tasks that read
    it. ``drop`` removes tables that nothing reads any more; those behind a
    returned DataFrame stay.
    """

    def __init__(self, spark, label: str):
        use_small_batches(spark)
        self.spark, self.root, self._written = spark, new_run_dir(spark, label), []

    def path(self, name: str) -> str:
        """A new folder of this run."""
        self._written.append((None, f"{self.root}/{len(self._written):03d}-{name}"))
        return self._written[-1][1]

    def write(self, df: DataFrame, name: str) -> DataFrame:
        path = self.path(name)
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._written[-1] = (table, path)
        return table

    def drop(self, *gone: DataFrame) -> None:
        for table, path in self._written:
            if any(table is x for x in gone):
                delete_own_path(self.spark, path)
