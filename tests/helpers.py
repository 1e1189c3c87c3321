"""Collecting Spark results in a zone-independent, comparable form."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.bruteforce import bag


def comparable(df: DataFrame) -> DataFrame:
    """Instants become UTC epoch microseconds, so no zone touches them."""
    return df.select(*[F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType)
                       else F.col(f.name) for f in df.schema.fields])


def spark_bag(df: DataFrame):
    return bag([tuple(r) for r in comparable(df).collect()])


def rows_of(df: DataFrame):
    return [r.asDict() for r in df.collect()]
