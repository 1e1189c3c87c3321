"""Named tables of one data folder: ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from nimbus.operators.envelope import decode_envelope

FEED_PARTITIONS_CONF = "spark.nimbus.feedPartitions"


class Tables:
    """Reads the layer tables of a folder; nothing is read until asked."""

    FEED = "weather_feed"
    OBSERVATIONS = "observations"
    GOLD = "gold_hourly"
    SERVING = "serving_hourly"
    LOCATIONS = "locations"
    RESPONSES = "api_responses"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def feed(self) -> DataFrame:
        """Raw topic records, in the splits of the scan.

        A feed that lies in too few files for the cluster can be dealt out
        before it is parsed: set ``spark.nimbus.feedPartitions`` to the number
        of parts. Hashing on the log position is the same on every retry.
        """
        parts = self.spark.conf.get(FEED_PARTITIONS_CONF, None)
        feed = self.read(self.FEED)
        return feed.repartition(int(parts), "partition", "offset") if parts else feed

    def bronze(self) -> DataFrame:
        """The feed in Bronze row shape."""
        return decode_envelope(self.feed())

    def observations(self) -> DataFrame:
        return self.read(self.OBSERVATIONS)

    def gold(self) -> DataFrame:
        return self.read(self.GOLD)

    def serving(self) -> DataFrame:
        return self.read(self.SERVING)

    def locations(self) -> DataFrame:
        return self.read(self.LOCATIONS)

    def responses(self) -> DataFrame:
        return self.read(self.RESPONSES)
