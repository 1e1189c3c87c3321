"""The publisher's shape gate as a column predicate over raw messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.functions.json_doc import passes_shape_gate
from nimbus.operators.clean import clean_observations, flatten_payload, is_valid
from nimbus.schemas import DEFAULT_ZONE


def shape_gate(bronze: DataFrame) -> DataFrame:
    """Each message's log position and whether it has the publishable shape."""
    return bronze.select("topic", "partition", "offset",
                         passes_shape_gate(F.col("raw_json")).alias("passed"))


def gated_observations(bronze: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Clean observations of only those messages that pass the shape gate."""
    return clean_observations(bronze.where(passes_shape_gate(F.col("raw_json"))), zone)


def gate_filter_matrix(bronze: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Message counts by (passes the shape gate, passes the cleaning rules).

    The two disagree by design: a null temperature passes the gate and fails
    the rules; a missing weather code fails the gate and passes the rules.
    """
    flagged = bronze.select("raw_json", passes_shape_gate(F.col("raw_json")).alias("passes_gate"))
    flat = flatten_payload(flagged, ["passes_gate"], zone)
    return (flat.select("passes_gate", is_valid().alias("passes_filter"))
            .groupBy("passes_gate", "passes_filter")
            .agg(F.count(F.lit(1)).alias("message_count")))
