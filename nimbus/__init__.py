"""nimbus: a Spark-native refinery for JSON weather observations.

Raw topic records are landed unparsed (Bronze), parsed, validated and reduced
to the newest version of each observation (Silver), rolled up per hour and
location (Gold) and exported, changed rows only, to a serving table.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans it and the work runs on the executors.
"""

__version__ = "0.1.0"
