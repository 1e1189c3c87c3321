"""Means that do not depend on the order in which rows are summed up."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A value is cut into a multiple of 2**-20 and a multiple of 2**-60, both summed
# as whole numbers. Values below LIMIT leave room for 2**22 rows in a group.
_HIGH, _LOW = float(1 << 20), float(1 << 40)
LIMIT = float(1 << 20)


def exact_mean(value: Column) -> Column:
    """The mean of a DOUBLE column as an aggregate, with the same bits however
    the rows are ordered or dealt out.

    Nulls are ignored. With a NaN or an infinity in the group the mean is the
    ordinary one, which no order changes; so it is with numbers of a million
    and more, whose last bits may then depend on the order.
    """
    usual = F.abs(value) < LIMIT
    high = F.floor(value * _HIGH)
    low = F.floor((value * _HIGH - high) * _LOW)
    total = (F.sum(F.when(usual, high)) + F.sum(F.when(usual, low)) / _LOW) / _HIGH
    return F.when(F.count_if(~usual) > 0, F.avg(value)).otherwise(total / F.count(value))
