"""Request-time feature transforms, as native column expressions.

The driver-activity services add request values to the stored conversion
rate.  A float32 feature plus an int64 request value is computed in double
precision, and a NULL rate gives a NULL result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conv_rate_plus(rate: Column, value: Column) -> Column:
    return rate.cast("double") + value.cast("double")


def with_conv_rate_transforms(df: DataFrame) -> DataFrame:
    """Add ``conv_rate_plus_val1`` and ``conv_rate_plus_val2``."""
    return df.withColumns({
        "conv_rate_plus_val1": conv_rate_plus(F.col("conv_rate"), F.col("val_to_add")),
        "conv_rate_plus_val2": conv_rate_plus(F.col("conv_rate"), F.col("val_to_add_2")),
    })
