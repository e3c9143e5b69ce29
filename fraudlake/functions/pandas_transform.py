"""User transforms written as pandas functions, run on Arrow batches.

A transform takes the columns it names as a ``pandas.DataFrame`` and returns its
declared output columns, row by row.  Only the named columns travel to Python; all
others stay as they are.  Prefer native column expressions
(``fraudlake.functions.transforms``) where they can express the logic.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def pandas_columns(fn: Callable[[pd.DataFrame], pd.DataFrame], outputs: str) -> Callable[[Mapping[str, Column]], Column]:
    """``fn`` as a function from named columns to one struct with the columns ``outputs`` (DDL)."""
    def run(inputs: pd.DataFrame) -> pd.DataFrame:
        out = fn(inputs)
        if len(out) != len(inputs):
            raise ValueError("a pandas transform must return one row per input row")
        return out

    apply = F.pandas_udf(run, outputs)
    return lambda inputs: apply(F.struct(*[c.alias(name) for name, c in inputs.items()]))


def conv_rate_plus_values(inputs: pd.DataFrame) -> pd.DataFrame:
    """Conversion rate plus each of the two request values, in double precision; a missing one gives a missing result."""
    rate = inputs["conv_rate"].astype("float64")
    return pd.DataFrame({"conv_rate_plus_val1": rate + inputs["val_to_add"].astype("float64"),
                         "conv_rate_plus_val2": rate + inputs["val_to_add_2"].astype("float64")})
