"""Post-processing for numeric job output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numeric import zero_if_negligible
from panelcast.spec import SALES


def zero_out_float_noise(df: DataFrame) -> DataFrame:
    """Replace floating-point noise, such as 1e-16, with zero in non-target double columns."""
    double_columns = [
        name for name, dtype in df.dtypes if dtype == "double" and name != SALES.target
    ]
    return df.withColumns(
        {name: zero_if_negligible(F.col(name)) for name in double_columns}
    )
