"""Hooks for Python UDF cleaners, for rules that ``CleaningRules`` cannot express.

Only the input column is sent to the Python workers, in Arrow batches.
"""

from collections.abc import Callable
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# By default, pandas casts integers to floats whenever a batch contains a null.
_NULLABLE_DTYPES = {
    pa.bool_(): pd.BooleanDtype(),
    pa.int8(): pd.Int8Dtype(),
    pa.int16(): pd.Int16Dtype(),
    pa.int32(): pd.Int32Dtype(),
    pa.int64(): pd.Int64Dtype(),
    pa.string(): pd.StringDtype("pyarrow"),
    pa.large_string(): pd.StringDtype("pyarrow"),
}


def apply_value_cleaner(
    df: DataFrame,
    column: str,
    cleaner: Callable[[Any], Any],
    return_type: DataType | str,
    output: str | None = None,
) -> DataFrame:
    """Apply ``cleaner`` to each non-null value, writing to ``output`` (default: ``column``)."""
    null_safe_udf = F.udf(
        lambda value: None if value is None else cleaner(value),
        return_type,
        useArrow=True,
    )
    return df.withColumn(output or column, null_safe_udf(column))


def apply_batch_cleaner(
    df: DataFrame,
    column: str,
    cleaner: Callable[[pd.Series], pd.Series],
    return_type: DataType | str,
    output: str | None = None,
) -> DataFrame:
    """Apply ``cleaner`` to each batch of values, writing to ``output`` (default: ``column``).

    The cleaner takes a pandas Series and must return one of the same length. The input dtype is
    nullable and consistent across batches, including all-null batches.
    """
    data_type = (
        DataType.fromDDL(return_type) if isinstance(return_type, str) else return_type
    )
    arrow_type = to_arrow_type(data_type)

    @F.arrow_udf(data_type)
    def clean_batch(values: pa.Array) -> pa.Array:
        results = cleaner(values.to_pandas(types_mapper=_NULLABLE_DTYPES.get))
        return pa.array(results, arrow_type, from_pandas=True)

    return df.withColumn(output or column, clean_batch(column))
