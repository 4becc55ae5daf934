"""Distributed sums of fixed-size arrays, such as Gram matrices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def array_sum(name: str) -> Column:
    """Aggregate equal-length arrays of doubles to their element-wise sum."""
    return vector_to_array(Summarizer.sum(array_to_vector(F.col(name))))


def slices(batch: pd.DataFrame, rows: int = 500) -> Iterator[pd.DataFrame]:
    """Split a batch into small chunks, for computations that allocate a matrix per row."""
    return (batch.iloc[start : start + rows] for start in range(0, len(batch), rows))


def sum_over_batches(
    df: DataFrame,
    batch_func: Callable[[pd.DataFrame], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``batch_func`` over all batches of rows, collecting only the total to the driver."""

    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(map(batch_func, batches), np.zeros(shape)).reshape(-1, shape[-1])
        yield pd.DataFrame({"row": np.arange(len(total)), "values": list(total)})

    partial_sums = df.mapInPandas(sum_partition, "row bigint, values array<double>")
    summed = (
        partial_sums.groupBy("row").agg(array_sum("values").alias("values")).toArrow()
    )
    total = np.zeros(shape).reshape(-1, shape[-1])
    for row, values in zip(
        summed["row"].to_numpy(), summed["values"].to_numpy(), strict=True
    ):
        total[row] = values
    return total.reshape(shape)
