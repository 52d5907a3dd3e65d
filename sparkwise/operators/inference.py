"""Running a user's model over a table's rows, so that a row it fails on costs no other row its result."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

#: Takes a batch of values and returns one result for each.
Model = Callable[[Sequence], Sequence]


def results_and_errors(model: Model, values: Sequence) -> list[dict]:
    """One ``result`` and ``error`` per value. A batch that fails is halved until the faulty value stands alone."""
    try:
        results = list(model(values))
        if len(results) != len(values):
            raise ValueError(f"the model gave {len(results)} results for {len(values)} rows")
        return [{"result": r, "error": None} for r in results]
    except Exception as error:  # whatever a user's model raises belongs to its row
        if len(values) == 1:
            return [{"result": None, "error": f"{type(error).__name__}: {error}"}]
        middle = len(values) // 2
        return results_and_errors(model, values[:middle]) + results_and_errors(model, values[middle:])


def apply_model(df: DataFrame, column: str, load: Callable[[], Model], result: DataType | None = None, batch_size: int = 256) -> DataFrame:
    """``df`` with the model's ``result`` for ``column``, and ``error`` where it failed (the result is null then).

    ``load`` is called once per Python worker, so a large model is loaded there and never shipped. A null value
    gives null without an error; results are single values, not lists. Columns of ``df`` named ``result`` or ``error`` are replaced.
    """

    def predictor():
        model = load()

        def predict(values: Sequence) -> dict:
            rows = results_and_errors(model, values)
            return {name: pd.Series([row[name] for row in rows], dtype=object).to_numpy() for name in ("result", "error")}

        return predict

    fields = StructType([StructField("result", result or StringType()), StructField("error", StringType())])
    predict = predict_batch_udf(predictor, return_type=fields, batch_size=batch_size)
    # Null rows keep a place in the batch, so the model gets them as None; their outcome is dropped.
    outcome = df.withColumn("_outcome", predict(F.col(column)))
    return outcome.withColumns(
        {c: F.when(F.col(column).isNotNull(), F.col("_outcome")[c]) for c in ("result", "error")}
    ).drop("_outcome")
