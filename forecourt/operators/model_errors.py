"""Evaluate several price models against the same set of sales."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import join_null_safe
from forecourt.operators.ranking import exact_quantiles


def compare_models(
    sales: DataFrame, keys: Sequence[str], models: Sequence[str], eval_filter: Column
) -> DataFrame:
    """Return each group's `sales` and `compared` counts, median relative error per model, and `best_model`.

    Each entry in `models` names a column of `deal_price` predictions. Ties go to the model listed first.
    """
    predictions = sales.filter(eval_filter).unpivot(
        [*keys, "deal_price"], list(models), "model", "predicted"
    )
    relative_errors = predictions.withColumn(
        "miss", F.abs(F.col("predicted") / F.col("deal_price") - 1)
    )
    medians = exact_quantiles(relative_errors, [*keys, "model"], "miss", error=0.5)
    error_exprs = [
        F.max(F.when(F.col("model") == model, F.col("error"))).alias(f"{model}_error")
        for model in models
    ]
    best_model = F.min_by(
        "model",
        F.struct("error", F.array_position(F.lit(list(models)), F.col("model"))),
    )
    counts = sales.groupBy(*keys).agg(
        F.count("*").alias("sales"), F.count_if(eval_filter).alias("compared")
    )
    return join_null_safe(
        counts,
        medians.groupBy(*keys).agg(*error_exprs, best_model.alias("best_model")),
        keys,
        "left",
    )
