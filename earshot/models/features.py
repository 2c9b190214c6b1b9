"""Helpers for building feature vectors and fitting models, with fallbacks for insufficient data."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, lit, struct, to_json
from pyspark.sql.types import StructType

MAX_SOLVER_ITERATIONS = 30


def with_hashed_features(rows: DataFrame, **widths: int) -> DataFrame:
    """Add a sparse binary `features` vector, hashing each token column into a separate index range."""
    hashed_cols = [f"_hashed_{name}" for name in widths]
    for (name, width), output_col in zip(widths.items(), hashed_cols, strict=True):
        rows = HashingTF(
            inputCol=name, outputCol=output_col, numFeatures=width, binary=True
        ).transform(rows)
    return (
        VectorAssembler(inputCols=hashed_cols, outputCol="features")
        .transform(rows)
        .drop(*hashed_cols)
    )


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector from ascending indices and their values, via JSON to avoid a Python UDF."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*(field.alias(name) for name, field in fields.items())).alias(
        "vector"
    )
    return from_json(to_json(struct(vector)), StructType().add("vector", VectorUDT()))[
        "vector"
    ]


def with_probability(
    train_df: DataFrame, rows: DataFrame, output_col: str, reg_strength: float = 5.0
) -> DataFrame:
    """Fit a weighted logistic regression on `train_df` and add P(`label` = 1) to `rows`.

    The solver accepts sparse vectors of any dimension. `reg_strength` sets the L2 penalty, which
    weakens as the total training weight grows. If the training set has a single class, the probability
    is that label. If it is empty, the probability is 0.5.
    """
    label_stats = train_df.selectExpr(
        "try_divide(sum(label * weight), sum(weight))", "sum(weight)"
    )
    positive_rate, total_weight = label_stats.collect()[0]
    if positive_rate in (None, 0, 1):
        return rows.withColumn(
            output_col, lit(0.5 if positive_rate is None else float(positive_rate))
        )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=reg_strength / total_weight,
        standardization=False,
        maxIter=MAX_SOLVER_ITERATIONS,
        tol=1e-4,
    )
    return (
        regression.fit(train_df)
        .transform(rows)
        .withColumn(output_col, vector_to_array(col("probability"))[1])
    )
