"""Linear models trained in one distributed pass and saved as standard Spark ML pipelines."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

# Just enough ridge penalty to keep constant or collinear features from making the fit singular.
_RIDGE_PENALTY = 1e-4


def fit_linear(
    training_df: DataFrame, feature_cols: Sequence[str], label_col: str, untrained: str
) -> PipelineModel:
    """Fit a pipeline that adds ``prediction``, falling back to the ``untrained`` SQL if no rows.

    The normal equation solver is not iterative, so the fit does not depend on the partitioning.
    """
    if training_df.isEmpty():
        return with_sql_outputs(PipelineModel([]), prediction=untrained)
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    regression = LinearRegression(
        labelCol=label_col, solver="normal", regParam=_RIDGE_PENALTY
    )
    return PipelineModel([assembler, regression.fit(assembler.transform(training_df))])


def with_sql_outputs(model: PipelineModel, **expressions: str) -> PipelineModel:
    """Append a stage that adds columns from SQL expressions, so they are saved with the model."""
    columns = ", ".join(f"{sql} AS {name}" for name, sql in expressions.items())
    sql_stage = SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__")
    return PipelineModel([*model.stages, sql_stage])
