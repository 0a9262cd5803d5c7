"""Matrix jobs for experimental models of any dimension."""

from pyspark.sql import DataFrame, SparkSession

from pacewright.operators import wide_models
from pacewright.operators.wide_models import MODEL_KEY
from pacewright.plans.registry import job
from pacewright.sources.tables import DataDir, read_table


@job
def matrix_group_sum(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Sum text-encoded matrices and vectors of any size element-wise, per model."""
    return wide_models.sum_terms(read_table(spark, data_dir, "model_terms"))


@job
def invert_models(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Invert each model's summed matrix terms plus an identity prior, with one row per entry."""
    inverted = wide_models.invert_models(read_table(spark, data_dir, "model_terms"))
    entries = inverted.selectExpr(*MODEL_KEY, "posexplode(inverse) AS (pos, entry)")
    return entries.selectExpr(
        *MODEL_KEY, "int(pos div dim) AS i", "pos % dim AS j", "entry"
    )


@job
def model_coefficients(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Solve for the ridge coefficients of models of different dimensions from their terms."""
    models = wide_models.solve_models(read_table(spark, data_dir, "model_terms"))
    coefficients = models.selectExpr(
        *MODEL_KEY, "n_terms", "posexplode(theta) AS (i, theta)"
    )
    return coefficients.select(*MODEL_KEY, "i", "n_terms", "theta")


@job
def wide_confidence(
    spark: SparkSession, data_dir: DataDir, *, length: int = 64
) -> DataFrame:
    """Compute each embedding's confidence width from the design matrix of its label's arm."""
    return wide_models.compute_confidence_widths(
        read_table(spark, data_dir, "embeddings"), length
    )
