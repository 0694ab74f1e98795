"""Read commits and state from a streaming query's checkpoint."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowtally.operators.windows import with_window_bounds
from flowtally.paths import SharedPath
from flowtally.schemas import record


def last_committed_batch(spark: SparkSession, checkpoint: str) -> int | None:
    commits = SharedPath(spark, checkpoint).glob("commits/[0-9]*")
    return max(
        (int(path.name) for path in commits if path.name.isdigit()), default=None
    )


def read_window_state(
    spark: SparkSession, checkpoint: str, batch_id: int, agg_names: Sequence[str]
) -> DataFrame:
    """Read the state of ``totals_by_window`` after a batch, with the same columns as its output.

    The state store does not keep aggregate names, so ``agg_names`` supplies them. Each aggregate
    must be a sum, count, minimum or maximum, whose state equals its value. Spark's state reader
    cannot open a path that contains spaces.
    """
    state_df = spark.read.load(checkpoint, format="statestore", batchId=batch_id)
    agg_types = [field.dataType for field in state_df.schema["value"].dataType]
    renamed_value = col("value").cast(
        record(**dict(zip(agg_names, agg_types, strict=True)))
    )
    return with_window_bounds(
        state_df.withColumn("value", renamed_value).select("key.*", "value.*")
    )
