import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from lexmast.operators.sizes import TableSize, materialize_with_size
from lexmast.session import MAX_BROADCAST_BYTES, settings


@pytest.mark.parametrize("n_rows, fits", [(0, True), (10, True), (11, False)])
def test_materialize_with_size_returns_exact_size(spark, n_rows, fits):
    counts = spark.range(50).where(F.col("id") < n_rows).groupBy("id").count()
    with settings(spark, {MAX_BROADCAST_BYTES: "160"}):
        materialized, size = materialize_with_size(counts)
        assert size == materialize_with_size(materialized)[1] == TableSize(n_rows, fits)
    assert materialized.count() == n_rows


def test_mllib_works_in_same_session_after_materialize_with_size(spark):
    numbers, _ = materialize_with_size(spark.range(4))
    features = array_to_vector(F.array(F.col("id").cast("double"))).alias("features")
    train_df = numbers.select(features, (F.col("id") % 2).alias("label"))
    assert (
        len(LogisticRegression(maxIter=1).fit(train_df).transform(train_df).collect())
        == 4
    )
