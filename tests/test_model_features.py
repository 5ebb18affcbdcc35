import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector
from shelfspark.operators.model_features import add_features, fit_features


def test_a_column_with_50000_values_has_one_entry_a_row(spark):
    df = spark.range(100_000).selectExpr("id key", "double(id) a", "concat('author ', id % 50000) author")
    found = add_features(df, fit_features(df, ["a"], ["author"]))
    vector = found.filter("key = 77").first().features
    assert isinstance(vector, SparseVector) and vector.size == 50_001 and len(vector.indices) == 2
