"""Model features as a stored Spark ML pipeline: sparse indicators beside filled and scaled numbers."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def feature_stages(train: DataFrame, numeric: list[str], categorical: list[str], output: str = "features") -> list:
    """Stages that turn a row into one sparse vector, to be fitted alone or with a model behind them.

    Numbers come first, with NULL and NaN as the column's mean in ``train``
    (0 where it has none), then one indicator for each value of each
    categorical column, sorted. A NULL or new value has no indicator set. All
    features are divided by their standard deviation in ``train`` but not
    centred, so a row stores only its numbers and one entry per category,
    however many values a column has. The list of values is part of the
    model, which every task holds.
    """
    levels = [c for c in categorical if not train.filter(F.col(c).isNotNull()).isEmpty()]
    means = train.agg(*[F.avg(F.nanvl(F.col(c).cast("double"), F.lit(None))).alias(c) for c in numeric]).first() if numeric else ()
    filled = [
        f"coalesce(nanvl(cast(`{c}` AS double), NULL), {float(mean or 0)!r}D) AS `_number_{c}`" for c, mean in zip(numeric, means)
    ]
    texts = [f"cast(`{c}` AS string) AS `_text_{c}`" for c in levels]
    stages = [SQLTransformer(statement=f"SELECT {', '.join(['*', *filled, *texts])} FROM __THIS__")]
    if levels:
        texts, places, marks = ([f"_{kind}_{c}" for c in levels] for kind in ("text", "place", "marks"))
        stages += [
            StringIndexer(inputCols=texts, outputCols=places, handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=places, outputCols=marks),  # drops the last place, which stands for NULL and new values
        ]
    parts = [*(f"_number_{c}" for c in numeric), *(f"_marks_{c}" for c in levels)]
    return [
        *stages,
        VectorAssembler(inputCols=parts, outputCol="_unscaled"),
        StandardScaler(inputCol="_unscaled", outputCol=output, withMean=False, withStd=True),
    ]


def fit_features(train: DataFrame, numeric: list[str], categorical: list[str], output: str = "features") -> PipelineModel:
    """The fitted preparation of ``train``; ``save`` stores it, ``PipelineModel.load`` brings it back in any session."""
    return Pipeline(stages=feature_stages(train, numeric, categorical, output)).fit(train)


def add_features(df: DataFrame, model: PipelineModel) -> DataFrame:
    """``df`` with the model's feature vector, without the columns in between."""
    found = model.transform(df)
    return found.drop(*[c for c in found.columns if c not in df.columns and c.startswith(("_number_", "_text_", "_place_", "_marks_", "_unscaled"))])


def feature_names(model: PipelineModel) -> list[str]:
    """The name of each place of the vector: the column, or ``column_value`` for an indicator."""
    assembler = next(s for s in model.stages if isinstance(s, VectorAssembler))
    numbers = [c.removeprefix("_number_") for c in assembler.getInputCols() if c.startswith("_number_")]
    indexed = next((s for s in model.stages if hasattr(s, "labelsArray")), None)
    if indexed is None:
        return numbers
    columns = [c.removeprefix("_text_") for c in indexed.getInputCols()]
    return [*numbers, *(f"{c}_{v}" for c, values in zip(columns, indexed.labelsArray) for v in values)]


def feature_centre(model: PipelineModel) -> DenseVector:
    """What to subtract from a vector to have every feature centred on its mean in the training rows."""
    scaler = model.stages[-1]
    return DenseVector([m / s if s else 0.0 for m, s in zip(scaler.mean, scaler.std)])
