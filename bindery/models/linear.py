"""Linear and logistic models over named columns, for inputs that may be sparse or degenerate."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, zeroifnull

CATEGORY_SLOTS = 512


def fit_predict_regressor(
    examples: DataFrame,
    feature_cols: Sequence[str],
    ridge: float,
    default: float = 0.0,
    category_slots: int = CATEGORY_SLOTS,
) -> DataFrame:
    """Fit a ridge regression on the rows with a ``label`` and add a ``prediction`` to every row.

    String features are categorical, and null features contribute nothing. If the label is constant,
    that value is predicted; with no labels, ``default`` is. ``examples`` is read several times.

    Categories are hashed into ``category_slots`` buckets, which fixes the model size and handles
    unseen values. Colliding categories share a weight, so use far more buckets than categories.
    """
    constant_label = _get_constant_label(examples, default)
    if constant_label is not None:
        return examples.withColumn("prediction", lit(constant_label))
    vectorized = _with_feature_vectors(examples, feature_cols, category_slots)
    model = LinearRegression(regParam=ridge).fit(vectorized.dropna(subset="label"))
    return model.transform(vectorized).drop("features")


def fit_predict_classifier(
    examples: DataFrame,
    feature_cols: Sequence[str],
    ridge: float,
    default: float = 0.5,
    category_slots: int = CATEGORY_SLOTS,
    weight: str | None = None,
) -> DataFrame:
    """Like ``fit_predict_regressor``, but predict the probability that the binary ``label`` is 1.

    ``weight`` names the sample weight column: the number of identical examples each row represents.
    """
    constant_label = _get_constant_label(examples, default)
    if constant_label is not None:
        return examples.withColumn("prediction", lit(constant_label))
    vectorized = _with_feature_vectors(examples, feature_cols, category_slots)
    estimator = LogisticRegression(regParam=ridge, maxIter=30, tol=1e-4)
    if weight:
        estimator.setWeightCol(weight)
    model = estimator.fit(vectorized.dropna(subset="label"))
    scored = model.transform(vectorized).withColumn(
        "prediction", vector_to_array("probability")[1]
    )
    return scored.drop("features", "rawPrediction", "probability")


def _get_constant_label(examples: DataFrame, default: float) -> float | None:
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label is None:
        return default
    return float(min_label) if min_label == max_label else None


def _with_feature_vectors(
    examples: DataFrame, feature_cols: Sequence[str], category_slots: int
) -> DataFrame:
    dtypes = dict(examples.dtypes)
    categorical_cols = [name for name in feature_cols if dtypes[name] == "string"]
    numeric_features = [
        zeroifnull(col(name).cast("double"))
        for name in feature_cols
        if name not in categorical_cols
    ]
    numeric_vector = array_to_vector(array(*numeric_features))
    if not categorical_cols:
        return examples.withColumn("features", numeric_vector)
    vector_cols = ["_numbers", "_hashed"]
    hasher = FeatureHasher(
        inputCols=categorical_cols, outputCol="_hashed", numFeatures=category_slots
    )
    hashed = hasher.transform(examples.withColumn("_numbers", numeric_vector))
    return (
        VectorAssembler(inputCols=vector_cols, outputCol="features")
        .transform(hashed)
        .drop(*vector_cols)
    )
