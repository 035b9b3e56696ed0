"""Linear models over SQL features, whose predictions are plain column expressions."""

from collections.abc import Callable, Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A small L2 penalty stabilises the coefficients of collinear features.
_RIDGE = 1e-4

# Floating-point sums vary slightly with partitioning. Rounding keeps coefficients reproducible.
_COEFFICIENT_PLACES = 6


def fit_least_squares(
    training: DataFrame, features: Sequence[str], label: str, weight: str = "1"
) -> Column | None:
    """Fit weighted least squares in one pass. Return None if there are no training rows."""
    estimator = GeneralizedLinearRegression(regParam=_RIDGE, weightCol="weight")
    return _fit(estimator, training, features, label, weight, lambda score: score)


def fit_probability(
    training: DataFrame, features: Sequence[str], label: str
) -> Column | None:
    """Fit logistic regression on a boolean label. Return None if there are no training rows."""
    estimator = LogisticRegression(regParam=_RIDGE, tol=1e-3)
    return _fit(
        estimator, training, features, label, "1", lambda score: 1 / (1 + F.exp(-score))
    )


def _fit(
    estimator: Estimator,
    training: DataFrame,
    features: Sequence[str],
    label: str,
    weight: str,
    inverse_link: Callable[[Column], Column],
) -> Column | None:
    """Fit on non-constant features. If none remain or the label is constant, predict its mean."""
    exprs = {f"x{i}": f"double({feature})" for i, feature in enumerate(features)}
    columns = {**exprs, "label": f"double({label})", "weight": f"double({weight})"}
    examples = training.selectExpr(
        *[f"{sql} as {name}" for name, sql in columns.items()]
    )
    stats = examples.selectExpr(
        "avg(label) as mean",
        *[f"min({name}) < max({name}) as {name}_varies" for name in columns],
    ).first()
    if stats["mean"] is None:
        return None
    selected = [name for name in exprs if stats[f"{name}_varies"]]
    if not (selected and stats["label_varies"]):
        return F.lit(stats["mean"])

    model = estimator.fit(
        examples.withColumn("features", array_to_vector(F.array(*selected)))
    )
    terms = zip(
        [model.intercept, *model.coefficients],
        ["1", *[exprs[name] for name in selected]],
    )
    score = " + ".join(
        f"{coef:.{_COEFFICIENT_PLACES}f}d * {sql}" for coef, sql in terms
    )
    return inverse_link(F.expr(score))
