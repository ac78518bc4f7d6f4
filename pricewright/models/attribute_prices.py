"""Predict product prices from category, pack size, claims and ingredients alone."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from pricewright.functions.sql import with_columns, literal_double, named_columns
from pricewright.functions.text import tags
from pricewright.models.convergence import MAX_ITERATIONS, require_convergence
from pricewright.models.holdout import IS_TRAINING, data_split
from pricewright.operators.price_levels import (
    aggregate_price_levels,
    price_quantile_expr,
)
from pricewright.operators.sales import PRODUCT_KEYS
from pricewright.sources.scratch import stage

_MAX_VOCAB_SIZE = 2**31 - 1


def attribute_price_model(
    sales: DataFrame, products: DataFrame, reg_param: float = 0.002
) -> DataFrame:
    """Return each catalogue product's median selling price and the price predicted from its attributes.

    A ridge regression on log price fits a multiplier for every attribute, however rare. Attributes not seen
    in training do not affect the prediction. Holdout products are excluded from the fit.
    """
    medians = (
        aggregate_price_levels(sales)
        .groupBy(*PRODUCT_KEYS)
        .agg(*named_columns(median_price=price_quantile_expr(0.5)))
    )
    attributes_df = products.join(medians, "product_id", "left").select(
        "product_id",
        *named_columns(data_split=data_split("product_id", "median_price", "unsold")),
        "median_price",
        *named_columns(attributes=_attribute_tokens()),
    )
    attributes_df = stage(attributes_df, "product-attributes")
    train_df = with_columns(attributes_df.where(IS_TRAINING), label="ln(median_price)")
    min_price, max_price = train_df.selectExpr(
        "min(median_price)", "max(median_price)"
    ).first()
    if min_price == max_price:
        return with_columns(
            attributes_df, predicted_price=literal_double(min_price)
        ).drop("attributes")

    vectorizer = CountVectorizer(
        inputCol="attributes",
        outputCol="features",
        binary=True,
        vocabSize=_MAX_VOCAB_SIZE,
    )
    regressor = LinearRegression(
        solver="l-bfgs",
        regParam=reg_param,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-9,
    )
    model = Pipeline(stages=[vectorizer, regressor]).fit(train_df)
    require_convergence(
        "The attribute price model", model.stages[-1].summary.totalIterations
    )
    predictions = model.transform(attributes_df)
    return predictions.selectExpr(
        "product_id", "data_split", "median_price", "exp(prediction) AS predicted_price"
    )


def _attribute_tokens() -> str:
    """Build a SQL expression for a product's attribute tokens, lowercased and without whitespace or hyphens."""
    tokens = f"""concat(
        array(concat('category:', category), concat('pack:', coalesce(pack_size, ''))),
        transform({tags("claims")}, tag -> concat('claim:', tag)),
        transform({tags("ingredient_tags")}, tag -> concat('ingredient:', tag)))"""
    return rf"transform({tokens}, token -> regexp_replace(lower(token), r'[\s-]', ''))"
