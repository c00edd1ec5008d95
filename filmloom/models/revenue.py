"""Estimate a film's revenue from its other catalogue attributes."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    when,
    year,
)

from filmloom.plans.queries import read_catalog

# One in this many films is held out. Splitting by id keeps all rows of a film in the same split.
TEST_SPLIT_MODULUS = 5

# Smaller budgets were entered in thousands or millions of dollars and are treated as missing.
MIN_VALID_BUDGET = 1000

# Ridge penalty strength in equivalent training rows, so its effect decreases as the table grows.
PRIOR_ROWS = 20


def revenue_features() -> dict[str, Column]:
    """Return the model's feature expressions by name. Each feature is finite or null."""
    has_budget = col("budget") >= MIN_VALID_BUDGET
    budget_proxies = {"votes": log1p("vote_count"), "year": year("release_date")}
    return {
        "has_budget": has_budget.cast("int"),
        "log_budget": when(has_budget, log("budget")),
        # These also proxy for a missing budget, so add interaction terms for when it is known.
        **budget_proxies,
        **{
            f"{name}_with_budget": when(has_budget, value)
            for name, value in budget_proxies.items()
        },
        "log_popularity": log1p("popularity"),
        "log_runtime": log("runtime"),
        "vote": when(col("vote_average").between(0, 10), col("vote_average")),
        "in_collection": isnotnull("belongs_to_collection").cast("int"),
    }


def estimate_revenue(catalog: DataFrame) -> DataFrame:
    """Return `split_name` and `estimated_revenue` for each cleaned row.

    Fits a ridge regression of log revenue on the `train` rows only, mean-imputing missing features.
    Estimates are clipped to the training revenue range; without training rows they are one dollar.
    """
    split = (
        when(~(col("revenue") > 0).eqNullSafe(True), "unknown")
        .when(col("id") % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    features = revenue_features()
    df = catalog.filter(isnotnull("id")).withColumns(
        {"split_name": split, "label": log("revenue"), **features}
    )
    is_train = col("split_name") == "train"
    aggregates = [count("*"), F.min("label"), F.max("label"), *map(avg, features)]
    train_count, min_label, max_label, *means = (
        df.filter(is_train).agg(*aggregates).first()
    )

    log_estimate = lit(min_label or 0.0)
    if min_label != max_label:
        centred = [
            coalesce(col(name) - (mean or 0), lit(0.0))
            for name, mean in zip(features, means, strict=True)
        ]
        df = df.withColumn("features", array_to_vector(array(*centred)))
        regression = LinearRegression(
            solver="normal", regParam=PRIOR_ROWS / train_count
        )
        df = regression.fit(df.filter(is_train)).transform(df)
        log_estimate = least(greatest("prediction", lit(min_label)), lit(max_label))
    estimated_revenue = exp(log_estimate).alias("estimated_revenue")
    return df.select("row_no", "id", "revenue", "split_name", estimated_revenue)


def estimate_unknown_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every catalogue film's revenue. Use the `test` rows to evaluate the model."""
    return estimate_revenue(read_catalog(spark, data_dir))


QUERIES = (estimate_unknown_revenue,)
