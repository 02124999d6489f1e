"""Expected fare from route and calendar, a stronger baseline than the route mean.

The model is robust statistics learned with Spark aggregates: each route's
median fare, scaled by a factor learned per lead-time bucket (whole weeks
between pull and departure), and the overall median for routes never
seen in training. Medians minimise absolute error, which is what deal scoring
cares about, and ``percentile_approx`` keeps a bounded sketch per group, so a
hot route is summarised without being gathered in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfare.operators.deals import PULL, ROUTE


def lead_weeks(departure_key: Column, pull: Column) -> Column:
    """Whole weeks from pull day to departure day, 0 if it has passed."""
    departure = F.to_date(departure_key.cast("string"), "yyyyMMdd")
    return F.greatest(F.floor(F.datediff(departure, pull) / 7), F.lit(0)).cast("int")


@dataclass
class PriceModel:
    route_medians: DataFrame
    lead_factors: DataFrame
    overall_median: Column


def fit_price_model(train: DataFrame, accuracy: int = 1000) -> PriceModel:
    """Learn route medians, lead-time factors and the overall median from training facts."""
    price = F.col("quote_price").cast("double")
    route_medians = train.groupBy(*ROUTE).agg(F.percentile_approx(price, 0.5, accuracy).alias("route_median"))
    overall = train.agg(F.percentile_approx(price, 0.5, accuracy)).scalar()
    ratios = (train.join(route_medians, ROUTE)
              .filter(F.col("route_median") > 0)
              .select(lead_weeks(F.col("date_departure_key"), F.col(PULL)).alias("lead"),
                      (price / F.col("route_median")).alias("ratio")))
    lead_factors = ratios.groupBy("lead").agg(F.percentile_approx("ratio", 0.5, accuracy).alias("factor"))
    return PriceModel(route_medians, lead_factors, overall)


def predict_prices(model: PriceModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted_price`` (never null, never negative) to fact rows.

    Lead times that weren't seen in training leave the route's median as it is.
    """
    with_lead = rows.withColumn("_lead", lead_weeks(F.col("date_departure_key"), F.col(PULL)))
    joined = (with_lead.join(model.route_medians, ROUTE, "left")
              .join(model.lead_factors.withColumnRenamed("lead", "_lead"), "_lead", "left"))
    base = F.coalesce(F.col("route_median"), model.overall_median, F.lit(0.0))
    predicted = F.greatest(base * F.coalesce(F.col("factor"), F.lit(1.0)), F.lit(0.0))
    return joined.withColumn("predicted_price", predicted.cast("double")).drop("_lead", "route_median", "factor")
