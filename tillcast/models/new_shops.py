"""Cold-start demand estimates for new shops, which have attributes but no lag features yet."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.models.attribute_model import ATTRIBUTE_TERMS, fit_additive_model
from tillcast.operators.counts import count_daily_events
from tillcast.operators.dimension import join_shop_attributes, deduplicate_shops
from tillcast.sources.readers import read_payments, read_shops
from tillcast.sources.writers import materialize

NEW_SHOP_CUTOFF = date(2024, 2, 1)


def predict_new_shop_demand(
    daily_pay: DataFrame, shops: DataFrame, new_from: date
) -> DataFrame:
    """Predict new shops' payments per trading day, training on shops whose first payment precedes ``new_from``."""
    demand = daily_pay.groupBy("shop_id").agg(
        F.min("event_date").alias("first_pay_date"),
        F.avg("pay_events").alias("mean_daily_pay"),
    )
    examples = materialize(
        join_shop_attributes(demand, deduplicate_shops(shops)), "shop-demand"
    )
    is_new = F.col("first_pay_date") >= new_from
    model = fit_additive_model(
        examples.filter(~is_new), "ln(mean_daily_pay)", ATTRIBUTE_TERMS
    )
    predictions = (
        model.apply(examples.filter(is_new))
        if model
        else examples.limit(0).withColumn("value", F.lit(0.0))
    )
    return predictions.select(*demand.columns, F.exp("value").alias("predicted"))


def new_shop_demand(
    spark: SparkSession, data_dir: str, new_from: date = NEW_SHOP_CUTOFF
) -> DataFrame:
    """Return each new shop's actual mean daily payments and a prediction based only on its attributes."""
    daily_pay = count_daily_events(read_payments(spark, data_dir))
    return predict_new_shop_demand(daily_pay, read_shops(spark, data_dir), new_from)
