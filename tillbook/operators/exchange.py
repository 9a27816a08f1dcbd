"""Look up the exchange rate in effect on a given day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, last, max_by, when

from tillbook.operators.unions import union_by_name
from tillbook.vocabulary import HOME_CURRENCY


def with_exchange_rates(currency_days: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add the `rate` of each row's `currency_code` as of its `day`; null before the first quote.

    The rate is the last positive quote on or before that day, regardless of its age. The as-of join
    is implemented as a forward fill per currency. `currency_days` must have one row per currency
    and day, which bounds the size of each window partition.
    """
    closing_quotes = (
        quotes.filter(col("rate") > 0)
        .groupBy("currency_code", "day")
        .agg(max_by("rate", "rate_id").alias("quote"))
    )
    as_of_window = Window.partitionBy("currency_code").orderBy("day")
    last_quote = last("quote", ignorenulls=True).over(as_of_window)
    rate = when(col("currency_code") == HOME_CURRENCY, expr("1BD")).otherwise(
        last_quote
    )
    with_rates = union_by_name([currency_days, closing_quotes]).withColumn("rate", rate)
    return with_rates.filter(col("quote").isNull()).drop("quote")
