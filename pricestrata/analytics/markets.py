"""Market food price analytics: summaries, trends, and wholesale-to-retail margins and pass-through.

Curated prices have one row per market, commodity, date and price type. The size of a window partitioned by market
and commodity is therefore bounded by the date range, even for hot markets or commodities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    covar_pop,
    dayofmonth,
    desc,
    grouping_id,
    isnotnull,
    lag,
    log,
    percentile_approx,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
    var_pop,
    when,
    year,
)

from pricestrata.analytics import current
from pricestrata.functions import all_not_null
from pricestrata.functions.dates import month_ordinal
from pricestrata.functions.numbers import is_finite, is_positive
from pricestrata.operators.dedup import top_n_per_key
from pricestrata.operators.joins import join_group_aggregates
from pricestrata.operators.medians import exact_medians
from pricestrata.session import materialize

MARKET_COMMODITY_KEY = ("market_id", "commodity_id")
QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
QUANTILE_ACCURACY = 2000
TRAILING_DAYS = 365
MIN_REGRESSION_POINTS = 12


def filter_valid_usd_prices(
    prices: DataFrame, pricetype: str | None = None
) -> DataFrame:
    """Return rows with non-null key columns and a valid USD price, optionally filtered by price type."""
    valid_df = prices.filter(
        all_not_null(*MARKET_COMMODITY_KEY, "date", "pricetype")
        & is_positive("usdprice")
    )
    return valid_df.filter(col("pricetype") == pricetype) if pricetype else valid_df


def roll_up_prices(prices: DataFrame) -> DataFrame:
    """Aggregate retail USD prices per kilogram by country, category and commodity, with subtotals and a grand total."""
    rollup_cols = ("countryiso3", "category", "commodity")
    market_stats_df = (
        prices.filter(
            (col("pricetype") == "Retail")
            & (col("unit") == "KG")
            & is_positive("usdprice")
        )
        .groupBy(*rollup_cols, "market_id")
        .agg(
            count("*").alias("rows"),
            F.sum("usdprice").alias("total"),
            F.min("usdprice").alias("low"),
            F.max("usdprice").alias("high"),
        )
    )
    totals_df = market_stats_df.rollup(*rollup_cols).agg(
        (len(rollup_cols) - bit_count(grouping_id())).alias("level"),
        F.sum("rows").alias("observations"),
        count_distinct("market_id").alias("markets"),
        (F.sum("total") / F.sum("rows")).alias("mean_usd"),
        F.min("low").alias("min_usd"),
        F.max("high").alias("max_usd"),
    )
    return totals_df.select("level", *totals_df.drop("level").columns)


def pivot_prices_by_month(prices: DataFrame) -> DataFrame:
    """Pivot mean retail USD prices to one row per country, commodity, unit and year, with a column per month."""
    group_cols = ("countryiso3", "commodity_id", "unit", "price_year")
    grouped = (
        filter_valid_usd_prices(prices, "Retail")
        .withColumns({"price_year": year("date"), "month": F.month("date")})
        .groupBy(*group_cols)
    )
    return grouped.agg(
        *(
            avg(when(col("month") == month, col("usdprice"))).alias(f"m{month:02d}")
            for month in range(1, 13)
        )
    )


def estimate_price_quantiles(prices: DataFrame) -> DataFrame:
    """Estimate USD price quantiles per commodity, unit and price type, with a rank error of at most 0.05%."""
    group_cols = ("commodity_id", "unit", "pricetype")
    approx_quantiles = percentile_approx(
        "usdprice", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        prices.filter(
            all_not_null(*MARKET_COMMODITY_KEY, "date", "pricetype")
            & is_finite("usdprice")
        )
        .groupBy(*group_cols)
        .agg(
            count("*").alias("observations"),
            *(approx_quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def add_trailing_year_stats(prices: DataFrame) -> DataFrame:
    """Add rolling statistics to each USD price, computed over its series for the 365 days ending on its date."""
    trailing_window = (
        Window.partitionBy(*MARKET_COMMODITY_KEY, "pricetype")
        .orderBy("day")
        .rangeBetween(1 - TRAILING_DAYS, 0)
    )
    return (
        filter_valid_usd_prices(prices)
        .withColumn("day", unix_date("date"))
        .select(
            *MARKET_COMMODITY_KEY,
            "pricetype",
            "date",
            "usdprice",
            count("*").over(trailing_window).alias("observations"),
            avg("usdprice").over(trailing_window).alias("mean_usd"),
            F.min("usdprice").over(trailing_window).alias("min_usd"),
            F.max("usdprice").over(trailing_window).alias("max_usd"),
            stddev_samp("usdprice").over(trailing_window).alias("stddev_usd"),
        )
    )


def rank_yoy_price_increases(prices: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` largest year-on-year retail price increases per country and date."""
    yoy_window = Window.partitionBy(*MARKET_COMMODITY_KEY, "month_and_day").orderBy(
        "date"
    )
    is_comparable = (
        (year("earlier.date") == year("date") - 1)
        & (col("earlier.unit") == col("unit"))
        & (col("earlier.currency") == col("currency"))
    )
    increases_df = (
        prices.filter(
            (col("pricetype") == "Retail")
            & all_not_null(*MARKET_COMMODITY_KEY, "date")
            & is_positive("price")
        )
        .withColumn("month_and_day", F.month("date") * 100 + dayofmonth("date"))
        .withColumn(
            "earlier", lag(struct("date", "unit", "currency", "price")).over(yoy_window)
        )
        .withColumns(
            {
                "price_year_ago": col("earlier.price"),
                "ratio": col("price") / col("earlier.price"),
            }
        )
        .filter(is_comparable & isnotnull("countryiso3") & (col("ratio") > 1))
    )
    ranked_df = top_n_per_key(
        increases_df,
        ["countryiso3", "date"],
        [desc("ratio"), *MARKET_COMMODITY_KEY],
        top_n,
        "place",
    )
    return ranked_df.select(
        "countryiso3",
        "date",
        "place",
        *MARKET_COMMODITY_KEY,
        "price",
        "price_year_ago",
        "ratio",
    )


def margins(prices: DataFrame) -> DataFrame:
    """Aggregate retail-to-wholesale price ratios per country, commodity and year.

    Retail and wholesale prices are joined on market, commodity, date, unit and currency.
    """
    join_keys = [*MARKET_COMMODITY_KEY, "date", "unit", "currency"]
    group_cols = ["countryiso3", "commodity_id", "price_year"]
    valid_df = prices.filter(is_positive("price"))
    wholesale_df = valid_df.filter(col("pricetype") == "Wholesale").select(
        *join_keys, col("price").alias("wholesale")
    )
    pairs_df = (
        valid_df.filter(col("pricetype") == "Retail")
        .join(wholesale_df, join_keys)
        .withColumns(
            {"price_year": year("date"), "ratio": col("price") / col("wholesale")}
        )
    )
    pairs_df = materialize(
        pairs_df.select(*group_cols, "market_id", "ratio"), "margins"
    )
    summary_df = pairs_df.groupBy(*group_cols).agg(
        count("*").alias("pairs"),
        count_distinct("market_id").alias("markets"),
        avg("ratio").alias("mean_ratio"),
    )
    medians_df = exact_medians(pairs_df, group_cols, "ratio").select(
        *group_cols, col("median").alias("median_ratio")
    )
    return join_group_aggregates(summary_df, medians_df, group_cols)


def estimate_pass_through(prices: DataFrame) -> DataFrame:
    """Fit a per-commodity OLS regression of monthly retail on wholesale log price changes in the same market.

    Changes larger than a factor of e are treated as unit errors and excluded.
    """
    mom_window = Window.partitionBy(*MARKET_COMMODITY_KEY, "day").orderBy("month")

    def get_usd_price(pricetype: str) -> Column:
        return F.max(when(col("pricetype") == pricetype, col("usdprice")))

    def compute_monthly_log_change(price_col: str) -> Column:
        is_consecutive = lag("month").over(mom_window) == col("month") - 1
        return when(
            is_consecutive, log(col(price_col) / lag(price_col).over(mom_window))
        )

    changes_df = (
        filter_valid_usd_prices(prices)
        .withColumns({"day": dayofmonth("date"), "month": month_ordinal("date")})
        .repartition(*MARKET_COMMODITY_KEY)
        .groupBy(*MARKET_COMMODITY_KEY, "day", "month")
        .agg(
            get_usd_price("Wholesale").alias("wholesale"),
            get_usd_price("Retail").alias("retail"),
        )
        .filter(all_not_null("wholesale", "retail"))
        .select(
            "commodity_id",
            compute_monthly_log_change("wholesale").alias("x"),
            compute_monthly_log_change("retail").alias("y"),
        )
        .filter(col("x").between(-1, 1) & col("y").between(-1, 1))
    )
    slope = try_divide(covar_pop("x", "y"), var_pop("x"))
    r_squared = slope * try_divide(covar_pop("x", "y"), var_pop("y"))
    regressions_df = changes_df.groupBy("commodity_id").agg(
        count("*").alias("points"),
        slope.alias("slope"),
        (avg("y") - slope * avg("x")).alias("intercept"),
        when(F.min("y") < F.max("y"), r_squared).alias("r_squared"),
        (F.min("x") < F.max("x")).alias("x_varies"),
    )
    return regressions_df.filter(
        col("x_varies") & (col("points") >= MIN_REGRESSION_POINTS)
    ).drop("x_varies")


def market_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up retail prices per kilogram from commodity level to a global total."""
    return roll_up_prices(current.market_prices(spark, data_dir))


def monthly_price_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot retail prices by calendar month to show seasonality."""
    return pivot_prices_by_month(current.market_prices(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each commodity's typical price range, for use in setting range rules."""
    return estimate_price_quantiles(current.market_prices(spark, data_dir))


def rolling_price_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing-year mean, range and volatility for every market price."""
    return add_trailing_year_stats(
        current.market_prices(spark, data_dir, MARKET_COMMODITY_KEY)
    )


def top_price_risers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five largest year-on-year retail price increases per country and date."""
    return rank_yoy_price_increases(
        current.market_prices(spark, data_dir, MARKET_COMMODITY_KEY)
    )


def retail_wholesale_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the mark-up from wholesale to retail."""
    return margins(current.market_prices(spark, data_dir))


def price_pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much of a wholesale price change passes through to retail in the same month."""
    return estimate_pass_through(
        current.market_prices(spark, data_dir, MARKET_COMMODITY_KEY)
    )
