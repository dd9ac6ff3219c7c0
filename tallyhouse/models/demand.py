"""Forecast daily unit demand per product.

Demand is modelled as a per-product level multiplied by the shop's weekly seasonality. The level is an exponentially
weighted mean of past daily sales. Because it is a weighted sum, all products are fitted in a single aggregation,
without collecting any product's time series.
"""

from dataclasses import dataclass
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    from_json,
    get,
    greatest,
    inline,
    lit,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.functions.times import EPOCH, to_calendar_date, timestamp_literal
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.catalog import read_deduplicated, read_table
from tallyhouse.sources.workspace import materialize

# Candidate half-lives for the exponential decay, in days. The one with the lowest error on recent days is used.
HALF_LIVES = (3, 7, 14, 28, 112)
# Cold-start prior: each product starts with this many days of average product sales, which its own data soon outweighs.
PRIOR_DAYS = 0.5


def demand_forecast(
    spark: SparkSession, data_dir: str, start: date | None = None, n_days: int = 7
) -> DataFrame:
    """Forecast daily ``expected_units`` for each previously ordered product over ``n_days`` after the last checkout.

    To backtest, pass the first forecast date as ``start``; checkouts on or after it are ignored. Returns don't reduce
    demand. A product's history starts the day after its first sale: earlier days are uninformative, and including the
    first sale day would bias the estimate upward.
    """
    checkouts = read_table(spark, data_dir, "checkouts")
    start = start or (
        checkouts.agg(to_calendar_date(F.max("placed_at"))).first()[0] or EPOCH
    ) + timedelta(days=1)
    sales = materialize(_read_daily_sales(spark, data_dir, start), "daily-sales")
    seasonality = Rhythm.of(sales, start)
    half_life = _select_half_life(sales, seasonality, start, n_days)
    daily_forecasts = [
        struct(
            lit(day).alias("forecast_date"),
            (col("level") * seasonality.factor(day)).alias("expected_units"),
        )
        for day in _date_range(start, n_days)
    ]
    levels = sales.groupBy("product_id").agg(
        seasonality.level(start, half_life).alias("level")
    )
    return levels.select("product_id", inline(array(*daily_forecasts)))


@dataclass(frozen=True)
class Rhythm:
    """Shop-wide weekly seasonality: history dates, mean units per weekday (Monday first) and distinct product count."""

    history: list[date]
    weekday_units: list[float]
    n_products: int

    @classmethod
    def of(cls, sales: DataFrame, end: date) -> "Rhythm":
        """Estimate seasonality from the shop's daily totals, which are safe to collect at one row per day.

        Weekdays missing from the history fall back to the overall daily mean.
        """
        daily_totals = dict(sales.groupBy("day").agg(F.sum("units")).collect())
        first_day = min(daily_totals, default=end)
        history = _date_range(first_day, (end - first_day).days)

        def mean_units(days: list[date]) -> float:
            return sum(daily_totals.get(day, 0) for day in days) / max(len(days), 1)

        weekday_units = [
            mean_units([day for day in history if day.weekday() == n] or history)
            for n in range(7)
        ]
        return cls(
            history, weekday_units, sales.select("product_id").distinct().count()
        )

    def factor(self, day: date) -> float:
        """Return the mean shop-wide units sold on this day of the week."""
        return self.weekday_units[day.weekday()]

    def level(self, origin: date, half_life: int) -> Column:
        """Build an aggregate for a product's time-decayed share of shop units between its first sale and ``origin``."""
        age = datediff(lit(origin), "day")
        decayed_units = when(age > 0, col("units") * F.pow(0.5, age / half_life))
        first_sale_age = F.max(age)
        # Cumulative expected shop-wide units over the last 0, 1, 2, ... days, with the same decay applied.
        ages = range(1, sum(day < origin for day in self.history))
        daily_baseline = (
            self.factor(origin - timedelta(days=n)) * 0.5 ** (n / half_life)
            for n in ages
        )
        cumulative_baseline = accumulate(daily_baseline, initial=0.0)
        baseline_units = get(
            from_json(lit(str(list(cumulative_baseline))), "array<double>"),
            first_sale_age - 1,
        )
        prior = (
            PRIOR_DAYS
            * sum(self.weekday_units)
            / 7
            * F.pow(0.5, first_sale_age / half_life)
        )
        units = (
            F.sum(decayed_units)
            - min_by(decayed_units, "day")
            + prior / max(self.n_products, 1)
        )
        return zeroifnull(try_divide(greatest(units, lit(0.0)), baseline_units + prior))


def _select_half_life(
    sales: DataFrame, seasonality: Rhythm, start: date, n_days: int
) -> int:
    """Return the half-life with the lowest squared error on the ``n_days`` before ``start``; ties go to the longest."""
    origin = start - timedelta(days=n_days)
    baseline = sum(map(seasonality.factor, _date_range(origin, n_days)))
    actual = zeroifnull(F.sum(when(col("day") >= origin, col("units"))))
    residuals = sales.groupBy("product_id").agg(
        *(
            (seasonality.level(origin, half_life) * baseline - actual).alias(
                f"miss_{half_life}"
            )
            for half_life in HALF_LIVES
        )
    )
    errors = residuals.agg(
        *(zeroifnull(F.sum(F.pow(f"miss_{half_life}", 2))) for half_life in HALF_LIVES)
    ).first()
    return min(
        zip(errors, HALF_LIVES), key=lambda candidate: (candidate[0], -candidate[1])
    )[1]


def _read_daily_sales(spark: SparkSession, data_dir: str, end: date) -> DataFrame:
    checkouts = (
        read_table(spark, data_dir, "checkouts")
        .filter(col("placed_at") < timestamp_literal(end))
        .select("checkout_id", to_calendar_date("placed_at").alias("day"))
    )
    lines = read_deduplicated(
        spark,
        data_dir,
        "checkout_lines",
        "checkout_id",
        "line_no",
        "product_id",
        "quantity",
    )
    sale_lines = lines.filter(col("product_id").isNotNull() & (col("quantity") > 0))
    lines_with_date = lookup_join(
        sale_lines, checkouts, ["checkout_id"], row_key=["line_no"]
    )
    return lines_with_date.groupBy("product_id", "day").agg(
        F.sum("quantity").alias("units")
    )


def _date_range(first: date, n_days: int) -> list[date]:
    return [first + timedelta(days=n) for n in range(n_days)]
