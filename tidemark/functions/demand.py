"""Column expressions of the demand model.

All of these are plain Catalyst expressions, so they stay inside whole-stage code generation
and never leave the JVM. Arguments are Columns; the constants of the model are keyword
arguments with the model's defaults.

The model, evaluated in this order in double precision::

    demand = base_demand
           + base_demand * price_effect
           + base_demand * competitor_effect
           + is_weekend * weekend_boost
           + is_promo * promo_boost
           + spend * 100                (spend after the promotion uplift, clipped)
           + (avg_rating - 4.0) * 50
           + residual                   (0 unless supplied)
    units  = floor(max(demand * seasonality * stock_multiplier, 0))
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seasonal demand multipliers: November and December, then August and September.
HOLIDAY_MONTHS, HOLIDAY_FACTOR = (11, 12), 1.3
BACK_TO_SCHOOL_MONTHS, BACK_TO_SCHOOL_FACTOR = (8, 9), 1.15
# Demand multipliers by normalised stock level; any other level counts as 1.0.
STOCK_MULTIPLIERS = {"low": 1.1, "high": 0.95}
# Promotion probability in peak and off-peak seasons.
PEAK_PROMO_PROBABILITY, OFF_PEAK_PROMO_PROBABILITY = 0.4, 0.15
# Marketing spend uplift on promotion days, weight of the competitor price gap,
# points per unit of spend, per rating point, and the neutral rating.
PROMO_SPEND_UPLIFT = 0.3
COMPETITOR_WEIGHT = 0.1
SPEND_POINTS = 100
RATING_POINTS, NEUTRAL_RATING = 50, 4.0


def is_missing(c: Column) -> Column:
    """True for NULL or NaN (``isnan(NULL)`` is false, so both tests are needed)."""
    return c.isNull() | F.isnan(c)


def day_of_week(date: Column) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(date)


def weekend_flag(date: Column) -> Column:
    return (F.weekday(date) >= 5).cast("int")


def seasonality(date: Column) -> Column:
    m = F.month(date)
    return (
        F.when(m.isin(*HOLIDAY_MONTHS), F.lit(HOLIDAY_FACTOR))
        .when(m.isin(*BACK_TO_SCHOOL_MONTHS), F.lit(BACK_TO_SCHOOL_FACTOR))
        .otherwise(F.lit(1.0))
    )


def promo_probability(
    date: Column, peak: float = PEAK_PROMO_PROBABILITY, off_peak: float = OFF_PEAK_PROMO_PROBABILITY
) -> Column:
    return F.when(seasonality(date) > 1.0, F.lit(peak)).otherwise(F.lit(off_peak))


def clip_unit(x: Column) -> Column:
    """Clip to [0, 1]; NULL and NaN give NULL (``least``/``greatest`` would hide them)."""
    return F.when(is_missing(x), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0))
    )


def spend_after_uplift(spend: Column, is_promo: Column, uplift: float = PROMO_SPEND_UPLIFT) -> Column:
    """Spend plus ``uplift`` on promotion rows, clipped once to [0, 1]."""
    raised = F.when(is_promo == 1, spend + F.lit(uplift)).otherwise(spend)
    return F.when(is_promo.isNull(), F.lit(None).cast("double")).otherwise(clip_unit(raised))


def normalized_level(level: Column) -> Column:
    return F.lower(F.trim(level))


def stock_multiplier(level: Column) -> Column:
    lv = normalized_level(level)
    expr = F.lit(1.0)
    for name, factor in STOCK_MULTIPLIERS.items():
        expr = F.when(lv == name, F.lit(factor)).otherwise(expr)
    return F.coalesce(expr, F.lit(1.0))


def effective_price(price: Column, discount_pct: Column) -> Column:
    return price * (F.lit(1.0) - discount_pct / F.lit(100.0))


def price_effect(price: Column, discount_pct: Column, sensitivity: Column, price_min: Column) -> Column:
    return sensitivity * (effective_price(price, discount_pct) / price_min)


def competitor_effect(
    price: Column, competitor_price: Column, discount_pct: Column, price_min: Column,
    weight: float = COMPETITOR_WEIGHT,
) -> Column:
    return F.lit(weight) * (competitor_price - effective_price(price, discount_pct)) / price_min


def demand(
    *, price: Column, competitor_price: Column, discount_pct: Column, date: Column,
    is_promo: Column, marketing_spend: Column, avg_rating: Column, base_demand: Column,
    price_sensitivity: Column, price_min: Column, weekend_boost: Column, promo_boost: Column,
    residual: Column | None = None,
) -> Column:
    """The additive demand score; NULL when any input is NULL or NaN."""
    base = base_demand.cast("double")
    spend = spend_after_uplift(marketing_spend, is_promo)
    score = (
        base
        + base * price_effect(price, discount_pct, price_sensitivity, price_min)
        + base * competitor_effect(price, competitor_price, discount_pct, price_min)
        + weekend_flag(date) * weekend_boost
        + is_promo * promo_boost
        + spend * F.lit(SPEND_POINTS)
        + (avg_rating - F.lit(NEUTRAL_RATING)) * F.lit(RATING_POINTS)
    )
    if residual is not None:
        score = score + residual
    bad = (
        is_missing(price) | is_missing(competitor_price) | is_missing(marketing_spend)
        | is_missing(avg_rating) | discount_pct.isNull() | is_promo.isNull()
        | is_missing(score)
    )
    return F.when(bad, F.lit(None).cast("double")).otherwise(score)


def expected_units(demand_col: Column, date: Column, stock_level: Column) -> Column:
    """``floor(max(demand * seasonality * stock_multiplier, 0))`` as bigint; NULL stays NULL."""
    scaled = demand_col * seasonality(date) * stock_multiplier(stock_level)
    return F.when(is_missing(demand_col), F.lit(None).cast("bigint")).otherwise(
        F.floor(F.greatest(scaled, F.lit(0.0))).cast("bigint")
    )


def round_half_even(x: Column, places: int) -> Column:
    """Scale by 10^places, round half to even, scale back (NumPy's ``round``)."""
    scale = float(10**places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)
