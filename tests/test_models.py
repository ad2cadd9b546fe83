"""Both models on data held out from learning."""

from __future__ import annotations

from tillroll.operators import propensity
from tillroll.operators.forecast import backtest
from tillroll.operators.orders import financial_orders, with_attributes
from tillroll.plans import queries
from tillroll.sources.tables import Tables


def test_the_forecast_beats_repeating_the_last_week(spark, sf001):
    scores = backtest(queries.daily_sales(spark, sf001)).collect()
    assert scores and all(row.days == 28 and row.mae < row.naive_mae for row in scores)


def test_the_propensity_model_ranks_customers_it_has_not_seen(spark, sf001):
    history = with_attributes(financial_orders(Tables(spark, sf001).shop_orders)).filter("customer_id is not null")
    end_day = history.agg({"day": "max"}).first()[0]
    scored, area = propensity.fit_and_score(history, end_day)
    assert area > 0.7
    assert scored.filter("propensity not between 0 and 1").count() == 0
