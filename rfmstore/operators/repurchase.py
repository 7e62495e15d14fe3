"""How likely each customer is to buy again soon, learned from the customers' own past.

The model is a logistic regression on how often and how recently a customer bought.  It is fitted on
the customers as they were one period earlier, whose outcome is known by now, and applied to them as
they are today.  Fitting needs no more than the number of customers and buyers per cell of a coarse
grid, whose size does not grow with the data; these counts cover all customers.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmstore.functions import elapsed_days
from rfmstore.operators.aggregates import snapshot_column, to_snapshot_ts

INPUTS = ("purchases", "recency")

# Grid steps per unit of ln(1 + x).
GRID_STEPS = 4

# Weight of the assumption that nothing matters; it keeps the fit finite if all customers did alike.
RIDGE = 1.0


def history_at(clean: DataFrame, now: dt.datetime, days: int) -> DataFrame:
    """Per customer: purchases and days since the last one, now and ``days`` days earlier.

    ``bought`` says whether the customer bought between the two.  Lines after ``now`` or without a
    time are left out; who had not bought by the earlier time has nulls for it.
    """
    then = now - dt.timedelta(days=days)
    past = F.col("invoice_ts") <= snapshot_column(then)
    return clean.where(F.col("invoice_ts") <= snapshot_column(now)).groupBy("customer_id").agg(
        F.countDistinct("invoice").alias("purchases"),
        F.countDistinct(F.when(past, F.col("invoice"))).alias("past_purchases"),
        F.max("invoice_ts").alias("last"),
        F.max(F.when(past, F.col("invoice_ts"))).alias("past_last"),
    ).select(
        "customer_id", "purchases", elapsed_days("last", snapshot_column(now)).alias("recency"),
        "past_purchases", elapsed_days("past_last", snapshot_column(then)).alias("past_recency"),
        (F.col("last") > snapshot_column(then)).alias("bought"))


def terms(purchases, recency) -> list:
    """What the chance depends on, from ln(1 + purchases) and ln(1 + days since the last one)."""
    return [purchases * 0 + 1, purchases, recency, purchases * recency, purchases * purchases, recency * recency]


def fit(cells: list[tuple[float, float, int, int]]) -> np.ndarray:
    """Logistic regression by Newton's method on (purchases, recency, customers, buyers) per grid cell."""
    weights = np.zeros(len(terms(0, 0)))
    if not cells:
        return weights
    purchases, recency, customers, buyers = np.array(sorted(cells), float).T
    inputs = np.stack(terms(purchases, recency), 1)
    for _ in range(25):
        chance = 1 / (1 + np.exp(-inputs @ weights))
        slope = inputs.T @ (buyers - customers * chance) - RIDGE * weights
        curve = (inputs.T * (customers * chance * (1 - chance))) @ inputs + RIDGE * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-10:
            break
    return weights


def repurchase_scores(clean: DataFrame, at, days: int = 90) -> DataFrame:
    """The chance, from 0 to 1, that each customer buys within ``days`` days after ``at``.

    One row per customer with a purchase at or before ``at``; later lines have no influence.
    """
    customers = history_at(clean, to_snapshot_ts(at), days).persist()
    try:
        cell = [F.floor(F.log1p(F.col(f"past_{name}").cast("double")) * GRID_STEPS).alias(name) for name in INPUTS]
        grid = customers.where(F.col("past_recency").isNotNull()).groupBy(*cell).agg(
            F.count(F.lit(1)).alias("customers"), F.count_if("bought").alias("buyers")).collect()
        middles = [[(r[name] + 0.5) / GRID_STEPS for name in INPUTS] for r in grid]
        weights = fit([(*middle, r.customers, r.buyers) for middle, r in zip(middles, grid)])
    finally:
        customers.unpersist()
    return customers.select("customer_id", chance_column(weights).alias("probability"))


def chance_column(weights: np.ndarray) -> Column:
    inputs = [F.log1p(F.col(name).cast("double")) for name in INPUTS]
    total = sum(term * float(weight) for term, weight in zip(terms(*inputs), weights))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))
