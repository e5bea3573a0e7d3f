"""Whom a marketing campaign contacts: changes to a contest's list, and how likely each customer is to buy.

**Propensity.** The history before the as-of date is cut into periods as long as the one to predict. Each of the
latest periods serves as a past example: what was known of a customer when it began, and whether they bought in it.
What is known is put into a few classes (how recently, how often lately, how often ever), so all examples together
are a table of at most a few hundred class combinations with their numbers of customers and buyers, found by one
grouped sum. A logistic model with one weight for each class is fitted to that table on the driver, whatever the number
of customers, and scores them as a column expression.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parsing import day_start_ntz
from tessera.operators.changes import table_changes
from tessera.plans.audience import DEFAULT_CONTEST, confirmed_user_payments, contest_audience_brief_of
from tessera.plans.payments import load_staged_payments_into
from tessera.session import run_dir
from tessera.sources.sinks import replace_table
from tessera.sources.tables import read_table

PERIOD_DAYS = 30
EXAMPLE_PERIODS = 6
OLDEST_PERIOD = 36  # purchases before it count as made in it, which bounds a customer's list

# Lower bounds of the classes: periods since the last purchase, purchases in the last three periods, purchases ever.
CLASSES = {"recency": (1, 2, 3, 6, 12, OLDEST_PERIOD + 1), "lately": (1, 2, 3, 5, 9), "ever": (1, 2, 3, 4, 6, 9, 13, 20)}


def purchase_periods(payments: DataFrame, as_of: dt.date, days: int = PERIOD_DAYS) -> DataFrame:
    """``CodigoUsuario, history``: each buyer's purchases before ``as_of``, counted by period; the latest is period 0."""
    period = F.least(F.expr(f"(datediff(date'{as_of}', to_date(Data)) - 1) div {days}"), F.lit(OLDEST_PERIOD)).cast("int")
    before = confirmed_user_payments(payments).where(F.col("Data") < day_start_ntz(as_of))
    return (before.groupBy("CodigoUsuario", period.alias("period")).agg(F.count(F.lit(1)).alias("n"))
            .groupBy("CodigoUsuario").agg(F.collect_list(F.struct("period", "n")).alias("history")))


def known_classes(now: Column) -> dict[str, Column]:
    """The class of each feature from ``history`` alone, when the periods before ``now`` had not come yet."""
    past = F.filter("history", lambda h: h.period >= now)
    number = lambda purchases: F.aggregate(purchases, F.lit(0).cast("bigint"), lambda total, h: total + h.n)
    values = {
        "recency": F.coalesce(F.array_min(F.transform(past, lambda h: h.period)) - now, F.lit(OLDEST_PERIOD + 1)),
        "lately": number(F.filter(past, lambda h: h.period < now + 3)),
        "ever": number(past)}
    return {name: sum((F.coalesce(values[name], F.lit(0)) >= bound).cast("int") for bound in bounds) for name, bounds in CLASSES.items()}


def fit_weights(classes: np.ndarray, customers: np.ndarray, buyers: np.ndarray, sizes: list[int], ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic model, the constant first, then one for each class of each feature.

    A row of ``classes`` tells a combination of classes, held by so many ``customers``, of whom so many were ``buyers``.
    ``ridge`` pulls weights towards 0, so classes without examples have none. Newton's method, at most 50 steps."""
    starts = np.cumsum([1, *sizes[:-1]])
    x = np.zeros((len(classes), 1 + sum(sizes)))
    x[:, 0] = 1
    np.put_along_axis(x, classes + starts, 1, 1)
    pull = np.full(x.shape[1], ridge)
    pull[0] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (buyers - customers * p) - pull * weights
        step = np.linalg.solve((x * (customers * p * (1 - p))[:, None]).T @ x + np.diag(pull), slope)
        size = np.abs(step).max()
        weights += step / max(1.0, size / 4)
        if size < 1e-9:
            break
    return weights


def propensity(users: DataFrame, payments: DataFrame, as_of: dt.date, days: int = PERIOD_DAYS, examples: int = EXAMPLE_PERIODS) -> DataFrame:
    """``CodigoUsuario, SCORE``: the estimated probability that a customer buys in the ``days`` from ``as_of`` on.

    Only payments before ``as_of`` are read. A customer is an example for a past period if they had signed up or bought
    before it. Without any example every score is 0.5."""
    known = users.select("CodigoUsuario", F.to_date("DataCadastro").alias("since")).join(
        purchase_periods(payments, as_of, days), "CodigoUsuario", "left")
    now = F.col("now")
    bought = F.exists("history", lambda h: h.period == now - 1)
    there = (F.col("since") < F.expr(f"date_sub(date'{as_of}', now * {days})")) | F.exists("history", lambda h: h.period >= now)
    table = (known.select("history", "since", F.explode(F.sequence(F.lit(1), F.lit(examples))).alias("now")).where(there)
             .select(*(c.alias(name) for name, c in known_classes(now).items()), F.coalesce(bought, F.lit(False)).cast("int").alias("bought"))
             .groupBy(*CLASSES).agg(F.count(F.lit(1)).alias("customers"), F.sum("bought").alias("buyers")).orderBy(*CLASSES).toPandas())
    sizes = [len(bounds) + 1 for bounds in CLASSES.values()]
    weights = fit_weights(table[list(CLASSES)].to_numpy(int), table.customers.to_numpy(float), table.buyers.to_numpy(float), sizes).tolist()
    parts, start = [F.lit(weights[0])], 1
    for size, own in zip(sizes, known_classes(F.lit(0)).values(), strict=True):
        parts.append(F.get(F.array(*map(F.lit, weights[start: start + size])), own))
        start += size
    return known.select("CodigoUsuario", (1 / (1 + F.exp(-sum(parts[1:], parts[0])))).alias("SCORE"))


def purchase_propensity(spark: SparkSession, root: str, as_of=dt.date(2024, 12, 1)) -> DataFrame:
    """How likely each customer is to buy in the 30 days from ``as_of`` on."""
    return propensity(read_table(spark, root, "usuarios"), read_table(spark, root, "pagamentos"), as_of)


def campaign_list_delta(spark: SparkSession, root: str, contest: int = DEFAULT_CONTEST, out: str | None = None) -> DataFrame:
    """Loads the staged payments and returns what this changes in the contest's marketing list.

    Stores the merged payments and the new list below ``out``. ``ACAO`` tells whether a subscriber is new on the list
    (``add``), gone from it (``remove``, with the old row) or changed (``update``)."""
    base = out or run_dir(spark, "campaign_list_delta")
    users, payments, parts, groups, feed = (read_table(spark, root, t) for t in (
        "usuarios", "pagamentos", "participacoes", "grupos", "pagamentos_json"))
    merged, _ = load_staged_payments_into(spark, f"{base}/pagamentos", payments, feed)
    old, new = (contest_audience_brief_of(users, p, parts, groups, contest) for p in (payments, merged))
    return table_changes(old, replace_table(new, f"{base}/lista"), "SubscriberKey")
