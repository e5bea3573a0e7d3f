"""Purchase propensity against what customers then did, and list changes against the two lists."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.changes import table_changes
from tessera.plans import audience, campaigns, payments

AS_OF = dt.date(2024, 12, 1)


def test_buyers_score_higher_than_others(spark, sf01):
    scores = campaigns.purchase_propensity(spark, sf01).toPandas()
    assert scores.CodigoUsuario.is_unique and len(scores) == spark.read.parquet(f"{sf01}/usuarios.parquet").count()
    assert scores.SCORE.between(0, 1).all()
    bought = {r[0] for r in audience.confirmed_user_payments(spark.read.parquet(f"{sf01}/pagamentos.parquet")).where(
        "Data >= timestamp_ntz'2024-12-01' and Data < timestamp_ntz'2024-12-31'").select("CodigoUsuario").distinct().collect()}
    ranks, buyer = scores.SCORE.rank().to_numpy(), scores.CodigoUsuario.isin(bought).to_numpy()
    n, m = buyer.sum(), (~buyer).sum()
    assert (ranks[buyer].sum() - n * (n + 1) / 2) / (n * m) > 0.75
    assert abs(scores.SCORE.mean() - buyer.mean()) < 0.03


def test_later_payments_change_no_score(spark, odd):
    users, paid = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("usuarios", "pagamentos"))
    later = F.col("Data") >= F.lit("2024-12-01").cast("timestamp_ntz")
    changed = paid.where(~later).unionByName(paid.where(~later).withColumn("Data", F.lit("2024-12-01").cast("timestamp_ntz")))
    first, second = ({r[0]: r[1] for r in campaigns.propensity(users, p, AS_OF).collect()} for p in (paid, changed))
    assert first.keys() == second.keys() and all(abs(first[k] - second[k]) < 1e-9 for k in first)
    without = {r.SCORE for r in campaigns.propensity(users, paid.limit(0), AS_OF).collect()}
    assert all(0 <= score < 0.01 for score in without)
    assert {r.SCORE for r in campaigns.propensity(users.withColumn("DataCadastro", F.lit(None)), paid.limit(0), AS_OF).collect()} == {0.5}


def test_history_of_one_customer(spark):
    day = lambda d: dt.datetime.combine(AS_OF, dt.time()) - dt.timedelta(days=d)
    rows = [(1, day(d), s) for d, s in [(0, "C"), (1, "C"), (30, "C"), (31, "C"), (31, "P"), (5000, "C")]] + [(None, day(3), "C")]
    paid = spark.createDataFrame(rows, "CodigoUsuario bigint, Data timestamp_ntz, Situacao string")
    (got,) = campaigns.purchase_periods(paid, AS_OF).collect()
    assert sorted(map(tuple, got.history)) == [(0, 2), (1, 1), (campaigns.OLDEST_PERIOD, 1)]


def test_weights_recover_the_rates_of_a_table():
    classes = np.array([[0, 0], [0, 1], [1, 0], [1, 1]])
    customers, truth = np.full(4, 1e6), 1 / (1 + np.exp(-np.array([-3.0, -2.0, -1.0, 0.0])))
    w = campaigns.fit_weights(classes, customers, customers * truth, [2, 2])
    fitted = 1 / (1 + np.exp(-(w[0] + w[1 + classes[:, 0]] + w[3 + classes[:, 1]])))
    assert np.allclose(fitted, truth, atol=1e-4)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_list_with_its_changes_is_the_new_list(spark, request, which):
    root = request.getfixturevalue(which)
    users, paid, parts, groups = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("usuarios", "pagamentos", "participacoes", "grupos"))
    lists = [{r[0]: tuple(r) for r in audience.contest_audience_brief_of(users, p, parts, groups).collect()}
             for p in (paid, payments.load_staged_payments(spark, root))]
    changes = campaigns.campaign_list_delta(spark, root).collect()
    applied = dict(lists[0])
    for action, *row in map(tuple, changes):
        assert (row[0] in lists[0], row[0] in lists[1]) == {"add": (False, True), "remove": (True, False), "update": (True, True)}[action]
        assert lists[0].get(row[0]) != lists[1].get(row[0])
        if action == "remove":
            assert applied.pop(row[0]) == tuple(row)
        else:
            applied[row[0]] = tuple(row)
    assert applied == lists[1] and len({r.SubscriberKey for r in changes}) == len(changes)


def test_changes_between_versions(spark):
    schema = "k bigint, v string, w array<int>"
    old = spark.createDataFrame([(1, "a", [1]), (2, None, None), (3, "c", [3]), (None, "n", None), (5, None, [5])], schema)
    new = spark.createDataFrame([(1, "a", [1]), (2, None, None), (3, None, [3]), (None, "m", None), (4, "d", None)], schema)
    got = sorted((tuple(r) for r in table_changes(old, new, "k").collect()), key=str)
    assert got == sorted([("update", 3, None, [3]), ("update", None, "m", None), ("add", 4, "d", None), ("remove", 5, None, [5])], key=str)
