"""Results stay exact when one contest holds a third of all participations and one account a
third of all payments, with adaptive skew-join splitting forced to trigger."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from tessera.plans import audience
from tests.oracle import assert_same, duck

HOT_CONTEST, HOT_USER = 30348, 7


@pytest.fixture(scope="module")
def skewed_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("skewed"))
    pools = [(g, 30000 + g % 50, f"pool {g}", decimal.Decimal(g % 7) + decimal.Decimal("0.50"), 100,
              ("C", "L", "S", "X", "c", None)[g % 6]) for g in range(1, 301)]
    pools[0] = (1, HOT_CONTEST, "special", decimal.Decimal("2.50"), 100, "C")
    spark.createDataFrame(pools, "CodigoGrupo bigint, CodigoConcurso bigint, Nome string, ValorCota decimal(18,2), "
                                 "TotalCotas bigint, Origem string").write.parquet(f"{root}/grupos.parquet")
    pays = []
    for p in range(1, 3001):
        user = HOT_USER if p % 3 == 0 else (None if p % 97 == 0 else p % 400)
        when = dt.datetime(2024, 1, 1) + dt.timedelta(hours=7 * p)
        pays.append((p, 1, user, when, float(p % 50) + 0.5, ("CT", "LS", "AV", "ct")[p % 4],
                     ("C", "C", "P", "C ")[p % 4]))
        if p % 10 == 0:
            pays.append((p, 2, user, when, None, "CT", "C"))  # a second instalment of the same payment
    spark.createDataFrame(pays, "CodigoPagamento bigint, NumeroParcela bigint, CodigoUsuario bigint, "
                                "Data timestamp_ntz, Valor double, TipoCompra string, Situacao string") \
        .write.parquet(f"{root}/pagamentos.parquet")
    parts = []
    for i in range(30000):
        pay = i % 3100 + 1  # some payments are unknown
        hot = i % 3 == 0
        group = 1 if hot else i % 320 + 1  # some pools are unknown
        contest = HOT_CONTEST if hot else 30000 + i % 50
        shares = None if i % 211 == 0 else (0 if i % 233 == 0 else i % 5 + 1)
        parts.append((pay, group, contest, shares))
    parts += parts[:500]  # repeated rows
    spark.createDataFrame(parts, "CodigoPagamento bigint, CodigoGrupo bigint, CodigoConcurso bigint, Cotas bigint") \
        .repartition(16).write.parquet(f"{root}/participacoes.parquet")
    return root


@pytest.fixture()
def forced_skew(spark):
    keys = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
            "spark.sql.autoBroadcastJoinThreshold": "-1"}
    old = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


CASES = {
    "contest_spend_by_user": (audience.contest_spend_by_user, audience.CONTEST_SPEND_BY_USER_SQL),
    "contest_shares_by_origin": (audience.contest_shares_by_origin, audience.CONTEST_SHARES_BY_ORIGIN_SQL),
    "pool_fill_rates": (audience.pool_fill_rates, audience.POOL_FILL_RATES_SQL),
    "approx_distinct_bettors_per_contest": (audience.approx_distinct_bettors_per_contest,
                                            audience.EXACT_DISTINCT_BETTORS_PER_CONTEST_SQL),
    "user_lifetime_spend": (audience.user_lifetime_spend, audience.USER_LIFETIME_SPEND_SQL),
    "bettor_monthly_activity": (audience.bettor_monthly_activity, audience.BETTOR_MONTHLY_ACTIVITY_SQL),
}


@pytest.mark.parametrize("name", sorted(k for k, v in CASES.items() if v[1]))
def test_hot_keys_give_exact_results(spark, skewed_root, forced_skew, name):
    job, sql = CASES[name]
    assert_same(job(spark, skewed_root), duck(skewed_root), sql)



def test_salted_join_equals_plain_join(spark, skewed_root):
    from tessera.operators.joins import heavy_key_counts, salted_key_join
    parts = spark.read.parquet(f"{skewed_root}/participacoes.parquet")
    pools = spark.read.parquet(f"{skewed_root}/grupos.parquet").select("CodigoGrupo", "ValorCota", "Origem")
    keys, top, limit = heavy_key_counts(parts, "CodigoGrupo", 0.01)
    assert 1 in keys and top >= 10000 and limit == 305
    for how in ("inner", "left"):
        salted = salted_key_join(parts, pools, "CodigoGrupo", how, heavy_fraction=0.01)
        plain = parts.join(pools, "CodigoGrupo", how)
        assert sorted(map(str, salted.collect())) == sorted(map(str, plain.select(*salted.columns).collect()))


def test_sales_curve_with_salting_matches_plain(spark, sf001):
    from tests.oracle import spark_rows
    salted = audience.contest_sales_curve(spark, sf001)
    assert_same(salted, duck(sf001), audience.CONTEST_SALES_CURVE_SQL)
    assert spark_rows(salted)
