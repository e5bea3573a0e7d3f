"""Audience and bet analytics against independent DuckDB statements."""

from __future__ import annotations

import pytest

from tessera.plans import audience
from tests.oracle import assert_same, duck

CASES = {
    "contest_audience": (audience.contest_audience, audience.CONTEST_AUDIENCE_SQL),
    "contest_audience_brief": (audience.contest_audience_brief, audience.CONTEST_AUDIENCE_BRIEF_SQL),
    "contest_spend_by_user": (audience.contest_spend_by_user, audience.CONTEST_SPEND_BY_USER_SQL),
    "contest_shares_by_origin": (audience.contest_shares_by_origin, audience.CONTEST_SHARES_BY_ORIGIN_SQL),
    "top_contests_by_amount": (audience.top_contests_by_amount, audience.TOP_CONTESTS_BY_AMOUNT_SQL),
    "user_lifetime_spend": (audience.user_lifetime_spend, audience.USER_LIFETIME_SPEND_SQL),
    "user_first_names": (audience.user_first_names, audience.USER_FIRST_NAMES_SQL),
    "normalize_user_phones": (audience.normalize_user_phones, audience.NORMALIZE_USER_PHONES_SQL),
    "participation_quarantine": (audience.participation_quarantine, audience.PARTICIPATION_QUARANTINE_SQL),
    "pool_fill_rates": (audience.pool_fill_rates, audience.POOL_FILL_RATES_SQL),
    "bettor_monthly_activity": (audience.bettor_monthly_activity, audience.BETTOR_MONTHLY_ACTIVITY_SQL),
    "contest_sales_curve": (audience.contest_sales_curve, audience.CONTEST_SALES_CURVE_SQL),
    "top_accounts_share_monthly": (audience.top_accounts_share_monthly, audience.TOP_ACCOUNTS_SHARE_MONTHLY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    job, sql = CASES[name]
    assert_same(job(spark, root), duck(root), sql)


@pytest.mark.parametrize("sketch", [False, True])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_bettors_within_error_bound(spark, request, which, sketch):
    root = request.getfixturevalue(which)
    got = {r[0]: r[1] for r in audience.approx_distinct_bettors_per_contest(spark, root, sketch=sketch).collect()}
    exact = dict(duck(root).execute(audience.EXACT_DISTINCT_BETTORS_PER_CONTEST_SQL).fetchall())
    assert set(got) == set(exact)
    for contest, n in exact.items():
        assert abs(got[contest] - n) <= max(0.05 * n, 2), (contest, got[contest], n)


def test_passing_participations_are_kept_for_later_jobs(spark, sf001, tmp_path):
    failing = audience.participation_quarantine(spark, sf001, str(tmp_path))
    passing = spark.read.parquet(f"{tmp_path}/participations/passes=true")
    assert passing.where("PROBLEMA is not null").count() == 0
    assert passing.count() + failing.count() == spark.read.parquet(f"{sf001}/participacoes.parquet").count()
