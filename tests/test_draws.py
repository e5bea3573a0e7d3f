"""Draw analytics against independent DuckDB statements, on the regular and the odd tables."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.plans import draws
from tests.oracle import assert_same, duck

CASES = {
    "token_frequency": (draws.token_frequency, draws.TOKEN_FREQUENCY_SQL),
    "top_tokens_per_lottery": (draws.top_tokens_per_lottery, draws.TOP_TOKENS_PER_LOTTERY_SQL),
    "token_leaders": (draws.token_leaders, draws.TOKEN_LEADERS_SQL),
    "sports_outcome_shares": (draws.sports_outcome_shares, draws.SPORTS_OUTCOME_SHARES_SQL),
    "sports_outcome_by_match": (draws.sports_outcome_by_match, draws.SPORTS_OUTCOME_BY_MATCH_SQL),
    "hot_numbers_refresh": (draws.hot_numbers_refresh, draws.HOT_NUMBERS_REFRESH_SQL),
    "hot_numbers_backfill": (draws.hot_numbers_backfill, draws.HOT_NUMBERS_BACKFILL_SQL),
    "hot_numbers_backtest": (draws.hot_numbers_backtest, draws.HOT_NUMBERS_BACKTEST_SQL),
    "token_frequency_monthly": (draws.token_frequency_monthly, draws.TOKEN_FREQUENCY_MONTHLY_SQL),
    "contests_missing_results": (draws.contests_missing_results, draws.CONTESTS_MISSING_RESULTS_SQL),
    "overdue_tokens": (draws.overdue_tokens, draws.OVERDUE_TOKENS_SQL),
    "token_pair_frequency": (draws.token_pair_frequency, draws.TOKEN_PAIR_FREQUENCY_SQL),
    "jackpot_carryover_by_game": (draws.jackpot_carryover_by_game, draws.JACKPOT_CARRYOVER_BY_GAME_SQL),
    "latest_results_per_game": (draws.latest_results_per_game, draws.LATEST_RESULTS_PER_GAME_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    job, sql = CASES[name]
    assert_same(job(spark, root), duck(root), sql)


def test_backtest_of_a_few_draws(spark):
    day = lambda month, d: dt.datetime(2024, month, d, 20)
    # Made-up draws of one game; contest 4 is too late for contest 1, contest 5 has too few tokens before it.
    contests = [(1, 1, day(1, 1)), (2, 1, day(1, 10)), (3, 1, day(1, 10)), (4, 1, day(2, 5)), (5, 1, day(6, 1)), (6, 5, day(1, 9)), (7, 1, None)]
    results = [(1, "10 11 12 13"), (1, "13 13"), (2, "11 13 20"), (3, "10 30"), (4, "11 12 20 99"), (5, "10"), (6, "10 11"), (7, "10")]
    got = draws.backtest(spark.createDataFrame(results, "CodigoConcurso bigint, Resultado string"),
                         spark.createDataFrame(contests, "CodigoConcurso bigint, CodigoLoteria bigint, DataSorteio timestamp_ntz"),
                         spark.createDataFrame([(1,), (5,)], "CodigoLoteria bigint")).collect()
    # Contests 2 and 3: hot 13, 10, 11 of 10-13. Contest 4: hot 10, 11, 13 of 10, 11, 13, 20, 30.
    assert [tuple(r)[:3] for r in got] == [(1, 3, 2 + 1 + 1)]
    assert got[0].TAXA == pytest.approx(4 / 9) and got[0].TAXA_BASE == pytest.approx((2 / 4 + 1 / 4 + 2 / 5) / 3)
