"""Physical-plan checks: no Python runs per row, and filters reach the Parquet scan."""

from __future__ import annotations

import pytest

from tessera.plans import audience, contacts, draws, generation, payments, school


def plan_of(df) -> str:
    qe = df._jdf.queryExecution()
    return df.sparkSession._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(qe, "formatted")


JOBS = [
    draws.top_tokens_per_lottery, draws.token_leaders, draws.sports_outcome_shares, draws.sports_outcome_by_match,
    draws.token_frequency_monthly, draws.contests_missing_results, draws.overdue_tokens, draws.token_pair_frequency,
    draws.latest_results_per_game,
    audience.contest_audience, audience.contest_audience_brief, audience.contest_spend_by_user,
    audience.contest_shares_by_origin, audience.top_contests_by_amount, audience.user_lifetime_spend,
    audience.user_first_names, audience.normalize_user_phones, audience.approx_distinct_bettors_per_contest,
    audience.bettor_monthly_activity, audience.pool_fill_rates, audience.contest_sales_curve,
    audience.top_accounts_share_monthly,
    generation.daily_generation_by_subsystem, generation.world_cup_peak_day, generation.time_of_day_profile,
    generation.hydro_plant_extremes_by_state, generation.monthly_generation_by_type, generation.generation_data_gaps,
    generation.duplicate_generation_readings, generation.plant_peak_hour, generation.rolling_7day_generation,
    generation.approx_generation_quantiles, generation.daily_generation_forecast,
    payments.staged_payment_errors, payments.typed_staged_payments, payments.payments_target_key_audit, payments.daily_confirmed_revenue,
    payments.payment_status_mix_monthly, payments.approx_payment_value_quantiles,
    contacts.validate_contacts, contacts.contact_quality_summary, contacts.user_locale_conflicts,
    contacts.user_segment_snapshot,
    school.student_transcripts, school.teacher_history, school.class_rosters, school.flatten_grade_history,
    school.flatten_enrolments, school.course_grade_stats, school.teacher_class_load, school.validate_school_contacts,
    school.duplicate_enrolments, school.school_reference_check,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_draw_window_reaches_the_scan(spark, sf001):
    results, contests, lotteries = (spark.read.parquet(f"{sf001}/{n}.parquet")
                                    for n in ("resultados", "concursos", "loterias"))
    plan = plan_of(draws.token_counts(results, draws.contests_in_window(contests, "2024-12-31"), lotteries))
    assert "GreaterThanOrEqual(DataSorteio,2024-12-01T00:00)" in plan
    assert "ReadSchema: struct<CodigoConcurso:bigint,Resultado:string>" in plan


def test_contest_filter_reaches_the_scan_and_participations_are_read_once(spark, sf001):
    plan = plan_of(audience.contest_audience(spark, sf001))
    assert "EqualTo(CodigoConcurso,30348)" in plan
    assert "In(TipoCompra, [CT,LS])" in plan
    assert plan.count("participacoes.parquet") == 1


def test_generation_range_prefilters_the_text_scan(spark, sf001):
    plan = plan_of(generation.world_cup_peak_day(spark, sf001))
    assert "GreaterThanOrEqual(din_instante,2014-06-12)" in plan
    assert "LessThan(din_instante,2014-07-14)" in plan


def test_top_k_is_limited_before_the_exchange(spark, sf001):
    plan = plan_of(draws.top_tokens_per_lottery(spark, sf001))
    assert "WindowGroupLimit" in plan
    top = plan_of(audience.top_contests_by_amount(spark, sf001))
    assert "TakeOrderedAndProject" in top
