"""Property tests: laws the column rules promise, and results that do not depend on how the
input is partitioned."""

from __future__ import annotations

import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.text import first_name, normalize_phone
from tessera.operators.tokens import STOP_TOKENS, kept_tokens, token_pairs
from tessera.plans import audience, draws
from tests.oracle import spark_rows

NAME_CHARS = st.sampled_from(list("aAbBéÉçÇ -xyZ"))
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.text(NAME_CHARS, max_size=12), min_size=1, max_size=20))
def test_first_name_laws(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "n string")
    once = df.select(first_name("n").alias("a"))
    twice = once.select("a", first_name("a").alias("b")).collect()
    for r in twice:
        assert " " not in r["a"] and r["a"] == r["b"]
    upper = [r[0] for r in df.select(first_name(F.upper("n"))).collect()]
    assert upper == [r["a"] for r in twice]


@SETTINGS
@given(st.lists(st.text(st.sampled_from(list("0123456789()-+ 5x")), max_size=18), min_size=1, max_size=20))
def test_phone_normalisation_is_idempotent(spark, phones):
    df = spark.createDataFrame([(p,) for p in phones], "p string")
    rows = df.select(normalize_phone("p").alias("a")).select("a", normalize_phone("a").alias("b")).collect()
    assert all(r["a"] == r["b"] for r in rows)


TOKENS = st.sampled_from(["01", "1", "07", "7", "10", "-", "2x1", "", "6", "33"])


@SETTINGS
@given(st.lists(st.lists(TOKENS, max_size=8).map(" ".join), min_size=1, max_size=15))
def test_token_pairs_match_brute_force(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [sorted((p["a"], p["b"]) for p in (r[0] or [])) for r in df.select(token_pairs(F.col("t"))).collect()]
    kept = [r[0] for r in df.select(kept_tokens(F.col("t"))).collect()]
    for text, toks, pairs in zip(texts, kept, got):
        want_toks = [x for x in text.split(" ") if x != "" and x.strip(" ") not in STOP_TOKENS]
        assert toks == want_toks
        assert pairs == sorted(itertools.combinations(sorted(set(want_toks)), 2))


def test_results_do_not_depend_on_partitioning(spark, sf001, tmp_path):
    root = str(tmp_path)
    for name, parts in (("resultados", 7), ("concursos", 3), ("loterias", 1), ("participacoes", 5),
                        ("pagamentos", 4), ("grupos", 2)):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(parts).write.parquet(f"{root}/{name}.parquet")
    for job in (draws.token_frequency, draws.top_tokens_per_lottery, draws.token_pair_frequency,
                audience.contest_spend_by_user, audience.contest_shares_by_origin):
        assert spark_rows(job(spark, root)) == spark_rows(job(spark, sf001))


def test_seconds_between_ignores_the_session_zone(spark):
    from tessera.functions.parsing import seconds_between
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([("2014-10-18 23:00:00", "2014-10-19 02:30:05")], "a string, b string").select(
            F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
        assert df.select(seconds_between("a", "b")).first()[0] == 3 * 3600 + 30 * 60 + 5
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_outcome_shares_add_up_to_100(spark, sf001):
    import re
    from decimal import Decimal
    for day in ("2024-12-31", "2024-06-30", "2023-03-15"):
        text = draws.sports_outcome_shares(spark, sf001, as_of=day).first()["DEZENAS"]
        if text is None:
            continue
        parts = [Decimal(x) for x in re.findall(r"(-?\d+\.\d{2})%", text)]
        assert len(parts) == 3 and sum(parts) == Decimal("100.00")
    for r in draws.sports_outcome_by_match(spark, sf001).collect():
        assert abs(r["HOME"] + r["DRAW"] + r["AWAY"] - 100.0) < 1e-9
