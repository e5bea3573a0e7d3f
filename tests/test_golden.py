"""Small hand-built tables with hand-worked results: the trailing-window edge, the outcome
remainder, the two audience definitions and the upsert edge cases."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from tessera.plans import audience, draws, payments

D = dt.datetime


def _write(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


@pytest.fixture()
def draws_root(spark, tmp_path):
    root = str(tmp_path)
    _write(spark, root, "loterias",
           [(1, "MS", "Mega", True), (2, "QN", "Quina", True), (5, "FD", "Federal", True), (6, "LT", "Esporte", True)],
           "CodigoLoteria bigint, Nickname string, Nome string, Ativa boolean")
    contests = [(1, 1, 1, D(2024, 3, 1, 20)), (2, 1, 2, D(2024, 3, 20, 20)), (3, 1, 3, D(2024, 2, 29, 23, 59)),
                (4, 2, 1, D(2024, 4, 2, 20)), (5, 5, 1, D(2024, 3, 20, 20)), (6, 6, 1, D(2024, 3, 10, 20)),
                (7, 6, 2, D(2024, 3, 17, 20)), (8, 1, 4, None)]
    _write(spark, root, "concursos", [(c, g, n, t, None) for c, g, n, t in contests],
           "CodigoConcurso bigint, CodigoLoteria bigint, NumeroConcurso bigint, DataSorteio timestamp_ntz, "
           "ValorAcumulado decimal(18,2)")
    # Made-up draw results for the test, with a suffix, an excluded game and two sports results.
    results = [(1, 1, "10 11 12"), (2, 1, "10 11 13"), (3, 1, "13 14 15"), (4, 1, "01 10 - 1 6"), (5, 1, "11 11 11"),
               (6, 1, "44444422221111"), (7, 1, "44442222211111"), (8, 1, "99 98 97")]
    _write(spark, root, "resultados", results, "CodigoConcurso bigint, NumeroSorteio bigint, Resultado string")
    return root


def test_hot_numbers_report(spark, draws_root):
    got = [tuple(r) for r in draws.hot_numbers_refresh(spark, draws_root, as_of="2024-03-31").collect()]
    assert got == [
        (1, "MS", "10 - 11 - 12"),
        (2, "QN", "01 - 10"),
        (6, "LT", "Time 1: 35.71% / Empate: 32.15% / Time 2: 32.14%."),
        (13, "TT_MAIS", "10"),
        (14, "TT_PAR", "10"),
        (15, "TT_IMPAR", "11"),
    ]


def test_token_counts_and_backfill_agree_per_day(spark, draws_root):
    freq = {(r["CODIGOLOTERIA"], r["RESULTADO"]): r["FREQ"]
            for r in draws.token_frequency(spark, draws_root, as_of="2024-03-31").collect()}
    assert freq == {(1, "10"): 2, (1, "11"): 2, (1, "12"): 1, (1, "13"): 1, (2, "01"): 1, (2, "10"): 1}
    back = draws.hot_numbers_backfill(spark, draws_root, start="2024-03-30", end="2024-03-31").collect()
    for day in ("2024-03-30", "2024-03-31"):
        single = {tuple(r) for r in draws.hot_numbers_refresh(spark, draws_root, as_of=day).collect()}
        assert {tuple(r)[1:] for r in back if r["AS_OF"].isoformat() == day} == single


def test_empty_window_gives_null_sentence(spark, draws_root):
    rows = draws.sports_outcome_shares(spark, draws_root, as_of="2025-06-30").collect()
    assert [tuple(r) for r in rows] == [(6, "LT", None)]
    assert draws.sports_outcome_by_match(spark, draws_root, as_of="2025-06-30").count() == 0


@pytest.fixture()
def audience_root(spark, tmp_path):
    root = str(tmp_path)
    _write(spark, root, "grupos", [(100, 30348, "c", Decimal("2.50"), 50, "C"), (200, 30348, "l", Decimal("10.00"), 50, "L")],
           "CodigoGrupo bigint, CodigoConcurso bigint, Nome string, ValorCota decimal(18,2), TotalCotas bigint, "
           "Origem string")
    pays = [(1, 1, 25.0, "CT", "C"), (2, 2, 5.0, "CT", "C"), (3, 2, 10.0, "CT", "P"), (4, 3, 12.5, "CT", "C"),
            (5, 4, 0.5, "CT", "C")]
    _write(spark, root, "pagamentos", pays,
           "CodigoPagamento bigint, CodigoUsuario bigint, Valor double, TipoCompra string, Situacao string")
    parts = [(1, 100, 2), (1, 100, 4), (1, 200, 1), (2, 100, 2), (3, 200, 1), (4, 100, 1), (4, 200, 1), (5, 100, 1),
             (5, 200, 1)]
    _write(spark, root, "participacoes", [(p, g, 30348, c) for p, g, c in parts],
           "CodigoPagamento bigint, CodigoGrupo bigint, CodigoConcurso bigint, Cotas bigint")
    # Made-up customers for the test.
    users = [(u, f"user {u}", f"u{u}@example.com", "(11) 90000-0002", Decimal("1.00")) for u in (1, 2, 3, 4)]
    _write(spark, root, "usuarios", users,
           "CodigoUsuario bigint, Nome string, Email string, TelefoneCelular string, SaldoTotal decimal(18,2)")
    _write(spark, root, "segmentacao", [(1, "BR"), (1, "BR"), (2, "BR"), (4, "BR")],
           "CodigoUsuario bigint, Locale string")
    return root


def test_audience_sql_and_brief(spark, audience_root):
    sql = [(r["CodigoUsuario"], r["QtdePedidosFSJ"], float(r["TotalFSJ"]), r["QtdePedidosBolao"], float(r["TotalBolao"]))
           for r in audience.contest_audience(spark, audience_root).collect()]
    assert sql == [(1, 2, 15.0, 1, 10.0)]
    brief = sorted((r["SubscriberKey"], r["QtdFSJ"], r["QtdBoloes"], float(r["ValorInvestidoNoConcurso"]), r["Phone"])
                   for r in audience.contest_audience_brief(spark, audience_root).collect())
    assert brief == [(1, 2, 1, 25.0, "5511900000002"), (2, 1, 0, 5.0, "5511900000002"),
                     (3, 1, 1, 12.5, "5511900000002"), (4, 1, 1, 12.5, "5511900000002")]


def _feed_rows(files):
    return [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]


def _target(spark, rows):
    cols = dict(payments.PAYMENT_FIELDS)
    full = [tuple({"CodigoPagamento": k1, "NumeroParcela": k2, "Valor": v}.get(c) for c in cols) for k1, k2, v in rows]
    schema = ", ".join(f"{n} {t}" for n, t in payments.PAYMENT_FIELDS)
    return spark.createDataFrame(full, schema)


def test_upsert_edge_cases(spark, tmp_path):
    target = _target(spark, [(1, 1, 10.0), (1, 2, 20.0), (2, 1, 30.0), (None, 1, 40.0)])
    # Made-up staged lines for the test: a quoted number, a wrong-case field name, a fraction in
    # an integer field and a NULL key.
    good = [json.dumps({"CodigoPagamento": 1, "NumeroParcela": 1, "Valor": "12.5"}),
            json.dumps({"CodigoPagamento": 2, "NumeroParcela": 1, "valor": 99}),
            json.dumps({"CodigoPagamento": 3, "NumeroParcela": 1, "Valor": 5, "ValorTarifaBancaria": 2.5}),
            json.dumps({"CodigoPagamento": None, "NumeroParcela": 1, "Valor": 41})]
    bad_dup = [json.dumps({"CodigoPagamento": 1, "NumeroParcela": 1, "Valor": 1}),
               json.dumps({"CodigoPagamento": 1, "NumeroParcela": 1, "Valor": 2})]
    bad_cast = [json.dumps({"CodigoPagamento": 1, "NumeroParcela": 2, "Valor": "abc"})]
    bad_json = ['{"CodigoPagamento": 1, "NumeroParcela": 2, "Valor": 7']
    files = {"a.json": good, "b.json": bad_dup, "c.json": bad_cast, "d.json": bad_json}
    feed = spark.createDataFrame(_feed_rows(files), "arquivo string, linha bigint, registro string")
    table, log = payments.load_staged_payments_into(spark, str(tmp_path / "t"), target, feed)
    got = sorted(((r["CodigoPagamento"], r["NumeroParcela"], r["Valor"], r["ValorTarifaBancaria"])
                  for r in table.collect()), key=str)
    assert got == sorted([(1, 1, 12.5, None), (1, 2, 20.0, None), (2, 1, None, None), (3, 1, 5.0, 3),
                          (None, 1, 40.0, None), (None, 1, 41.0, None)], key=str)
    status = {r["arquivo"]: (r["STATUS"], r["MOTIVO"], r["ATUALIZADOS"], r["INSERIDOS"]) for r in log.collect()}
    assert status == {"a.json": ("applied", None, 2, 2), "b.json": ("rejected", "duplicate_key", 0, 0),
                      "c.json": ("rejected", "cast", 0, 0), "d.json": ("rejected", "malformed", 0, 0)}
    errors = {tuple(r) for r in payments.staged_errors(payments.parse_feed(feed)).collect()}
    assert errors == {("b.json", 1, "duplicate_key", None), ("b.json", 2, "duplicate_key", None),
                      ("c.json", 1, "cast", "Valor"), ("d.json", 1, "malformed", None)}


def test_upsert_is_idempotent_for_keyed_records(spark):
    from tessera.operators.merge import upsert
    target = _target(spark, [(1, 1, 10.0), (1, 1, 11.0), (2, 1, 30.0), (None, 1, 40.0)])
    source = _target(spark, [(1, 1, 12.5), (3, 1, 5.0)])
    once = upsert(target, source, payments.KEYS)
    twice = upsert(once, source, payments.KEYS)
    rows = sorted(map(lambda r: (r["CodigoPagamento"], r["NumeroParcela"], r["Valor"]), twice.collect()), key=str)
    assert rows == sorted([(1, 1, 12.5), (1, 1, 12.5), (2, 1, 30.0), (None, 1, 40.0), (3, 1, 5.0)], key=str)
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))


def test_rejected_files_are_quarantined(spark, tmp_path):
    target = _target(spark, [(1, 1, 10.0)])
    # Made-up staged lines for the test: one good file and one with a truncated line.
    files = {"a.json": [json.dumps({"CodigoPagamento": 2, "NumeroParcela": 1, "Valor": 3})],
             "b.json": [json.dumps({"CodigoPagamento": 3, "NumeroParcela": 1}), '{"CodigoPagamento": 4']}
    feed = spark.createDataFrame(_feed_rows(files), "arquivo string, linha bigint, registro string")
    payments.load_staged_payments_into(spark, str(tmp_path / "t"), target, feed)
    q = spark.read.parquet(str(tmp_path / "t" / "_quarantine"))
    assert sorted((r["arquivo"], r["linha"], r["MOTIVO"]) for r in q.collect()) == [
        ("b.json", 1, "malformed"), ("b.json", 2, "malformed")]


def test_backfill_rerun_replaces_only_its_days(spark, draws_root, tmp_path):
    out = str(tmp_path / "report")
    draws.hot_numbers_backfill(spark, draws_root, start="2024-03-29", end="2024-03-31", out=out)
    before = {r["AS_OF"].isoformat() for r in spark.read.parquet(out).select("AS_OF").distinct().collect()}
    assert before == {"2024-03-29", "2024-03-30", "2024-03-31"}
    rerun = draws.hot_numbers_backfill(spark, draws_root, start="2024-03-30", end="2024-03-30", out=out)
    assert {r["AS_OF"].isoformat() for r in rerun.select("AS_OF").distinct().collect()} == {"2024-03-30"}
    stored = spark.read.parquet(out)
    after = {r["AS_OF"].isoformat() for r in stored.select("AS_OF").distinct().collect()}
    assert after == before
    per_day = stored.groupBy("AS_OF").count().collect()
    assert all(r["count"] == 6 for r in per_day)


def test_staged_files_round_trip(spark, tmp_path):
    from tessera.sources.staged import read_staged_files
    folder = tmp_path / "staged"
    folder.mkdir()
    # Made-up staged files for the test: one with Windows line ends and no final line feed.
    (folder / "a.json").write_text('{"CodigoPagamento": 2, "NumeroParcela": 1}\n{"CodigoPagamento": 3}\n')
    (folder / "b.json").write_text('{"CodigoPagamento": 4}\r\n{"CodigoPagamento": 5')
    (folder / "notes.txt").write_text("not staged\n")
    rows = sorted(tuple(r) for r in read_staged_files(spark, str(folder)).collect())
    assert rows == [("a.json", 1, '{"CodigoPagamento": 2, "NumeroParcela": 1}'), ("a.json", 2, '{"CodigoPagamento": 3}'),
                    ("b.json", 1, '{"CodigoPagamento": 4}'), ("b.json", 2, '{"CodigoPagamento": 5')]
    feed = read_staged_files(spark, str(folder))
    target = _target(spark, [(2, 1, 1.0)])
    _, log = payments.load_staged_payments_into(spark, str(tmp_path / "t"), target, feed)
    assert {r["arquivo"]: r["STATUS"] for r in log.collect()} == {"a.json": "applied", "b.json": "rejected"}


def test_jackpots_by_hand(spark, tmp_path):
    rows = [(1, 10, 1, "2024-01-01", 5), (1, 11, 2, "2024-01-02", 9), (1, 12, 3, "2024-01-03", 0), (1, 13, 4, "2024-01-04", None),
            (1, 14, 5, "2024-01-05", 3), (1, 15, 6, None, 3), (2, 20, 1, "2024-01-02", 1), (2, 21, 2, "2024-01-03", 1)]
    spark.createDataFrame(rows, "CodigoLoteria long, CodigoConcurso long, NumeroConcurso long, d string, v int").selectExpr(
        "CodigoLoteria", "CodigoConcurso", "NumeroConcurso", "cast(d as timestamp_ntz) DataSorteio",
        "cast(v as decimal(18,2)) ValorAcumulado").write.parquet(str(tmp_path / "concursos.parquet"))
    got = draws.jackpot_carryover_by_game(spark, str(tmp_path)).orderBy("CodigoConcurso").collect()
    assert [(r.CodigoConcurso, None if r.VARIACAO is None else int(r.VARIACAO), r.ZEROU) for r in got] == [
        (10, None, None), (11, 4, False), (12, -9, True), (13, None, None), (14, None, None), (20, None, None), (21, 0, False)]
