"""Payment feed load, errors and reports.

The load is checked against a brute-force replay written here in plain Python: files applied
one at a time in name order, each record typed by the same rules, matching rows replaced one
by one. The reports are checked against DuckDB statements."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from tessera.plans import payments
from tests.oracle import assert_same, duck, spark_rows

NUM = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v)
    return v


def py_type(v, t):
    """Returns (value, failed)."""
    if v is None:
        return None, False
    s = _text(v)
    if t == "string":
        return s, False
    txt = s.strip(" ")
    if t in ("bigint", "double"):
        if not NUM.match(txt):
            return None, True
        if t == "double":
            return float(txt), False
        d = decimal.Decimal(txt).quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP)
        if not (-(2 ** 63) <= d < 2 ** 63):
            return None, True
        return int(d), False
    try:
        return dt.datetime.fromisoformat(txt), False
    except ValueError:
        return None, True


def parse_line(text):
    """(record dict or None if malformed, failed field names)."""
    try:
        obj = json.loads(text, parse_float=str, parse_int=str)
    except ValueError:
        return None, []
    if not isinstance(obj, dict):
        return None, []
    rec, failed = {}, []
    for name, t in payments.PAYMENT_FIELDS:
        val, bad = py_type(obj.get(name), t)
        rec[name] = val
        if bad:
            failed.append(name)
    return rec, failed


def replay(root: str):
    con = duckdb.connect()
    cols = payments.PAYMENT_COLUMNS
    table = [dict(zip(cols, r)) for r in con.execute(f"SELECT * FROM '{root}/pagamentos.parquet'").fetchall()]
    feed = con.execute(f"SELECT arquivo, linha, registro FROM '{root}/pagamentos_json.parquet' "
                       "ORDER BY arquivo, linha").fetchall()
    files: dict[str, list] = {}
    for a, l, r in feed:
        files.setdefault(a, []).append((l, r))
    summary, errors = {}, set()
    for name in sorted(files):
        lines = [(l, *parse_line(r)) for l, r in files[name]]
        keys = {}
        for l, rec, failed in lines:
            if rec is None:
                errors.add((name, l, "malformed", None))
                continue
            for f in failed:
                errors.add((name, l, "cast", f))
            k = (rec["CodigoPagamento"], rec["NumeroParcela"])
            if None not in k:
                keys.setdefault(k, []).append(l)
        dups = {l for ls in keys.values() if len(ls) > 1 for l in ls}
        for l in dups:
            errors.add((name, l, "duplicate_key", None))
        rejected = any(rec is None or failed for _, rec, failed in lines) or dups
        if rejected:
            summary[name] = ("rejected", len(lines), 0, 0)
            continue
        upd = ins = 0
        for _, rec, _ in lines:
            k = (rec["CodigoPagamento"], rec["NumeroParcela"])
            hits = [i for i, row in enumerate(table)
                    if None not in k and (row["CodigoPagamento"], row["NumeroParcela"]) == k]
            for i in hits:
                table[i] = dict(rec)
            if hits:
                upd += len(hits)
            else:
                table.append(dict(rec))
                ins += 1
        summary[name] = ("applied", len(lines), upd, ins)
    return table, summary, errors


@pytest.fixture(scope="module")
def replays(sf001, odd):
    return {"sf001": replay(sf001), "odd": replay(odd)}


def _norm_rows(rows):
    from tests.oracle import _key, _norm
    return sorted((tuple(_norm(x, 10) for x in r) for r in rows), key=_key)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_load_equals_file_by_file_replay(spark, request, replays, which):
    root = request.getfixturevalue(which)
    table, _, _ = replays[which]
    got = payments.load_staged_payments(spark, root)
    assert got.columns == payments.PAYMENT_COLUMNS
    want = _norm_rows([tuple(r[c] for c in payments.PAYMENT_COLUMNS) for r in table])
    assert spark_rows(got) == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_merge_summary_equals_replay(spark, request, replays, which):
    root = request.getfixturevalue(which)
    _, summary, _ = replays[which]
    got = {r[0]: tuple(r[1:]) for r in payments.payments_merge_summary(spark, root).collect()}
    assert got == summary
    assert any(v[0] == "rejected" for v in summary.values()) or which == "odd"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_staged_errors_equal_replay(spark, request, replays, which):
    root = request.getfixturevalue(which)
    _, _, errors = replays[which]
    got = {tuple(r) for r in payments.staged_payment_errors(spark, root).collect()}
    assert got == errors


def test_rerun_applies_nothing_twice(spark, sf001, tmp_path):
    state = str(tmp_path / "pagamentos")
    target = spark.read.parquet(f"{sf001}/pagamentos.parquet")
    feed = spark.read.parquet(f"{sf001}/pagamentos_json.parquet")
    files = sorted(r[0] for r in feed.select("arquivo").distinct().collect())
    first = feed.where(feed.arquivo.isin(files[:4]))
    payments.load_staged_payments_into(spark, state, target, first)
    table, second_log = payments.load_staged_payments_into(spark, state, target, feed)
    assert sorted(r[0] for r in second_log.collect()) == files[4:]
    again, third_log = payments.load_staged_payments_into(spark, state, target, feed)
    assert third_log.count() == 0
    whole, _ = payments.load_staged_payments_into(spark, str(tmp_path / "whole"), target, feed)
    assert spark_rows(again) == spark_rows(whole) == spark_rows(table)


def staged(spark, *lines):
    """A made-up feed from (file, line number, text) rows."""
    return spark.createDataFrame(lines, "arquivo string, linha bigint, registro string")


def test_a_line_is_exactly_one_object(spark):
    good = ['{}', ' {"Valor": 1} ', '{"CodigoPagamento": 1, "CodigoPagamento": 2}', '{"Data": "2024-01-02T03:04:05"}']
    bad = ['{}{}', '{} , {}', '{} junk }', '{}]', '[{}]', '', 'null', '1', '{', None]
    lines = payments.parse_feed(staged(spark, *[("f", i, t) for i, t in enumerate([*good, *bad])])).orderBy("linha").collect()
    assert [r.well_formed for r in lines] == [True] * len(good) + [False] * len(bad)
    assert lines[2].CodigoPagamento == 2 and lines[3].Data is not None and not lines[3].failed
    years = payments.parse_feed(staged(spark, ("f", 1, '{"Data": "2024"}'), ("f", 2, '{"Data": "2024-01-01 00:00:00+05:00"}')))
    assert [r.failed for r in years.collect()] == [["Data"], ["Data"]]


def test_load_loses_no_file(spark, sf0001, tmp_path):
    target = spark.read.parquet(f"{sf0001}/pagamentos.parquet").limit(5)
    record = lambda n, v: f'{{"CodigoPagamento": {n}, "NumeroParcela": 1, "Valor": {v}}}'
    table = payments.VersionedTable(spark, str(tmp_path / "t"))
    first, second = ("a", 1, record(-1, 1)), ("b", 1, record(-2, 2))
    payments.apply_staged_files(spark, table, target, staged(spark, first))
    payments.apply_staged_files(spark, table, target, staged(spark, first, second))
    (tmp_path / "t/_log/commit=1/_SUCCESS").unlink()  # as if the job had died before the commit was complete
    assert payments.apply_staged_files(spark, table, target, staged(spark, first, second)).count() == 1
    assert table.read().where("CodigoPagamento < 0").count() == 2
    # A rejected file is taken once it is corrected; an applied one may not change.
    payments.apply_staged_files(spark, table, target, staged(spark, ("c", 1, "oops")))
    assert payments.apply_staged_files(spark, table, target, staged(spark, ("c", 1, "oops"))).count() == 0
    payments.apply_staged_files(spark, table, target, staged(spark, ("c", 1, record(-3, 3))))
    assert table.read().where("CodigoPagamento < 0").count() == 3
    with pytest.raises(ValueError, match="staged file a "):
        payments.apply_staged_files(spark, table, target, staged(spark, first, ("a", 2, record(-4, 4))))


REPORTS = {
    "payments_target_key_audit": (payments.payments_target_key_audit, payments.PAYMENTS_TARGET_KEY_AUDIT_SQL),
    "daily_confirmed_revenue": (payments.daily_confirmed_revenue, payments.DAILY_CONFIRMED_REVENUE_SQL),
    "payment_status_mix_monthly": (payments.payment_status_mix_monthly, payments.PAYMENT_STATUS_MIX_MONTHLY_SQL),
    "payment_chain_roots": (payments.payment_chain_roots, payments.PAYMENT_CHAIN_ROOTS_SQL),
}


@pytest.mark.parametrize("name", sorted(REPORTS))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reports_match_reference_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    job, sql = REPORTS[name]
    assert_same(job(spark, root), duck(root), sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_value_quantiles_within_rank_bound(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r["TipoCompra"]: r for r in payments.approx_payment_value_quantiles(spark, root).collect()}
    exact = dict(duck(root).execute(payments.PAYMENT_VALUES_SQL).fetchall())
    assert set(got) == set(exact)
    for group, vals in exact.items():
        n = len(vals)
        assert got[group]["N"] == n
        for q, col in ((0.5, "P50"), (0.9, "P90"), (0.99, "P99")):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[group][col]]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (group, q)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_typed_lines_equal_replay_typing(spark, request, which):
    root = request.getfixturevalue(which)
    rows = duckdb.connect().execute(f"SELECT arquivo, linha, registro FROM '{root}/pagamentos_json.parquet'").fetchall()
    want = {}
    for a, l, r in rows:
        rec, failed = parse_line(r)
        want[(a, l)] = (rec is not None, sorted(failed) if rec is not None else [],
                        tuple((rec or {}).get(c) for c in payments.PAYMENT_COLUMNS))
    got = {}
    for r in payments.typed_staged_payments(spark, root).collect():
        got[(r["arquivo"], r["linha"])] = (r["BEM_FORMADA"], sorted(r["FALHAS"]),
                                           tuple(r[c] for c in payments.PAYMENT_COLUMNS))
    assert set(got) == set(want)
    from tests.oracle import _norm
    for k in want:
        assert got[k][:2] == want[k][:2], k
        assert _norm(got[k][2], 10) == _norm(want[k][2], 10), k


def test_lines_are_typed_strictly_and_text_keeps_numbers_as_written(spark):
    # Made-up staged lines.
    lines = ['{"Valor":"1e400"}', '{"Valor":-1e400}', "{'Valor':2}", '{"Valor":NaN}', '{"IP":01}', '{"IP":1.50}', '{"Email" : 1e2 , "IP":-0.10}',
             r'{"LoginConf":"a \"IP\": 1.50, b","IP":7}', '{"IP":[1,2],"Cupom":"1.50"}', '{"IP":1.50} x', '{"Valor":1e300}']
    feed = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "arquivo string, linha bigint, registro string")
    got = {r.linha: r for r in payments.parse_feed(feed).collect()}
    assert [i for i in got if not got[i].well_formed] == [2, 3, 4, 9]
    assert got[0].failed == got[1].failed == ["Valor"] and got[10].Valor == 1e300
    assert (got[5].IP, got[6].Email, got[6].IP) == ("1.50", "1e2", "-0.10")
    assert (got[7].LoginConf, got[7].IP) == ('a "IP": 1.50, b', "7") and (got[8].IP, got[8].Cupom) == ("[1,2]", "1.50")


def test_key_audit_shuffles_no_whole_row_of_a_sound_key(spark):
    # Made-up payments: keys of one row, repeated rows, rows that differ, and keys with NULL parts.
    keys = [*((i, 1) for i in range(200)), (5, 1), (6, 1), (6, 1), (None, 1), (None, 1), (1, None), (None, None)]
    kinds = {name: kind for name, kind in payments.PAYMENT_FIELDS}
    rows = spark.createDataFrame([(*k, "a" if i < 202 else None) for i, k in enumerate(keys)],
                                 "CodigoPagamento bigint, NumeroParcela bigint, IP string")
    rows = rows.select([F.col(c) if c in rows.columns else F.lit(None).cast(kinds[c]).alias(c) for c in payments.PAYMENT_COLUMNS])
    want = {(5, 1, 2, 1), (6, 1, 3, 2), (None, 1, 2, 1), (1, None, 1, 1), (None, None, 1, 1)}
    for buckets in (1, 7, 1 << 19):  # few buckets hold sound keys too
        found = payments.key_audit(rows, buckets).collect()
        assert len(found) == len(want) and {tuple(r) for r in found} == want
    # What is broadcast is bounded, so the join needs no threshold, and rows are filtered before they are shuffled.
    plan = payments.key_audit(rows)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin [_bucket" in plan
