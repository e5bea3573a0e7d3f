"""Generation analytics against independent DuckDB statements, plus the two CSV conventions."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest

from tessera.operators.spells import consecutive_spells
from tessera.plans import generation
from tests.oracle import assert_same, duck

CASES = {
    "readings": (generation.readings, generation.INGEST_GENERATION_READINGS_SQL),
    "plant_idle_spells": (generation.plant_idle_spells, generation.PLANT_IDLE_SPELLS_SQL),
    "daily_generation_by_subsystem": (generation.daily_generation_by_subsystem,
                                      generation.DAILY_GENERATION_BY_SUBSYSTEM_SQL),
    "world_cup_peak_day": (generation.world_cup_peak_day, generation.WORLD_CUP_PEAK_DAY_SQL),
    "time_of_day_profile": (generation.time_of_day_profile, generation.TIME_OF_DAY_PROFILE_SQL),
    "hydro_plant_extremes_by_state": (generation.hydro_plant_extremes_by_state,
                                      generation.HYDRO_PLANT_EXTREMES_BY_STATE_SQL),
    "monthly_generation_by_type": (generation.monthly_generation_by_type, generation.MONTHLY_GENERATION_BY_TYPE_SQL),
    "generation_data_gaps": (generation.generation_data_gaps, generation.GENERATION_DATA_GAPS_SQL),
    "duplicate_generation_readings": (generation.duplicate_generation_readings,
                                      generation.DUPLICATE_GENERATION_READINGS_SQL),
    "plant_peak_hour": (generation.plant_peak_hour, generation.PLANT_PEAK_HOUR_SQL),
    "rolling_7day_generation": (generation.rolling_7day_generation, generation.ROLLING_7DAY_GENERATION_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    job, sql = CASES[name]
    assert_same(job(spark, root), duck(root), sql, digits=9)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quantiles_within_rank_bound(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r["nom_usina"]: r for r in generation.approx_generation_quantiles(spark, root).collect()}
    exact = dict(duck(root).execute(generation.PLANT_VALUES_SQL).fetchall())
    assert set(got) == set(exact)
    for plant, vals in exact.items():
        n = len(vals)
        assert got[plant]["N"] == n
        for q, col in ((0.5, "P50"), (0.95, "P95")):
            est = got[plant][col]
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (plant, q, est)


def test_forecast_is_mean_of_previous_week(spark, sf001):
    out = generation.daily_generation_forecast(spark, sf001)
    daily = {(r[0], r[1]): r[2] for r in generation.daily_generation_by_subsystem(spark, sf001).collect()}
    rows = out.collect()
    assert rows
    for r in rows[:50]:
        prev = [daily[(r["Data"] - dt.timedelta(days=k), r["nom_subsistema"])]
                for k in range(1, 8) if (r["Data"] - dt.timedelta(days=k), r["nom_subsistema"]) in daily]
        assert r["PREVISAO"] == pytest.approx(sum(prev) / len(prev))
        assert r["REALIZADO"] == daily.get((r["Data"], r["nom_subsistema"]))


# Made-up readings for the test: one plant per row, ISO and local conventions of the same values.
GOLDEN = [
    ("2014-06-11 00:00:00", "SUDESTE", "MG", "HIDROELÉTRICA", "A", "4.5"),
    ("2014-06-12 00:00:00", "SUDESTE", "MG", "HIDROELÉTRICA", "A", "5.5"),
    ("2014-06-12 01:00:00", "SUDESTE", "MG", "HIDROELÉTRICA", "B", "10.0"),
    ("2014-06-13 01:00:00", "SUDESTE", "MG", "HIDROELÉTRICA", "C", "2.0"),
    ("2014-06-14 00:00:00", "SUDESTE", "MG", "HIDROELÉTRICA", "D", ""),
    ("2014-06-30 23:00:00", "SUDESTE", "SP", "HIDROELÉTRICA", "E ", "1.5"),
    ("2014-07-13 23:00:00", "SUDESTE", "SP", "HIDROELÉTRICA", "E ", "15.5"),
    ("2014-07-13 2x:00:00", "SUDESTE", "SP", "HIDROELÉTRICA", "E ", "NaN"),
]


def _write_csv(folder: str, local: bool) -> str:
    path = os.path.join(folder, "local.csv" if local else "iso.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("din_instante;extra;nom_subsistema;nom_estado;nom_tipousina;nom_usina;val_geracao\n")
        for inst, sub, st, typ, plant, val in GOLDEN:
            if local and inst[4] == "-":
                inst = f"{inst[8:10]}/{inst[5:7]}/{inst[0:4]} {inst[11:]}"
            if local:
                val = val.replace(".", ",")
            fh.write(";".join([inst, "x", sub, st, typ, plant, val]) + "\n")
    return path


def test_both_conventions_give_the_same_readings(spark):
    folder = tempfile.mkdtemp(prefix="tessera-csv-")
    iso = generation.ingest_readings(spark, _write_csv(folder, False))[0]
    local = generation.ingest_readings(spark, _write_csv(folder, True), local_convention=True)[0]
    a, b = sorted(map(tuple, iso.collect()), key=str), sorted(map(tuple, local.collect()), key=str)
    assert a == b and len(a) == 7
    assert {r[4] for r in a} == {"A", "B", "C", "D", "E "}
    ext = generation.plant_extremes_by_state(iso).collect()
    assert sorted(map(tuple, ext)) == [("MG", "A", 10.0, "C", 2.0), ("SP", "E ", 1.5, "E ", 1.5)]
    daily = {r["Data"].isoformat(): r["val_geracao"] for r in generation.world_cup_daily(iso).collect()}
    assert daily == {"2014-06-12": 15.5, "2014-06-13": 2.0, "2014-06-14": 0.0, "2014-06-30": 1.5, "2014-07-13": 15.5}
    peak = [r["Data"].isoformat() for r in generation.world_cup_daily(iso).collect() if r["is_peak"]]
    assert peak == ["2014-06-12"]
    prof = {r["Hora"]: (r["val_geracao"], r["is_peak"]) for r in generation.time_of_day_profile_of(iso).collect()}
    assert prof == {"00:00:00": (5.0, False), "01:00:00": (6.0, False), "23:00:00": (8.5, True)}


def test_records_that_cannot_be_read_are_kept_with_their_line(spark, tmp_path):
    # A made-up file with damaged records.
    good = '2014-01-01 00:00:00;SUL;RS;EOLIELÉTRICA;"A;1.5'
    bad = ["2014-01-01 00:00:00;SUL;RS;EOLIELÉTRICA;A", good + ";", good + ";x", '"2014', ";;;;;", " 2014-01-01 00:00:00;SUL;;;A;1"]
    header = "din_instante;nom_subsistema;nom_estado;nom_tipousina;nom_usina;val_geracao"
    for part in range(2):
        (tmp_path / f"{part}.csv").write_text("\n".join([header, good, *bad, header, good.replace("1.5", "1,5")]) + "\n", encoding="utf-8")
    readings, rejected = generation.ingest_readings(spark, str(tmp_path), quoted=False)
    assert sorted(str(r.val_geracao) for r in readings.collect()) == ["1.5", "1.5", "None", "None"]
    assert {r.nom_usina for r in readings.collect()} == {'"A'}
    fields, instant = [*bad[:4]], [*bad[4:], header]
    assert sorted(map(tuple, rejected.collect())) == sorted(2 * [(x, "fields") for x in fields] + 2 * [(x, "instant") for x in instant])
    (tmp_path / "none").mkdir()
    (tmp_path / "none" / "0.csv").write_text(header + "\n")
    assert [df.count() for df in generation.ingest_readings(spark, str(tmp_path / "none"))] == [0, 0]


def test_spells_join_across_blocks(spark):
    rng = random.Random(7)
    numbers = {k: {n for n in range(-40, 200) if rng.random() < 0.85} for k in ("a", "b", None)}
    rows = [(k, n) for k, own in numbers.items() for n in own] + [("a", None), ("b", min(numbers["b"]))]
    df = spark.createDataFrame(rows, "k string, n bigint")
    want = {(k, n, next(m for m in range(n, 201) if m + 1 not in own)) for k, own in numbers.items() for n in own if n - 1 not in own}
    for block in (1, 7, 64, 1024):
        got = [tuple(r) for r in consecutive_spells(df, ["k"], "n", block).collect()]
        assert len(got) == len(want) and set(got) == want
