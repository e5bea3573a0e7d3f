"""Hourly power-generation analytics.

The feed is a semicolon-separated file with a header, every field as text: the instant
(``yyyy-MM-dd HH:mm:ss``), subsystem, state, plant type, plant name and the value in MW.
Ingest parses each value on its own: a record that doesn't fit the header or whose instant does
not parse is set aside (kept with its raw text in a reject table), a value that is not a plainly
written number (empty, ``NaN``, infinities, words) becomes NULL. Names are copied exactly, trailing spaces
included.

All analytics start from the typed readings. Filters on the text columns (plant type,
subsystem, and instant ranges, whose fixed-width text sorts like time) reach the Parquet
scan. Results are bounded by the calendar or the clock (days, months, times of day) times a
handful of subsystems or plant types; the aggregations that produce them combine partially
on the map side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.parsing import (
    month_start,
    parse_day_first_instant,
    parse_iso_instant,
    time_of_day,
    to_number_or_null,
)
from tessera.operators.ranking import arg_extremes, argmax_per_group, flag_peak
from tessera.operators.spells import consecutive_spells
from tessera.session import run_dir
from tessera.sources.delimited import LINE, line_of, read_records
from tessera.sources.tables import read_table

READING_COLUMNS = ["din_instante", "nom_subsistema", "nom_estado", "nom_tipousina", "nom_usina", "val_geracao"]
WORLD_CUP = (dt.date(2014, 6, 12), dt.date(2014, 7, 13))
HYDRO = "HIDROELÉTRICA"
SOUTH_EAST = "SUDESTE"
GRID_YEAR = 2014


# ---------------------------------------------------------------------------------------
# Ingest


def readings_of(raw: DataFrame, day_first: bool = False, decimal_mark: str = ".") -> DataFrame:
    """``din_instante, nom_subsistema, nom_estado, nom_tipousina, nom_usina, val_geracao`` of the rows whose instant
    is readable."""
    instant = parse_day_first_instant("din_instante") if day_first else parse_iso_instant("din_instante")
    typed = raw.select(instant.alias("din_instante"), "nom_subsistema", "nom_estado", "nom_tipousina", "nom_usina",
                       to_number_or_null("val_geracao", decimal_mark).alias("val_geracao"))
    return typed.where(F.col("din_instante").isNotNull())


def readings(spark: SparkSession, root: str) -> DataFrame:
    return readings_of(read_table(spark, root, "geracao"))


def ingest_readings(spark: SparkSession, path: str, out: str | None = None, local_convention: bool = False,
                    quoted: bool = True, sep: str = ";") -> tuple[DataFrame, DataFrame]:
    """Reads a delimited generation file; returns the stored typed readings and the stored rejected records.

    The file has a header and any columns beside the needed ones. Instants are ISO with decimal points, or day-first
    with decimal commas in the local convention. A record is rejected, with its whole line (``REGISTRO``), if it has more
    or fewer fields than the header (``MOTIVO`` is ``fields``) or no readable instant (``instant``). Both kinds are
    written in one pass over the file, into folders of their own."""
    records = read_records(spark, path, sep, quoted)
    instant = parse_day_first_instant("din_instante") if local_convention else parse_iso_instant("din_instante")
    reason = F.when(F.col(LINE).isNotNull(), "fields").when(instant.isNull(), "instant")
    kept = {"din_instante": instant, "val_geracao": to_number_or_null("val_geracao", "," if local_convention else ".")}
    rows = records.select(*(F.when(reason.isNull(), kept.get(c, F.col(c))).alias(c) for c in READING_COLUMNS),
                          F.when(reason.isNotNull(), line_of(records, sep)).alias("REGISTRO"), reason.alias("MOTIVO"))
    path = out or f"{run_dir(spark, 'ingest_readings')}/readings"
    rows.write.mode("overwrite").partitionBy("MOTIVO").parquet(path)
    stored = spark.read.schema(rows.schema).parquet(path)
    return (stored.where(F.col("MOTIVO").isNull()).select(*READING_COLUMNS),
            stored.where(F.col("MOTIVO").isNotNull()).select("REGISTRO", "MOTIVO"))


# ---------------------------------------------------------------------------------------
# Analytics over typed readings


def daily_by_subsystem(r: DataFrame) -> DataFrame:
    return (r.groupBy(F.to_date("din_instante").alias("Data"), "nom_subsistema")
            .agg(F.coalesce(F.sum("val_geracao"), F.lit(0.0)).alias("val_geracao")))


def world_cup_daily(r: DataFrame, start: dt.date = WORLD_CUP[0], end: dt.date = WORLD_CUP[1]) -> DataFrame:
    day = F.to_date("din_instante")
    daily = (r.where(day.between(F.lit(start), F.lit(end)))
             .groupBy(day.alias("Data")).agg(F.coalesce(F.sum("val_geracao"), F.lit(0.0)).alias("val_geracao")))
    return flag_peak(daily, "Data", "val_geracao")


def time_of_day_profile_of(r: DataFrame) -> DataFrame:
    profile = r.groupBy(time_of_day("din_instante").alias("Hora")).agg(F.avg("val_geracao").alias("val_geracao"))
    return flag_peak(profile, "Hora", "val_geracao")


def plant_extremes_by_state(r: DataFrame, plant_type: str = HYDRO, subsystem: str = SOUTH_EAST,
                            month: int = 6) -> DataFrame:
    kept = r.where((F.col("nom_tipousina") == plant_type) & (F.col("nom_subsistema") == subsystem)
                   & (F.month("din_instante") == month) & F.col("val_geracao").isNotNull())
    totals = kept.groupBy("nom_estado", "nom_usina").agg(F.sum("val_geracao").alias("val_geracao"))
    return arg_extremes(totals, ["nom_estado"], "nom_usina", "val_geracao", "maior", "menor")


def monthly_by_type(r: DataFrame) -> DataFrame:
    return r.groupBy(month_start("din_instante").alias("MES"), "nom_tipousina").agg(
        F.coalesce(F.sum("val_geracao"), F.lit(0.0)).alias("TOTAL"),
        F.count("val_geracao").alias("LEITURAS"),
        F.count_distinct("nom_usina").alias("USINAS"))


def data_gaps(r: DataFrame, year: int = GRID_YEAR) -> DataFrame:
    """Per plant, hours of the year's hourly grid with a value, with only empty values, and with
    no reading. The grid is never materialised: the absent hours are the grid size minus the
    hours seen."""
    start, end = dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)
    grid_hours = int((end - start).total_seconds() // 3600)
    ts = F.col("din_instante")
    # Parsed instants carry whole seconds, so an on-the-hour instant has minute and second 0.
    on_grid = r.where((F.year(ts) == year) & (F.minute(ts) == 0) & (F.second(ts) == 0))
    per_hour = on_grid.groupBy("nom_usina", "din_instante").agg(
        F.max(F.col("val_geracao").isNotNull()).alias("has_value"))
    per_plant = per_hour.groupBy("nom_usina").agg(
        F.count(F.when(F.col("has_value"), 1)).alias("COM_VALOR"),
        F.count(F.when(~F.col("has_value"), 1)).alias("SO_NULOS"))
    plants = r.select("nom_usina").distinct()
    return (plants.join(per_plant, "nom_usina", "left")
            .select("nom_usina",
                    F.coalesce("COM_VALOR", F.lit(0)).alias("COM_VALOR"),
                    F.coalesce("SO_NULOS", F.lit(0)).alias("SO_NULOS"))
            .withColumn("AUSENTES", F.lit(grid_hours) - F.col("COM_VALOR") - F.col("SO_NULOS")))


def idle_spells(r: DataFrame) -> DataFrame:
    """``nom_usina, INICIO, FIM, HORAS``: every unbroken spell of hours in which a plant reported no output.

    An hour is idle if its readings hold at least one value and none above 0. An hour without any value ends a
    spell, and readings off the hour are ignored. Repeated and late readings are settled per plant and hour first."""
    ts = F.col("din_instante")
    hour = F.datediff(F.to_date(ts), F.lit(dt.date(1970, 1, 1))).cast("bigint") * 24 + F.hour(ts)
    idle = (r.where((F.minute(ts) == 0) & (F.second(ts) == 0))
            .groupBy("nom_usina", hour.alias("hora")).agg(F.max("val_geracao").alias("most")).where(F.col("most") <= 0))

    def instant(number: str) -> F.Column:
        return F.expr(f"timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(int({number} div 24), int({number} % 24))")

    return consecutive_spells(idle, ["nom_usina"], "hora").select(
        "nom_usina", instant("first").alias("INICIO"), instant("last").alias("FIM"), (F.col("last") - F.col("first") + 1).alias("HORAS"))


def duplicate_readings_of(r: DataFrame) -> DataFrame:
    return (r.groupBy("nom_usina", "din_instante")
            .agg(F.count(F.lit(1)).alias("LINHAS"), F.count_distinct("val_geracao").alias("VALORES"))
            .where(F.col("LINHAS") > 1)
            .withColumn("CONFLITO", F.col("VALORES") > 1))


def plant_peak_hour_of(r: DataFrame) -> DataFrame:
    means = r.groupBy("nom_usina", time_of_day("din_instante").alias("HORA")).agg(
        F.avg("val_geracao").alias("MEDIA"))
    return argmax_per_group(means, ["nom_usina"], "HORA", "MEDIA")


def rolling_7day_of(r: DataFrame, days: int = 7) -> DataFrame:
    """Daily totals with the sum of the trailing ``days`` calendar days (missing days count 0).

    The window runs over one subsystem's daily rows, a calendar-bounded list."""
    daily = daily_by_subsystem(r)
    day_number = F.datediff(F.col("Data"), F.lit(dt.date(1970, 1, 1)))
    w = Window.partitionBy("nom_subsistema").orderBy(day_number).rangeBetween(-(days - 1), 0)
    return daily.withColumn("TOTAL_7D", F.sum("val_geracao").over(w))


def quantiles_per_plant(r: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per plant: exact count of values, approximate median and 95th percentile.

    ``percentile_approx`` keeps a mergeable quantile sketch per group; ``accuracy`` bounds
    the rank error by ``N / accuracy`` and every estimate is one of the group's own values."""
    return (r.where(F.col("val_geracao").isNotNull()).groupBy("nom_usina")
            .agg(F.count(F.lit(1)).alias("N"),
                 F.percentile_approx("val_geracao", [0.5, 0.95], accuracy).alias("_q"))
            .select("nom_usina", "N", F.col("_q")[0].alias("P50"), F.col("_q")[1].alias("P95")))


def next_day_forecast(r: DataFrame, days: int = 7) -> DataFrame:
    """One-step-ahead daily forecast per subsystem: the forecast for a day is the mean of the
    subsystem's daily totals over the ``days`` calendar days before it that have readings.

    One row per subsystem and target day, from the day after the first reading through the day
    after the last: ``nom_subsistema, Data, PREVISAO, REALIZADO`` (``REALIZADO`` NULL when the
    day has no readings, as for the final, truly ahead forecast). Keeping the realised value
    beside each forecast lets the model be back-tested with the same table."""
    daily = daily_by_subsystem(r)
    day_number = F.datediff(F.col("Data"), F.lit(dt.date(1970, 1, 1)))
    w = Window.partitionBy("nom_subsistema").orderBy(day_number).rangeBetween(-(days - 1), 0)
    forecasts = daily.select("nom_subsistema", F.date_add("Data", 1).alias("Data"),
                             F.avg("val_geracao").over(w).alias("PREVISAO"))
    actual = daily.select("nom_subsistema", "Data", F.col("val_geracao").alias("REALIZADO"))
    # Days inside the history that had no readings (and no reading the day before) still get
    # no forecast row; the model only speaks for days after an observed day.
    return forecasts.join(actual, ["nom_subsistema", "Data"], "left").select(
        "nom_subsistema", "Data", "PREVISAO", "REALIZADO")


# ---------------------------------------------------------------------------------------
# Runners


def daily_generation_by_subsystem(spark: SparkSession, root: str) -> DataFrame:
    return daily_by_subsystem(readings(spark, root)).select("Data", "nom_subsistema", "val_geracao")


def world_cup_peak_day(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "geracao")
    start, end = WORLD_CUP
    # The instant text is fixed-width ISO, so a text range is a superset of the date range that
    # the Parquet reader can use to skip row groups; the exact test follows on the parsed value.
    raw = raw.where((F.col("din_instante") >= F.lit(start.isoformat()))
                    & (F.col("din_instante") < F.lit((end + dt.timedelta(days=1)).isoformat())))
    return world_cup_daily(readings_of(raw), start, end).select("Data", "val_geracao", "is_peak")


def time_of_day_profile(spark: SparkSession, root: str) -> DataFrame:
    return time_of_day_profile_of(readings(spark, root)).select("Hora", "val_geracao", "is_peak")


def hydro_plant_extremes_by_state(spark: SparkSession, root: str) -> DataFrame:
    return plant_extremes_by_state(readings(spark, root))


def monthly_generation_by_type(spark: SparkSession, root: str) -> DataFrame:
    return monthly_by_type(readings(spark, root))


def generation_data_gaps(spark: SparkSession, root: str) -> DataFrame:
    return data_gaps(readings(spark, root)).select("nom_usina", "COM_VALOR", "SO_NULOS", "AUSENTES")


def duplicate_generation_readings(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_readings_of(readings(spark, root))


def plant_idle_spells(spark: SparkSession, root: str) -> DataFrame:
    return idle_spells(readings(spark, root))


def plant_peak_hour(spark: SparkSession, root: str) -> DataFrame:
    return plant_peak_hour_of(readings(spark, root))


def rolling_7day_generation(spark: SparkSession, root: str) -> DataFrame:
    return rolling_7day_of(readings(spark, root))


def approx_generation_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return quantiles_per_plant(readings(spark, root))


def daily_generation_forecast(spark: SparkSession, root: str) -> DataFrame:
    return next_day_forecast(readings(spark, root))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables registered as views under their own names).

READINGS_SQL = r"""
SELECT CASE WHEN regexp_full_match(din_instante, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(din_instante, '%Y-%m-%d %H:%M:%S') END AS din_instante,
       nom_subsistema, nom_estado, nom_tipousina, nom_usina,
       CASE WHEN regexp_full_match(trim(val_geracao, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN try_cast(trim(val_geracao, ' ') AS DOUBLE) END AS val_geracao
FROM geracao
"""

_R = f"r AS (SELECT * FROM ({READINGS_SQL}) WHERE din_instante IS NOT NULL)"

INGEST_GENERATION_READINGS_SQL = f"WITH {_R} SELECT * FROM r"

DAILY_GENERATION_BY_SUBSYSTEM_SQL = f"""
WITH {_R}
SELECT CAST(din_instante AS DATE) AS Data, nom_subsistema, coalesce(sum(val_geracao), 0) AS val_geracao
FROM r GROUP BY 1, 2
"""

WORLD_CUP_PEAK_DAY_SQL = f"""
WITH {_R},
d AS (SELECT CAST(din_instante AS DATE) AS Data, coalesce(sum(val_geracao), 0) AS val_geracao FROM r
      WHERE CAST(din_instante AS DATE) BETWEEN DATE '2014-06-12' AND DATE '2014-07-13' GROUP BY 1)
SELECT Data, val_geracao, row_number() OVER (ORDER BY val_geracao DESC, Data) = 1 AS is_peak FROM d
"""

TIME_OF_DAY_PROFILE_SQL = f"""
WITH {_R},
p AS (SELECT strftime(din_instante, '%H:%M:%S') AS Hora, avg(val_geracao) AS val_geracao FROM r GROUP BY 1)
SELECT Hora, val_geracao,
       coalesce(row_number() OVER (ORDER BY val_geracao DESC NULLS LAST, Hora) = 1 AND val_geracao IS NOT NULL,
                false) AS is_peak
FROM p
"""

HYDRO_PLANT_EXTREMES_BY_STATE_SQL = f"""
WITH {_R},
t AS (SELECT nom_estado, nom_usina, sum(val_geracao) AS v FROM r
      WHERE nom_tipousina = 'HIDROELÉTRICA' AND nom_subsistema = 'SUDESTE' AND month(din_instante) = 6
        AND val_geracao IS NOT NULL GROUP BY 1, 2),
hi AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY nom_estado ORDER BY v DESC, nom_usina) AS rn FROM t)
       WHERE rn = 1),
lo AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY nom_estado ORDER BY v, nom_usina) AS rn FROM t)
       WHERE rn = 1)
SELECT hi.nom_estado, hi.nom_usina AS nom_usina_maior, hi.v AS val_geracao_maior,
       lo.nom_usina AS nom_usina_menor, lo.v AS val_geracao_menor
FROM hi JOIN lo ON lo.nom_estado = hi.nom_estado
"""

MONTHLY_GENERATION_BY_TYPE_SQL = f"""
WITH {_R}
SELECT CAST(date_trunc('month', din_instante) AS DATE) AS MES, nom_tipousina,
       coalesce(sum(val_geracao), 0) AS TOTAL, count(val_geracao) AS LEITURAS, count(DISTINCT nom_usina) AS USINAS
FROM r GROUP BY 1, 2
"""

GENERATION_DATA_GAPS_SQL = f"""
WITH {_R},
h AS (SELECT nom_usina, din_instante, bool_or(val_geracao IS NOT NULL) AS has_value FROM r
      WHERE year(din_instante) = 2014 AND date_trunc('hour', din_instante) = din_instante GROUP BY 1, 2),
p AS (SELECT nom_usina, count(*) FILTER (WHERE has_value) AS c, count(*) FILTER (WHERE NOT has_value) AS s
      FROM h GROUP BY 1)
SELECT u.nom_usina, coalesce(p.c, 0) AS COM_VALOR, coalesce(p.s, 0) AS SO_NULOS,
       8760 - coalesce(p.c, 0) - coalesce(p.s, 0) AS AUSENTES
FROM (SELECT DISTINCT nom_usina FROM r) u LEFT JOIN p ON p.nom_usina = u.nom_usina
"""

DUPLICATE_GENERATION_READINGS_SQL = f"""
WITH {_R}
SELECT nom_usina, din_instante, count(*) AS LINHAS, count(DISTINCT val_geracao) AS VALORES,
       count(DISTINCT val_geracao) > 1 AS CONFLITO
FROM r GROUP BY 1, 2 HAVING count(*) > 1
"""

PLANT_IDLE_SPELLS_SQL = f"""
WITH {_R},
h AS (SELECT nom_usina, din_instante FROM r WHERE date_trunc('hour', din_instante) = din_instante
      GROUP BY 1, 2 HAVING max(val_geracao) <= 0),
g AS (SELECT *, din_instante - to_hours(row_number() OVER (PARTITION BY nom_usina ORDER BY din_instante)) AS spell FROM h)
SELECT nom_usina, min(din_instante) AS INICIO, max(din_instante) AS FIM, count(*) AS HORAS FROM g GROUP BY nom_usina, spell
"""

PLANT_PEAK_HOUR_SQL = f"""
WITH {_R},
m AS (SELECT nom_usina, strftime(din_instante, '%H:%M:%S') AS HORA, avg(val_geracao) AS MEDIA FROM r
      GROUP BY 1, 2)
SELECT nom_usina, HORA, MEDIA FROM (
  SELECT *, row_number() OVER (PARTITION BY nom_usina ORDER BY MEDIA DESC, HORA) AS rn FROM m
  WHERE MEDIA IS NOT NULL) WHERE rn = 1
"""

ROLLING_7DAY_GENERATION_SQL = f"""
WITH {_R},
d AS (SELECT CAST(din_instante AS DATE) AS Data, nom_subsistema, coalesce(sum(val_geracao), 0) AS val_geracao
      FROM r GROUP BY 1, 2)
SELECT a.Data, a.nom_subsistema, a.val_geracao,
       (SELECT sum(b.val_geracao) FROM d b WHERE b.nom_subsistema = a.nom_subsistema
          AND b.Data BETWEEN a.Data - 6 AND a.Data) AS TOTAL_7D
FROM d a
"""

# Exact per-plant counts and sorted values; the approximate job is checked against the
# rank-error bound the job promises with these.
PLANT_VALUES_SQL = f"""
WITH {_R}
SELECT nom_usina, list(val_geracao ORDER BY val_geracao) AS vals FROM r
WHERE val_geracao IS NOT NULL GROUP BY 1
"""
