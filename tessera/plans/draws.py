"""Hot-numbers analytics over lottery draws.

Inputs are the raw ``resultados`` (one row per published result text), ``concursos`` (one
row per contest, with its game and draw time) and ``loterias`` (the twelve games).

The trailing window keeps contests whose draw *date* is at most ``days`` calendar days
before the as-of date, plus every later contest (scheduled draws included); contests
without a date drop out. Every job here is written for a set of as-of dates at once: a
contest is tagged with each as-of date whose window holds it (``AS_OF``), and all counts
group by that tag. A daily run is the one-date case; a backfill over a month is the same
plan with a longer date list, computed in one pass instead of one job per day.

Plan shape: the window filter is a plain range on ``DataSorteio`` and reaches the Parquet
scan; results join contests on ``CodigoConcurso`` (Spark's adaptive execution broadcasts the
filtered contests when their runtime size is small, and shuffles otherwise); token counts
are partially aggregated before the single exchange; ``loterias`` is a fixed twelve-row
dimension and is broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.parsing import day_start_ntz, month_start
from tessera.functions.text import count_symbol
from tessera.operators.ranking import top_k_per_group
from tessera.operators.tokens import explode_tokens, is_even_number, is_odd_number, token_pairs
from tessera.session import run_dir
from tessera.sources.sinks import replace_partitions, replace_table
from tessera.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2024, 12, 31)
WINDOW_DAYS = 30
# Games left out of the number counts: 5 (lottery-ticket game), 6 (14-match sports game),
# 7 (score game).
EXCLUDED_GAMES = (5, 6, 7)
SPORTS_GAME = 6
SPORTS_SLOTS = 14
# Report lines for the overall, even and odd leaders.
LEADER_CLASSES = ((13, "TT_MAIS"), (14, "TT_PAR"), (15, "TT_IMPAR"))


def _date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def contests_in_window(contests: DataFrame, start, end=None, days: int = WINDOW_DAYS) -> DataFrame:
    """Contests tagged with every as-of date in ``[start, end]`` whose trailing window holds them.

    A contest drawn on date ``x`` belongs to the window of as-of date ``d`` when
    ``x >= d - days``, i.e. for ``d`` from ``start`` to ``min(end, x + days)``. The fan-out per
    contest is bounded by the length of the date range, a parameter.
    """
    start, end = _date(start), _date(end if end is not None else start)
    lowest = start - dt.timedelta(days=days)
    x = F.to_date(F.col("DataSorteio"))
    last = F.least(F.lit(end), F.date_add(x, days))
    return (
        contests.where(F.col("DataSorteio") >= day_start_ntz(lowest))
        .select("CodigoConcurso", "CodigoLoteria", "DataSorteio",
                F.explode(F.sequence(F.lit(start), last)).alias("AS_OF"))
    )


def as_of_dates(spark: SparkSession, start, end=None) -> DataFrame:
    start, end = _date(start), _date(end if end is not None else start)
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("AS_OF"))


def token_counts(results: DataFrame, windowed: DataFrame, lotteries: DataFrame,
                 excluded=EXCLUDED_GAMES) -> DataFrame:
    """``AS_OF, LOTERIA, CODIGOLOTERIA, RESULTADO, FREQ`` from windowed contests."""
    counted = windowed.where(~F.col("CodigoLoteria").isin(*excluded))
    rows = results.select("CodigoConcurso", "Resultado").join(counted, "CodigoConcurso")
    tokens = explode_tokens(rows.select("AS_OF", "CodigoLoteria", "Resultado"), "Resultado")
    freq = tokens.groupBy("AS_OF", "CodigoLoteria", "RESULTADO").agg(F.count(F.lit(1)).alias("FREQ"))
    return _with_games(freq, lotteries)


def token_counts_by_day(results: DataFrame, contests: DataFrame, lotteries: DataFrame, start, end,
                        excluded=EXCLUDED_GAMES) -> DataFrame:
    """``token_counts`` for every as-of day of a range. Tokens are counted per draw day first, and only these
    counts are repeated for the days whose windows hold them."""
    start, end = _date(start), _date(end)
    dated = (contests.where(~F.col("CodigoLoteria").isin(*excluded))
             .where(F.col("DataSorteio") >= day_start_ntz(start - dt.timedelta(days=WINDOW_DAYS)))
             .select("CodigoConcurso", "CodigoLoteria", F.to_date("DataSorteio").alias("DIA")))
    rows = results.select("CodigoConcurso", "Resultado").join(dated, "CodigoConcurso")
    per_day = (explode_tokens(rows.select("CodigoLoteria", "DIA", "Resultado"), "Resultado")
               .groupBy("CodigoLoteria", "DIA", "RESULTADO").agg(F.count(F.lit(1)).alias("FREQ")))
    days = F.sequence(F.lit(start), F.least(F.lit(end), F.date_add("DIA", WINDOW_DAYS)))
    freq = (per_day.select("CodigoLoteria", "RESULTADO", "FREQ", F.explode(days).alias("AS_OF"))
            .groupBy("AS_OF", "CodigoLoteria", "RESULTADO").agg(F.sum("FREQ").alias("FREQ")))
    return _with_games(freq, lotteries)


def _with_games(freq: DataFrame, lotteries: DataFrame) -> DataFrame:
    games = F.broadcast(lotteries.select("CodigoLoteria", "Nickname"))
    return freq.join(games, "CodigoLoteria").select(
        "AS_OF", F.col("Nickname").alias("LOTERIA"), F.col("CodigoLoteria").alias("CODIGOLOTERIA"),
        "RESULTADO", "FREQ")


def top_tokens(freq: DataFrame, k: int = 3, sep: str = " - ") -> DataFrame:
    """Per game code, its ``k`` most frequent tokens joined by ``sep``, most frequent first.

    Ranking is per nickname (two codes sharing a nickname share the ``k`` slots); ties go to
    the smaller token in binary order, then the smaller code.
    """
    order = [F.col("FREQ").desc(), F.col("RESULTADO").asc(), F.col("CODIGOLOTERIA").asc()]
    kept = top_k_per_group(freq, ["AS_OF", "LOTERIA"], order, k)
    listed = kept.groupBy("AS_OF", "CODIGOLOTERIA", "LOTERIA").agg(
        F.array_sort(F.collect_list(F.struct("rn", "RESULTADO"))).alias("_t"))
    return listed.select("AS_OF", "CODIGOLOTERIA", "LOTERIA",
                         F.array_join(F.transform("_t", lambda t: t["RESULTADO"]), sep).alias("DEZENAS"))


def token_leaders_of(freq: DataFrame) -> DataFrame:
    """``AS_OF, CODIGO, LOTERIA, DEZENAS, TOTAL``: the most drawn token overall, among even
    numbers and among odd numbers; ties go to the smallest token. An empty class has no row."""
    totals = freq.groupBy("AS_OF", "RESULTADO").agg(F.sum("FREQ").alias("TOTAL"))
    tok = F.col("RESULTADO")
    classes = F.filter(
        F.array(
            F.lit(LEADER_CLASSES[0][0]),
            F.when(is_even_number(tok), F.lit(LEADER_CLASSES[1][0])),
            F.when(is_odd_number(tok), F.lit(LEADER_CLASSES[2][0])),
        ),
        lambda c: c.isNotNull(),
    )
    tagged = totals.select("AS_OF", "RESULTADO", "TOTAL", F.explode(classes).alias("CODIGO"))
    best = F.min_by(F.struct("RESULTADO", "TOTAL"), F.struct(-F.col("TOTAL"), F.col("RESULTADO")))
    names = F.create_map(*[x for code, name in LEADER_CLASSES for x in (F.lit(code), F.lit(name))])
    return (tagged.groupBy("AS_OF", "CODIGO").agg(best.alias("_b"))
            .select("AS_OF", F.col("CODIGO").cast("bigint").alias("CODIGO"),
                    names[F.col("CODIGO")].alias("LOTERIA"),
                    F.col("_b.RESULTADO").alias("DEZENAS"), F.col("_b.TOTAL").alias("TOTAL")))


def outcome_sentences(results: DataFrame, windowed: DataFrame, days: DataFrame,
                      game: int = SPORTS_GAME, slots: int = SPORTS_SLOTS) -> DataFrame:
    """``AS_OF, CODIGO, LOTERIA, DEZENAS``: one sentence per as-of date with the mean shares of
    home wins (symbol 4), draws (remainder) and away wins (symbol 1) over the window.
    With no qualifying result the sentence is NULL."""
    rows = (results.select("CodigoConcurso", "Resultado")
            .join(windowed.where(F.col("CodigoLoteria") == game).select("CodigoConcurso", "AS_OF"),
                  "CodigoConcurso"))
    sums = rows.groupBy("AS_OF").agg(
        F.sum(count_symbol("Resultado", "4")).alias("s4"),
        F.sum(count_symbol("Resultado", "1")).alias("s1"),
        F.count("Resultado").alias("n"))
    per_day = days.join(sums, "AS_OF", "left")
    # 100 * avg(c) / slots, in cents, is 10000 * s / (slots * n). Rounding it half up with
    # integer division keeps it exact: a floating mean of 32.145 could print as 32.14.
    h_cents = F.expr(f"(20000 * s4 + {slots} * n) div (2 * {slots} * n)")
    a_cents = F.expr(f"(20000 * s1 + {slots} * n) div (2 * {slots} * n)")

    def dec(cents: Column) -> Column:
        return (cents.cast("decimal(20,0)") / F.lit(100)).cast("decimal(20,2)")

    h, a = dec(h_cents), dec(a_cents)
    d = (F.lit(100).cast("decimal(20,2)") - h - a).cast("decimal(20,2)")
    sentence = F.when(F.col("n") > 0, F.concat(
        F.lit("Time 1: "), h.cast("string"), F.lit("% / Empate: "), d.cast("string"),
        F.lit("% / Time 2: "), a.cast("string"), F.lit("%.")))
    return per_day.select("AS_OF", F.lit(game).cast("bigint").alias("CODIGO"),
                          F.lit("LT").alias("LOTERIA"), sentence.alias("DEZENAS"))


def hot_numbers_report(freq: DataFrame, results: DataFrame, windowed: DataFrame, days: DataFrame) -> DataFrame:
    """``AS_OF, CODIGOLOTERIA, LOTERIA, DEZENAS``: top tokens per game, the three leaders and
    the sports sentence, stacked. Nothing is de-duplicated."""
    top = top_tokens(freq).select("AS_OF", "CODIGOLOTERIA", "LOTERIA", "DEZENAS")
    leaders = token_leaders_of(freq).select("AS_OF", F.col("CODIGO").alias("CODIGOLOTERIA"), "LOTERIA", "DEZENAS")
    sports = outcome_sentences(results, windowed, days).select(
        "AS_OF", F.col("CODIGO").alias("CODIGOLOTERIA"), "LOTERIA", "DEZENAS")
    return top.unionByName(leaders).unionByName(sports)


def backtest(results: DataFrame, contests: DataFrame, lotteries: DataFrame, days: int = WINDOW_DAYS, hot: int = 3,
             excluded=EXCLUDED_GAMES) -> DataFrame:
    """How often the ``hot`` most frequent tokens of the ``days`` before a draw come up in it, per game, against the
    share of all the window's tokens that do.

    Tokens are counted per game and draw day, and only these counts are carried to the later draw days whose windows
    hold them; contests of one day share a window. A game's draw days are few, so its counts grow with time, not with
    the number of results. Contests whose window holds fewer than ``hot`` tokens are not tested."""
    dated = (contests.where(F.col("DataSorteio").isNotNull() & ~F.col("CodigoLoteria").isin(*excluded))
             .join(F.broadcast(lotteries.select("CodigoLoteria").distinct()), "CodigoLoteria")
             .select("CodigoConcurso", "CodigoLoteria", F.to_date("DataSorteio").alias("DIA")))
    drawn = explode_tokens(results.select("CodigoConcurso", "Resultado").join(dated, "CodigoConcurso"), "Resultado")
    own = drawn.groupBy("CodigoLoteria", "DIA", "CodigoConcurso", "RESULTADO").agg(F.count(F.lit(1)).alias("FREQ"))
    per_day = own.groupBy("CodigoLoteria", "DIA", "RESULTADO").agg(F.sum("FREQ").alias("FREQ"))
    later = F.sequence(F.date_add("DIA", 1), F.date_add("DIA", days))
    draw_days = per_day.select("CodigoLoteria", "DIA").distinct()
    windows = (per_day.select("CodigoLoteria", "RESULTADO", "FREQ", F.explode(later).alias("DIA"))
               .join(draw_days, ["CodigoLoteria", "DIA"], "left_semi")
               .groupBy("CodigoLoteria", "DIA", "RESULTADO").agg(F.sum("FREQ").alias("FREQ")))
    of_day = Window.partitionBy("CodigoLoteria", "DIA")
    ranked = windows.select("CodigoLoteria", "DIA", "RESULTADO", F.count(F.lit(1)).over(of_day).alias("tokens"),
                            F.row_number().over(of_day.orderBy(F.col("FREQ").desc(), "RESULTADO")).alias("rank")).where(F.col("tokens") >= hot)
    tested = own.select("CodigoLoteria", "DIA", "CodigoConcurso").distinct().join(
        ranked.where(F.col("rank") == 1).select("CodigoLoteria", "DIA", "tokens"), ["CodigoLoteria", "DIA"])
    found = (own.join(ranked, ["CodigoLoteria", "DIA", "RESULTADO"]).groupBy("CodigoLoteria", "CodigoConcurso")
             .agg(F.count(F.when(F.col("rank") <= hot, 1)).alias("hits"), F.count(F.lit(1)).alias("present")))
    per_contest = tested.join(found, ["CodigoLoteria", "CodigoConcurso"], "left").na.fill(0, ["hits", "present"])
    return per_contest.groupBy(F.col("CodigoLoteria").alias("CODIGOLOTERIA")).agg(
        F.count(F.lit(1)).alias("SORTEIOS"), F.sum("hits").alias("ACERTOS"),
        (F.sum("hits") / (hot * F.count(F.lit(1)))).alias("TAXA"), F.avg(F.col("present") / F.col("tokens")).alias("TAXA_BASE"))


# ---------------------------------------------------------------------------------------
# Runners: read the raw tables from a folder and return one job's result.


def _inputs(spark: SparkSession, root: str):
    return (read_table(spark, root, "resultados"), read_table(spark, root, "concursos"),
            read_table(spark, root, "loterias"))


def token_frequency(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Token counts per game over the trailing window, stored as a table replaced on every run."""
    results, contests, lotteries = _inputs(spark, root)
    freq = token_counts(results, contests_in_window(contests, as_of), lotteries).drop("AS_OF")
    path = out or f"{run_dir(spark, 'token_frequency')}/token_frequency"
    return replace_table(freq, path)


def top_tokens_per_lottery(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    results, contests, lotteries = _inputs(spark, root)
    freq = token_counts(results, contests_in_window(contests, as_of), lotteries)
    return top_tokens(freq).drop("AS_OF")


def token_leaders(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    results, contests, lotteries = _inputs(spark, root)
    freq = token_counts(results, contests_in_window(contests, as_of), lotteries)
    return token_leaders_of(freq).drop("AS_OF")


def sports_outcome_shares(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    results, contests, _ = _inputs(spark, root)
    return outcome_sentences(results, contests_in_window(contests, as_of), as_of_dates(spark, as_of)).drop("AS_OF")


def sports_outcome_by_match(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                            game: int = SPORTS_GAME, slots: int = SPORTS_SLOTS) -> DataFrame:
    """Per match slot, the percentage of home wins, draws and away wins over the window.

    Only results made of exactly ``slots`` symbols 4, 2 or 1 count. All slots are counted in
    one aggregate (3 x 14 counters) and unpivoted afterwards, so the rows are read once.
    """
    results, contests, _ = _inputs(spark, root)
    windowed = contests_in_window(contests, as_of).where(F.col("CodigoLoteria") == game)
    rows = (results.select("CodigoConcurso", "Resultado")
            .join(windowed.select("CodigoConcurso"), "CodigoConcurso")
            .where(F.col("Resultado").rlike(f"^[421]{{{slots}}}\\z")))
    aggs = [F.count(F.lit(1)).alias("JOGOS")]
    for i in range(1, slots + 1):
        sym = F.substring("Resultado", i, 1)
        for s in ("4", "2", "1"):
            aggs.append(F.count(F.when(sym == s, 1)).alias(f"c{s}_{i}"))
    counts = rows.agg(*aggs)
    per_slot = F.array(*[
        F.struct(F.lit(i).alias("SLOT"), F.col(f"c4_{i}").alias("h"), F.col(f"c2_{i}").alias("d"),
                 F.col(f"c1_{i}").alias("a"))
        for i in range(1, slots + 1)])
    j = F.col("JOGOS")
    return (counts.where(j > 0).select("JOGOS", F.inline(per_slot))
            .select("SLOT", "JOGOS",
                    (F.lit(100.0) * F.col("h") / j).alias("HOME"),
                    (F.lit(100.0) * F.col("d") / j).alias("DRAW"),
                    (F.lit(100.0) * F.col("a") / j).alias("AWAY")))


def hot_numbers_refresh(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """The scheduled refresh: replace the stored token-frequency table, then build the report
    from that stored table and replace the stored report. Returns the report ordered by code."""
    base = out or run_dir(spark, "hot_numbers_refresh")
    results, contests, lotteries = _inputs(spark, root)
    windowed = contests_in_window(contests, as_of)
    stored_freq = replace_table(token_counts(results, windowed, lotteries).drop("AS_OF"),
                                f"{base}/token_frequency")
    freq = stored_freq.withColumn("AS_OF", F.lit(_date(as_of)))
    report = hot_numbers_report(freq, results, windowed, as_of_dates(spark, as_of)).drop("AS_OF")
    stored = replace_table(report, f"{base}/report")
    return stored.orderBy("CODIGOLOTERIA", "LOTERIA")


def hot_numbers_backfill(spark: SparkSession, root: str, start=dt.date(2024, 12, 1), end=dt.date(2024, 12, 31),
                         out: str | None = None) -> DataFrame:
    """The report as each day's run in ``[start, end]`` would have produced it, every day computed
    from the whole input. Written partitioned by ``AS_OF``; a rerun replaces only its dates."""
    path = out or f"{run_dir(spark, 'hot_numbers_backfill')}/report"
    results, contests, lotteries = _inputs(spark, root)
    windowed = contests_in_window(contests, start, end)
    freq = token_counts_by_day(results, contests, lotteries, start, end)
    report = hot_numbers_report(freq, results, windowed, as_of_dates(spark, start, end))
    stored = replace_partitions(report, path, ["AS_OF"])
    return stored.where(F.col("AS_OF").between(F.lit(_date(start)), F.lit(_date(end)))).select(
        "AS_OF", "CODIGOLOTERIA", "LOTERIA", "DEZENAS")


def hot_numbers_backtest(spark: SparkSession, root: str) -> DataFrame:
    return backtest(*_inputs(spark, root))


def token_frequency_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Token counts per game and calendar month of the draw, over the whole history."""
    results, contests, lotteries = _inputs(spark, root)
    kept = (contests.where(F.col("DataSorteio").isNotNull() & ~F.col("CodigoLoteria").isin(*EXCLUDED_GAMES))
            .join(F.broadcast(lotteries.select("CodigoLoteria")), "CodigoLoteria")
            .select("CodigoConcurso", "CodigoLoteria", month_start("DataSorteio").alias("MES")))
    rows = results.select("CodigoConcurso", "Resultado").join(kept, "CodigoConcurso")
    tokens = explode_tokens(rows.select("CodigoLoteria", "MES", "Resultado"), "Resultado")
    return (tokens.groupBy("CodigoLoteria", "MES", "RESULTADO").agg(F.count(F.lit(1)).alias("FREQ"))
            .select(F.col("CodigoLoteria").alias("CODIGOLOTERIA"), "MES", "RESULTADO", "FREQ"))


def _before_or_on(ts: str, as_of) -> Column:
    return F.col(ts) < day_start_ntz(_date(as_of) + dt.timedelta(days=1))


def contests_missing_results(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Contests drawn on or before the as-of date with no usable (non-blank) result."""
    results, contests, _ = _inputs(spark, root)
    usable = results.where(F.trim("Resultado") != "").select("CodigoConcurso")
    drawn = contests.where(_before_or_on("DataSorteio", as_of))
    return drawn.join(usable, "CodigoConcurso", "left_anti").select(
        "CodigoConcurso", "CodigoLoteria", "NumeroConcurso", "DataSorteio")


def overdue_tokens(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per game and token: its last draw, and how many of the game's later draws passed without it.

    The considered contests are exactly those that appear in the join of results to the drawn
    contests, so one join feeds both the tokens and the draw calendar. "Later draws" is a
    prefix count over each game's draw times, done in two levels so no task holds a whole
    game: a running count over the game's *days* (a calendar-bounded list), plus the draws of
    the token's last day that come after its last draw (the few draws of one day, kept as a
    list per game and day).
    """
    results, contests, lotteries = _inputs(spark, root)
    drawn = (contests.where(_before_or_on("DataSorteio", as_of) & ~F.col("CodigoLoteria").isin(*EXCLUDED_GAMES))
             .join(F.broadcast(lotteries.select("CodigoLoteria")), "CodigoLoteria")
             .select("CodigoConcurso", "CodigoLoteria", "DataSorteio"))
    rows = results.select("CodigoConcurso", "Resultado").join(drawn, "CodigoConcurso")
    draws_at = (rows.select("CodigoLoteria", "CodigoConcurso", "DataSorteio").distinct()
                .groupBy("CodigoLoteria", "DataSorteio").agg(F.count(F.lit(1)).alias("n")))
    per_day = (draws_at.groupBy("CodigoLoteria", F.to_date("DataSorteio").alias("dia"))
               .agg(F.sum("n").alias("n_day"), F.collect_list(F.struct("DataSorteio", "n")).alias("draws")))
    per_day = per_day.withColumn(
        "after_day",
        F.coalesce(F.sum("n_day").over(Window.partitionBy("CodigoLoteria").orderBy("dia")
                                       .rowsBetween(1, Window.unboundedFollowing)), F.lit(0)))
    last = (explode_tokens(rows.select("CodigoLoteria", "DataSorteio", "Resultado"), "Resultado")
            .groupBy("CodigoLoteria", "RESULTADO").agg(F.max("DataSorteio").alias("ULTIMO_SORTEIO"))
            .withColumn("dia", F.to_date("ULTIMO_SORTEIO")))
    later_same_day = F.aggregate(
        F.filter("draws", lambda d: d["DataSorteio"] > F.col("ULTIMO_SORTEIO")), F.lit(0).cast("bigint"),
        lambda acc, d: acc + d["n"])
    return last.join(per_day, ["CodigoLoteria", "dia"]).select(
        F.col("CodigoLoteria").alias("CODIGOLOTERIA"), "RESULTADO", "ULTIMO_SORTEIO",
        (F.col("after_day") + later_same_day).alias("ATRASO"))


def token_pair_frequency(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How many result rows of each game in the window hold both tokens of a pair."""
    results, contests, _ = _inputs(spark, root)
    windowed = contests_in_window(contests, as_of).where(~F.col("CodigoLoteria").isin(*EXCLUDED_GAMES))
    rows = results.select("CodigoConcurso", "Resultado").join(
        windowed.select("CodigoConcurso", "CodigoLoteria"), "CodigoConcurso")
    pairs = rows.select("CodigoLoteria", F.explode(token_pairs(F.col("Resultado"))).alias("p"))
    counts = pairs.groupBy("CodigoLoteria", F.col("p.a").alias("TOKEN_A"), F.col("p.b").alias("TOKEN_B")).agg(
        F.count(F.lit(1)).alias("FREQ"))
    return counts.select(F.col("CodigoLoteria").alias("CODIGOLOTERIA"), "TOKEN_A", "TOKEN_B", "FREQ")


def jackpots_in_order(contests: DataFrame) -> DataFrame:
    """Each dated contest's carried-over jackpot, its change from the game's previous contest and whether it
    fell, which only a win brings about. One game's draws fit one task: they are bounded by the calendar."""
    in_order = Window.partitionBy("CodigoLoteria").orderBy("DataSorteio", "NumeroConcurso", "CodigoConcurso")
    change = F.col("ValorAcumulado") - F.lag("ValorAcumulado").over(in_order)
    return (contests.where(F.col("DataSorteio").isNotNull())
            .select("CodigoLoteria", "CodigoConcurso", "NumeroConcurso", "DataSorteio", "ValorAcumulado", change.alias("VARIACAO"))
            .withColumn("ZEROU", F.col("VARIACAO") < 0))


def jackpot_carryover_by_game(spark: SparkSession, root: str) -> DataFrame:
    """Jackpot build-ups and resets of every game, contest by contest."""
    return jackpots_in_order(read_table(spark, root, "concursos"))


def latest_results_per_game(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per game, its latest contest (by draw time, then larger code) drawn on or before the
    as-of date that has a non-blank result, with the distinct result texts of that contest.

    One join of usable results to drawn contests feeds both the pick of the latest contest (a
    partial ``max_by`` per game) and the texts of the picked contests."""
    results, contests, lotteries = _inputs(spark, root)
    usable = results.where(F.trim("Resultado") != "").select("CodigoConcurso", "NumeroSorteio", "Resultado")
    drawn = contests.where(_before_or_on("DataSorteio", as_of)).select(
        "CodigoConcurso", "CodigoLoteria", "NumeroConcurso", "DataSorteio")
    rows = usable.join(drawn, "CodigoConcurso")
    latest = rows.groupBy("CodigoLoteria").agg(
        F.max_by(F.struct("CodigoConcurso", "NumeroConcurso", "DataSorteio"),
                 F.struct("DataSorteio", "CodigoConcurso")).alias("c")).select(
        "CodigoLoteria", "c.CodigoConcurso", "c.NumeroConcurso", "c.DataSorteio")
    texts = (rows.join(latest.select("CodigoConcurso"), "CodigoConcurso", "left_semi")
             .groupBy("CodigoConcurso", "Resultado").agg(F.min("NumeroSorteio").alias("ns"))
             .groupBy("CodigoConcurso").agg(F.array_sort(F.collect_list(F.struct("ns", "Resultado"))).alias("t"))
             .select("CodigoConcurso", F.transform("t", lambda x: x["Resultado"]).alias("RESULTADOS")))
    return (lotteries.select("CodigoLoteria", "Nickname").join(latest, "CodigoLoteria")
            .join(texts, "CodigoConcurso")
            .select("CodigoLoteria", "Nickname", "CodigoConcurso", "NumeroConcurso", "DataSorteio", "RESULTADOS"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables registered as views under their own names),
# used by the tests as an independent statement of what each job returns with its default
# parameters.

_STOP_SQL = "('1', '2', '3', '4', '5', '6', '-')"


def _report_sql(days_sql: str) -> str:
    """Hot-numbers report for every as-of date of ``days_sql`` (a query of ``AS_OF`` dates)."""
    return f"""
WITH d AS ({days_sql}),
w AS (SELECT d.AS_OF, c.CodigoConcurso, c.CodigoLoteria FROM concursos c
      JOIN d ON CAST(c.DataSorteio AS DATE) >= d.AS_OF - 30),
tok AS (SELECT w.AS_OF, w.CodigoLoteria, unnest(string_split(r.Resultado, ' ')) AS t
        FROM resultados r JOIN w ON w.CodigoConcurso = r.CodigoConcurso
        WHERE w.CodigoLoteria NOT IN (5, 6, 7)),
f AS (SELECT tok.AS_OF, l.Nickname AS LOTERIA, tok.CodigoLoteria AS CODIGOLOTERIA, t AS RESULTADO,
             count(*) AS FREQ
      FROM tok JOIN loterias l ON l.CodigoLoteria = tok.CodigoLoteria
      WHERE t <> '' AND trim(t, ' ') NOT IN {_STOP_SQL} GROUP BY ALL),
rk AS (SELECT *, row_number() OVER (PARTITION BY AS_OF, LOTERIA
                                    ORDER BY FREQ DESC, RESULTADO, CODIGOLOTERIA) AS rn FROM f),
top AS (SELECT AS_OF, CODIGOLOTERIA, LOTERIA, string_agg(RESULTADO, ' - ' ORDER BY rn) AS DEZENAS
        FROM rk WHERE rn <= 3 GROUP BY ALL),
tot AS (SELECT AS_OF, RESULTADO, CAST(sum(FREQ) AS BIGINT) AS TOTAL FROM f GROUP BY ALL),
cls AS (SELECT AS_OF, 13 AS CODIGO, 'TT_MAIS' AS LOTERIA, RESULTADO, TOTAL FROM tot
        UNION ALL
        SELECT AS_OF, 14, 'TT_PAR', RESULTADO, TOTAL FROM tot
        WHERE regexp_full_match(RESULTADO, '[0-9]+') AND right(RESULTADO, 1) IN ('0', '2', '4', '6', '8')
        UNION ALL
        SELECT AS_OF, 15, 'TT_IMPAR', RESULTADO, TOTAL FROM tot
        WHERE regexp_full_match(RESULTADO, '[0-9]+') AND right(RESULTADO, 1) IN ('1', '3', '5', '7', '9')),
lead AS (SELECT AS_OF, CODIGO, LOTERIA, RESULTADO AS DEZENAS, TOTAL FROM (
           SELECT *, row_number() OVER (PARTITION BY AS_OF, CODIGO ORDER BY TOTAL DESC, RESULTADO) AS rn
           FROM cls) WHERE rn = 1),
spx AS (SELECT w.AS_OF,
               sum(length(r.Resultado) - length(replace(r.Resultado, '4', ''))) AS s4,
               sum(length(r.Resultado) - length(replace(r.Resultado, '1', ''))) AS s1,
               count(r.Resultado) AS n
        FROM w JOIN resultados r ON r.CodigoConcurso = w.CodigoConcurso
        WHERE w.CodigoLoteria = 6 GROUP BY 1),
sp AS (SELECT d.AS_OF, spx.n, (20000 * s4 + 14 * n) // (28 * n) AS h, (20000 * s1 + 14 * n) // (28 * n) AS a
       FROM d LEFT JOIN spx ON spx.AS_OF = d.AS_OF),
sent AS (SELECT AS_OF, 6 AS CODIGO, 'LT' AS LOTERIA,
                CASE WHEN n > 0 THEN 'Time 1: ' || printf('%.2f', h / 100.0) || '% / Empate: '
                     || printf('%.2f', (10000 - h - a) / 100.0) || '% / Time 2: '
                     || printf('%.2f', a / 100.0) || '%.' END AS DEZENAS
         FROM sp)
"""


_ONE_DAY_SQL = "SELECT DATE '2024-12-31' AS AS_OF"

TOKEN_FREQUENCY_SQL = _report_sql(_ONE_DAY_SQL) + """
SELECT LOTERIA, CODIGOLOTERIA, RESULTADO, FREQ FROM f
"""

TOP_TOKENS_PER_LOTTERY_SQL = _report_sql(_ONE_DAY_SQL) + """
SELECT CODIGOLOTERIA, LOTERIA, DEZENAS FROM top
"""

TOKEN_LEADERS_SQL = _report_sql(_ONE_DAY_SQL) + """
SELECT CAST(CODIGO AS BIGINT) AS CODIGO, LOTERIA, DEZENAS, TOTAL FROM lead
"""

SPORTS_OUTCOME_SHARES_SQL = _report_sql(_ONE_DAY_SQL) + """
SELECT CAST(CODIGO AS BIGINT) AS CODIGO, LOTERIA, DEZENAS FROM sent
"""

HOT_NUMBERS_REFRESH_SQL = _report_sql(_ONE_DAY_SQL) + """
SELECT CAST(CODIGOLOTERIA AS BIGINT) AS CODIGOLOTERIA, LOTERIA, DEZENAS FROM top
UNION ALL SELECT CAST(CODIGO AS BIGINT), LOTERIA, DEZENAS FROM lead
UNION ALL SELECT CAST(CODIGO AS BIGINT), LOTERIA, DEZENAS FROM sent
"""

HOT_NUMBERS_BACKFILL_SQL = _report_sql(
    "SELECT CAST(x AS DATE) AS AS_OF FROM generate_series(DATE '2024-12-01', DATE '2024-12-31', INTERVAL 1 DAY) g(x)"
) + """
SELECT AS_OF, CAST(CODIGOLOTERIA AS BIGINT) AS CODIGOLOTERIA, LOTERIA, DEZENAS FROM top
UNION ALL SELECT AS_OF, CAST(CODIGO AS BIGINT), LOTERIA, DEZENAS FROM lead
UNION ALL SELECT AS_OF, CAST(CODIGO AS BIGINT), LOTERIA, DEZENAS FROM sent
"""

SPORTS_OUTCOME_BY_MATCH_SQL = """
WITH r AS (SELECT r.Resultado FROM resultados r JOIN concursos c ON c.CodigoConcurso = r.CodigoConcurso
           WHERE c.CodigoLoteria = 6 AND CAST(c.DataSorteio AS DATE) >= DATE '2024-12-31' - 30
             AND regexp_full_match(r.Resultado, '[421]{14}')),
s AS (SELECT CAST(i AS INTEGER) AS SLOT, substr(Resultado, CAST(i AS INTEGER), 1) AS sym
      FROM r CROSS JOIN range(1, 15) t(i))
SELECT SLOT, count(*) AS JOGOS,
       100.0::DOUBLE * count(*) FILTER (WHERE sym = '4') / count(*) AS HOME,
       100.0::DOUBLE * count(*) FILTER (WHERE sym = '2') / count(*) AS DRAW,
       100.0::DOUBLE * count(*) FILTER (WHERE sym = '1') / count(*) AS AWAY
FROM s GROUP BY SLOT
"""

TOKEN_FREQUENCY_MONTHLY_SQL = f"""
SELECT c.CodigoLoteria AS CODIGOLOTERIA, CAST(date_trunc('month', c.DataSorteio) AS DATE) AS MES,
       x.t AS RESULTADO, count(*) AS FREQ
FROM (SELECT CodigoConcurso, unnest(string_split(Resultado, ' ')) AS t FROM resultados) x
JOIN concursos c ON c.CodigoConcurso = x.CodigoConcurso
JOIN loterias l ON l.CodigoLoteria = c.CodigoLoteria
WHERE c.DataSorteio IS NOT NULL AND c.CodigoLoteria NOT IN (5, 6, 7)
  AND x.t <> '' AND trim(x.t, ' ') NOT IN {_STOP_SQL}
GROUP BY ALL
"""

CONTESTS_MISSING_RESULTS_SQL = """
SELECT CodigoConcurso, CodigoLoteria, NumeroConcurso, DataSorteio FROM concursos c
WHERE DataSorteio IS NOT NULL AND CAST(DataSorteio AS DATE) <= DATE '2024-12-31'
  AND NOT EXISTS (SELECT 1 FROM resultados r
                  WHERE r.CodigoConcurso = c.CodigoConcurso AND trim(r.Resultado, ' ') <> '')
"""

OVERDUE_TOKENS_SQL = f"""
WITH cc AS (SELECT c.* FROM concursos c JOIN loterias l ON l.CodigoLoteria = c.CodigoLoteria
            WHERE c.CodigoLoteria NOT IN (5, 6, 7) AND c.DataSorteio IS NOT NULL
              AND CAST(c.DataSorteio AS DATE) <= DATE '2024-12-31'
              AND EXISTS (SELECT 1 FROM resultados r WHERE r.CodigoConcurso = c.CodigoConcurso)),
tok AS (SELECT cc.CodigoLoteria, cc.DataSorteio, unnest(string_split(r.Resultado, ' ')) AS t
        FROM cc JOIN resultados r ON r.CodigoConcurso = cc.CodigoConcurso),
last AS (SELECT CodigoLoteria, t AS RESULTADO, max(DataSorteio) AS ULTIMO FROM tok
         WHERE t <> '' AND trim(t, ' ') NOT IN {_STOP_SQL} GROUP BY ALL)
SELECT last.CodigoLoteria AS CODIGOLOTERIA, RESULTADO, ULTIMO AS ULTIMO_SORTEIO,
       (SELECT count(*) FROM cc WHERE cc.CodigoLoteria = last.CodigoLoteria
                                  AND cc.DataSorteio > last.ULTIMO) AS ATRASO
FROM last
"""

TOKEN_PAIR_FREQUENCY_SQL = f"""
WITH rr AS (SELECT c.CodigoLoteria, row_number() OVER () AS rid, r.Resultado
            FROM resultados r JOIN concursos c ON c.CodigoConcurso = r.CodigoConcurso
            WHERE c.CodigoLoteria NOT IN (5, 6, 7)
              AND CAST(c.DataSorteio AS DATE) >= DATE '2024-12-31' - 30),
tk AS (SELECT DISTINCT rid, CodigoLoteria, t FROM (
         SELECT rid, CodigoLoteria, unnest(string_split(Resultado, ' ')) AS t FROM rr)
       WHERE t <> '' AND trim(t, ' ') NOT IN {_STOP_SQL})
SELECT a.CodigoLoteria AS CODIGOLOTERIA, a.t AS TOKEN_A, b.t AS TOKEN_B, count(*) AS FREQ
FROM tk a JOIN tk b ON a.rid = b.rid AND a.t < b.t
GROUP BY ALL
"""

LATEST_RESULTS_PER_GAME_SQL = """
WITH u AS (SELECT * FROM resultados WHERE trim(Resultado, ' ') <> ''),
c AS (SELECT c.* FROM concursos c
      WHERE c.DataSorteio IS NOT NULL AND CAST(c.DataSorteio AS DATE) <= DATE '2024-12-31'
        AND EXISTS (SELECT 1 FROM u WHERE u.CodigoConcurso = c.CodigoConcurso)),
best AS (SELECT * FROM (SELECT c.*, row_number() OVER (PARTITION BY CodigoLoteria
                                                       ORDER BY DataSorteio DESC, CodigoConcurso DESC) AS rn
                        FROM c) WHERE rn = 1),
txt AS (SELECT CodigoConcurso, Resultado, min(NumeroSorteio) AS ns FROM u GROUP BY ALL)
SELECT l.CodigoLoteria, l.Nickname, b.CodigoConcurso, b.NumeroConcurso, b.DataSorteio,
       (SELECT list(Resultado ORDER BY ns, Resultado) FROM txt
        WHERE txt.CodigoConcurso = b.CodigoConcurso) AS RESULTADOS
FROM loterias l JOIN best b ON b.CodigoLoteria = l.CodigoLoteria
"""


__all__ = [
    "contests_in_window", "token_counts", "top_tokens", "token_leaders_of", "outcome_sentences",
    "hot_numbers_report", "token_frequency", "top_tokens_per_lottery", "token_leaders",
    "sports_outcome_shares", "sports_outcome_by_match", "hot_numbers_refresh", "hot_numbers_backfill",
    "token_frequency_monthly", "contests_missing_results", "overdue_tokens", "token_pair_frequency",
    "latest_results_per_game",
]

JACKPOT_CARRYOVER_BY_GAME_SQL = """
SELECT *, VARIACAO < 0 AS ZEROU FROM (
  SELECT CodigoLoteria, CodigoConcurso, NumeroConcurso, DataSorteio, ValorAcumulado,
         ValorAcumulado - lag(ValorAcumulado) OVER (
           PARTITION BY CodigoLoteria ORDER BY DataSorteio, NumeroConcurso, CodigoConcurso) AS VARIACAO
  FROM concursos WHERE DataSorteio IS NOT NULL)
"""

HOT_NUMBERS_BACKTEST_SQL = """
WITH c AS (SELECT CodigoConcurso, CodigoLoteria, CAST(DataSorteio AS DATE) AS dia FROM concursos
           WHERE DataSorteio IS NOT NULL AND CodigoLoteria NOT IN (5, 6, 7) AND CodigoLoteria IN (SELECT CodigoLoteria FROM loterias)),
t AS (SELECT * FROM (SELECT c.*, unnest(string_split(r.Resultado, ' ')) AS tok FROM resultados r JOIN c USING (CodigoConcurso))
      WHERE tok <> '' AND trim(tok, ' ') NOT IN ('1', '2', '3', '4', '5', '6', '-')),
drawn AS (SELECT DISTINCT CodigoLoteria, CodigoConcurso, dia FROM t),
w AS (SELECT d.CodigoConcurso, d.CodigoLoteria, t.tok, count(*) AS n FROM drawn d
      JOIN t ON t.CodigoLoteria = d.CodigoLoteria AND t.dia BETWEEN d.dia - 30 AND d.dia - 1 GROUP BY 1, 2, 3),
k AS (SELECT *, row_number() OVER (PARTITION BY CodigoConcurso ORDER BY n DESC, tok) AS place,
             EXISTS (SELECT 1 FROM t WHERE t.CodigoConcurso = w.CodigoConcurso AND t.tok = w.tok) AS hit FROM w),
e AS (SELECT CodigoLoteria, CodigoConcurso, count(*) FILTER (hit AND place <= 3) AS hits, avg(CAST(hit AS INTEGER)) AS base
      FROM k GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT CodigoLoteria AS CODIGOLOTERIA, count(*) AS SORTEIOS, sum(hits) AS ACERTOS, sum(hits) / (3 * count(*)) AS TAXA, avg(base) AS TAXA_BASE
FROM e GROUP BY 1
"""
