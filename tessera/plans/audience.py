"""Customers, bets and marketing audiences.

A *bet* is a confirmed cart or partner purchase (``TipoCompra`` ``CT`` or ``LS``, ``Situacao``
``C``; comparisons are exact) joined to its participations on ``CodigoPagamento`` and to the
pool it bought into on ``CodigoGrupo``. The payment table holds one row per instalment, so a
payment with several instalments joins its participations once per instalment; the jobs keep
that behaviour. The pool's ``Origem`` is the product: ``C`` own-brand shares (FSJ), ``L`` or
``S`` partner pools.

Plan shape: ``participacoes`` is the largest table. Jobs about one contest filter it first
(the equality reaches the Parquet scan), so the joins work on that contest's rows only. Per
user and per contest totals are conditional aggregates in one pass, partially aggregated on
the map side, which keeps a reseller account or a year-end special contest (each a large
share of all rows) from concentrating in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.parsing import month_start, seconds_between
from tessera.functions.text import first_name, normalize_phone
from tessera.operators.joins import salted_key_join
from tessera.operators.ranking import top_k_per_group
from tessera.session import run_dir
from tessera.sources.tables import read_table

DEFAULT_CONTEST = 30348
OWN_BRAND = ("C",)
PARTNER_POOLS = ("L", "S")
BET_PURCHASE_TYPES = ("CT", "LS")
CONFIRMED = "C"
NOT_INFORMED = "Não informado"


def confirmed_bet_payments(payments: DataFrame) -> DataFrame:
    return payments.where(F.col("TipoCompra").isin(*BET_PURCHASE_TYPES) & (F.col("Situacao") == CONFIRMED))


def bets(payments: DataFrame, participations: DataFrame, groups: DataFrame, contest: int | None = None) -> DataFrame:
    """One row per (payment instalment, participation) of a confirmed bet, with its pool.

    Columns: ``CodigoUsuario, Valor, CodigoConcurso, Cotas, ValorCota, Origem, VALOR_APOSTA``
    where ``VALOR_APOSTA = Cotas * ValorCota``.
    """
    parts = participations.select("CodigoPagamento", "CodigoGrupo", "CodigoConcurso", "Cotas")
    if contest is not None:
        parts = parts.where(F.col("CodigoConcurso") == contest)
    pays = confirmed_bet_payments(payments).select("CodigoPagamento", "CodigoUsuario", "Valor")
    pools = groups.select("CodigoGrupo", "ValorCota", "Origem")
    # A pool can hold a large share of all participations (the year-end special's own pool);
    # its rows are salted over several join partitions instead of piling into one.
    return (salted_key_join(parts.join(pays, "CodigoPagamento"), pools, "CodigoGrupo", source=parts)
            .withColumn("VALOR_APOSTA", F.col("Cotas") * F.col("ValorCota")))


def _is(origins: tuple[str, ...]) -> Column:
    return F.col("Origem").isin(*origins)


def contest_audience_of(users: DataFrame, payments: DataFrame, participations: DataFrame, groups: DataFrame,
                        segments: DataFrame, contest: int = DEFAULT_CONTEST) -> DataFrame:
    """Users with confirmed purchases of *both* own-brand shares and partner pools in one contest
    (payments of at least 1), one row per (user, locale) of the segment export."""
    b = bets(payments, participations, groups, contest).where(F.col("Valor") >= 1)
    per_user = b.groupBy("CodigoUsuario").agg(
        F.count(F.when(_is(OWN_BRAND) & F.col("Valor").isNotNull(), 1)).alias("QtdePedidosFSJ"),
        F.sum(F.when(_is(OWN_BRAND), F.col("VALOR_APOSTA"))).alias("TotalFSJ"),
        F.count(F.when(_is(PARTNER_POOLS) & F.col("Valor").isNotNull(), 1)).alias("QtdePedidosBolao"),
        F.sum(F.when(_is(PARTNER_POOLS), F.col("VALOR_APOSTA"))).alias("TotalBolao"),
    ).where((F.col("QtdePedidosFSJ") > 0) & (F.col("QtdePedidosBolao") > 0))
    locales = segments.select("CodigoUsuario", "Locale").distinct()
    people = users.select("CodigoUsuario", "Nome", "Email", "TelefoneCelular", "SaldoTotal")
    return (per_user.join(locales, "CodigoUsuario").join(people, "CodigoUsuario")
            .select("CodigoUsuario",
                    first_name("Nome", literal=True).alias("PrimeiroNome"),
                    "Email",
                    F.coalesce(F.col("TelefoneCelular"), F.lit(NOT_INFORMED)).alias("Celular"),
                    "Locale", "QtdePedidosFSJ", "TotalFSJ", "QtdePedidosBolao", "TotalBolao", "SaldoTotal"))


def contest_audience_brief_of(users: DataFrame, payments: DataFrame, participations: DataFrame, groups: DataFrame,
                              contest: int = DEFAULT_CONTEST, minimum: int = 1) -> DataFrame:
    """Every user who bet in the contest (either product) and invested at least ``minimum`` in it,
    shaped for the marketing platform: greeting name, international phone, fixed locale."""
    b = bets(payments, participations, groups, contest).where(_is(OWN_BRAND + PARTNER_POOLS))
    per_user = b.groupBy("CodigoUsuario").agg(
        F.count(F.when(_is(OWN_BRAND), 1)).alias("QtdFSJ"),
        F.count(F.when(_is(PARTNER_POOLS), 1)).alias("QtdBoloes"),
        F.sum("VALOR_APOSTA").alias("ValorInvestidoNoConcurso"),
    ).where(F.col("ValorInvestidoNoConcurso") >= minimum)
    people = users.select("CodigoUsuario", "Nome", "Email", "TelefoneCelular", "SaldoTotal")
    return per_user.join(people, "CodigoUsuario").select(
        F.col("CodigoUsuario").alias("SubscriberKey"), F.col("Email").alias("eMail"),
        first_name("Nome").alias("PrimeiroNome"), "QtdFSJ", "QtdBoloes", "SaldoTotal",
        "ValorInvestidoNoConcurso", F.lit("BR").alias("Locale"),
        normalize_phone("TelefoneCelular").alias("Phone"))


def contest_spend_by_user_of(payments: DataFrame, participations: DataFrame, groups: DataFrame) -> DataFrame:
    b = bets(payments, participations, groups).where(
        _is(OWN_BRAND + PARTNER_POOLS) & F.col("CodigoUsuario").isNotNull())
    amount = F.coalesce(F.col("VALOR_APOSTA"), F.lit(0).cast("decimal(38,2)"))
    zero = F.lit(0).cast("decimal(38,2)")
    return b.groupBy("CodigoConcurso", "CodigoUsuario").agg(
        F.count(F.when(_is(OWN_BRAND), 1)).alias("QTD_FSJ"),
        F.count(F.when(_is(PARTNER_POOLS), 1)).alias("QTD_BOLAO"),
        F.sum(F.when(_is(OWN_BRAND), amount).otherwise(zero)).cast("decimal(38,2)").alias("TOTAL_FSJ"),
        F.sum(F.when(_is(PARTNER_POOLS), amount).otherwise(zero)).cast("decimal(38,2)").alias("TOTAL_BOLAO"),
    )


def contest_shares_by_origin_of(participations: DataFrame, groups: DataFrame) -> DataFrame:
    """Shares sold and their value per contest and pool origin (payment status not consulted).

    Participations are first reduced to one row per (pool, contest): the price is per pool, so
    the value of those rows is the price times their summed shares. A pool holding a large share
    of all participations then reaches the join with the pools as a handful of rows."""
    per_pool = participations.groupBy("CodigoGrupo", "CodigoConcurso").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("Cotas").alias("_shares"))
    rows = per_pool.join(groups.select("CodigoGrupo", "ValorCota", "Origem"), "CodigoGrupo")
    return rows.groupBy("CodigoConcurso", "Origem").agg(
        F.sum("_rows").alias("LINHAS"),
        F.coalesce(F.sum("_shares"), F.lit(0)).alias("COTAS"),
        F.coalesce(F.sum(F.col("_shares") * F.col("ValorCota")), F.lit(0).cast("decimal(38,2)"))
        .cast("decimal(38,2)").alias("VALOR"),
    )


def shares_by_origin_totals(rows: DataFrame) -> DataFrame:
    """``CodigoConcurso, Origem, LINHAS, COTAS, VALOR`` from participation rows joined to pools."""
    return rows.groupBy("CodigoConcurso", "Origem").agg(
        F.count(F.lit(1)).alias("LINHAS"),
        F.coalesce(F.sum("Cotas"), F.lit(0)).alias("COTAS"),
        F.coalesce(F.sum(F.col("Cotas") * F.col("ValorCota")), F.lit(0).cast("decimal(38,2)"))
        .cast("decimal(38,2)").alias("VALOR"),
    )


def top_contests_by_amount_of(payments: DataFrame, participations: DataFrame, groups: DataFrame,
                              contests: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` contests with the largest confirmed betting amount (ties to the smaller code).

    ``orderBy(...).limit(k)`` plans as a ``TakeOrderedAndProject``: each task keeps its own top
    ``k`` and only those reach the final merge, so there is no global sort."""
    b = bets(payments, participations, groups).where(_is(OWN_BRAND + PARTNER_POOLS))
    totals = (b.groupBy("CodigoConcurso").agg(F.sum("VALOR_APOSTA").alias("VALOR"))
              .where(F.col("VALOR").isNotNull()))
    top = totals.orderBy(F.col("VALOR").desc(), F.col("CodigoConcurso").asc()).limit(k)
    ranked = top.withColumn("POSICAO", F.row_number().over(
        Window.orderBy(F.col("VALOR").desc(), F.col("CodigoConcurso").asc())))
    return (ranked.join(contests.select("CodigoConcurso", "CodigoLoteria"), "CodigoConcurso", "left")
            .select("POSICAO", "CodigoConcurso", "CodigoLoteria", F.col("VALOR").cast("decimal(38,2)").alias("VALOR")))


def confirmed_user_payments(payments: DataFrame) -> DataFrame:
    return payments.where((F.col("Situacao") == CONFIRMED) & F.col("CodigoUsuario").isNotNull())


def user_lifetime_spend_of(payments: DataFrame) -> DataFrame:
    return confirmed_user_payments(payments).groupBy("CodigoUsuario").agg(
        F.count_distinct("CodigoPagamento").alias("PAGAMENTOS"),
        F.count(F.lit(1)).alias("PARCELAS"),
        F.sum("Valor").alias("VALOR_TOTAL"),
        F.min("Data").alias("PRIMEIRO"),
        F.max("Data").alias("ULTIMO"),
    )


def bettor_monthly_activity_of(payments: DataFrame) -> DataFrame:
    """Active, new and returning paying users per month, with confirmed value.

    Rows are first reduced to one per (user, month); a user's first month is the minimum of
    those few rows, so even an account holding a large share of all payments contributes only
    its own months to the next step."""
    monthly = confirmed_user_payments(payments).groupBy("CodigoUsuario", month_start("Data").alias("MES")).agg(
        F.sum("Valor").alias("valor"), F.count("Valor").alias("n_valor"))
    first = monthly.groupBy("CodigoUsuario").agg(F.min("MES").alias("primeiro"))
    return (monthly.join(first, "CodigoUsuario")
            .groupBy("MES").agg(
                F.count(F.lit(1)).alias("ATIVOS"),
                F.count(F.when(F.col("MES") == F.col("primeiro"), 1)).alias("NOVOS"),
                F.sum("valor").alias("VALOR"))
            .select("MES", "ATIVOS", "NOVOS", (F.col("ATIVOS") - F.col("NOVOS")).alias("RECORRENTES"), "VALOR"))


def quarantine_participations(participations: DataFrame, groups: DataFrame, payments: DataFrame) -> DataFrame:
    """Every participation with ``PROBLEMA``: the first failing check, or NULL when it passes.

    Checks, in order: unknown pool, unknown payment, contest differing from the pool's,
    missing or non-positive share count. Pools are unique per code (heavy pools are salted);
    payment codes are reduced to their distinct values before the join, so no participation is
    multiplied."""
    pools = groups.select("CodigoGrupo", F.col("CodigoConcurso").alias("_pool_contest"), F.lit(True).alias("_pool"))
    pays = payments.select("CodigoPagamento").where(F.col("CodigoPagamento").isNotNull()).distinct() \
        .withColumn("_pay", F.lit(True))
    with_pools = salted_key_join(participations, pools, "CodigoGrupo", "left")
    checked = with_pools.join(pays, "CodigoPagamento", "left")
    problem = (F.when(F.col("_pool").isNull(), "pool_unknown")
               .when(F.col("_pay").isNull(), "payment_unknown")
               .when(F.col("CodigoConcurso") != F.col("_pool_contest"), "contest_mismatch")
               .when(F.col("Cotas").isNull() | (F.col("Cotas") <= 0), "bad_shares"))
    return checked.select("CodigoPagamento", "CodigoGrupo", "CodigoConcurso", "Cotas", problem.alias("PROBLEMA"))


def pool_fill_rates_of(groups: DataFrame, participations: DataFrame) -> DataFrame:
    sold = participations.groupBy("CodigoGrupo").agg(F.sum("Cotas").alias("_sold"))
    vendidas = F.coalesce(F.col("_sold"), F.lit(0))
    total = F.col("TotalCotas")
    return groups.select("CodigoGrupo", "CodigoConcurso", "TotalCotas").join(sold, "CodigoGrupo", "left").select(
        "CodigoGrupo", "CodigoConcurso", "TotalCotas", vendidas.alias("VENDIDAS"),
        F.when(total != 0, vendidas / total).alias("TAXA"),
        F.when(total.isNotNull(), vendidas >= total).alias("ESGOTADO"))


def sales_curve(payments: DataFrame, participations: DataFrame, contests: DataFrame) -> DataFrame:
    """Shares sold per contest by whole hours before its draw, with the running total from the
    earliest sale: how fast each contest fills.

    A payment's time is the earliest ``Data`` of its instalment rows, taken once per payment
    before the join so instalments do not multiply the participations. Sales at or after the
    draw time count in hour 0; contests without a draw time and payments without a time drop.
    The running total is a window over one contest's hour rows, bounded by its selling period.
    """
    paid = (payments.where(F.col("CodigoPagamento").isNotNull() & F.col("Data").isNotNull())
            .groupBy("CodigoPagamento").agg(F.min("Data").alias("pago")))
    drawn = contests.where(F.col("DataSorteio").isNotNull()).select("CodigoConcurso", "DataSorteio")
    parts = participations.select("CodigoPagamento", "CodigoConcurso", "Cotas")
    # The year-end special holds a large share of all participations: salt it in the contest join.
    rows = salted_key_join(parts.join(paid, "CodigoPagamento"), drawn, "CodigoConcurso", source=parts)
    seconds = seconds_between("pago", "DataSorteio")
    hours = F.greatest(F.floor(seconds / 3600), F.lit(0)).cast("bigint")
    per_hour = rows.groupBy("CodigoConcurso", hours.alias("HORAS_ANTES")).agg(
        F.count(F.lit(1)).alias("LINHAS"), F.coalesce(F.sum("Cotas"), F.lit(0)).alias("COTAS"))
    w = (Window.partitionBy("CodigoConcurso").orderBy(F.col("HORAS_ANTES").desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_hour.withColumn("COTAS_ACUMULADAS", F.sum("COTAS").over(w))


def top_accounts_monthly(payments: DataFrame, k: int = 5) -> DataFrame:
    """Per month, the ``k`` accounts with the largest confirmed value and their share of the
    month's confirmed value (ties to the smaller user id), to watch reseller concentration.

    Values are first summed per (month, user), so the ranking window sees one row per active
    account in a month, and the month totals are a second small aggregate."""
    per_user = confirmed_user_payments(payments).where(F.col("Valor").isNotNull()).groupBy(
        month_start("Data").alias("MES"), "CodigoUsuario").agg(F.sum("Valor").alias("VALOR"))
    totals = per_user.groupBy("MES").agg(F.sum("VALOR").alias("_total"))
    top = top_k_per_group(per_user, ["MES"], [F.col("VALOR").desc(), F.col("CodigoUsuario").asc()], k, "POSICAO")
    return top.join(totals, "MES").select(
        "MES", F.col("POSICAO").cast("int").alias("POSICAO"), "CodigoUsuario", "VALOR",
        F.when(F.col("_total") != 0, F.col("VALOR") / F.col("_total")).alias("PARTE"))


# ---------------------------------------------------------------------------------------
# Runners: read the raw tables from a folder and return one job's result.


def contest_audience(spark: SparkSession, root: str, contest: int = DEFAULT_CONTEST) -> DataFrame:
    t = {n: read_table(spark, root, n) for n in ("usuarios", "pagamentos", "participacoes", "grupos", "segmentacao")}
    return contest_audience_of(t["usuarios"], t["pagamentos"], t["participacoes"], t["grupos"], t["segmentacao"],
                               contest)


def contest_audience_brief(spark: SparkSession, root: str, contest: int = DEFAULT_CONTEST) -> DataFrame:
    t = {n: read_table(spark, root, n) for n in ("usuarios", "pagamentos", "participacoes", "grupos")}
    return contest_audience_brief_of(t["usuarios"], t["pagamentos"], t["participacoes"], t["grupos"], contest)


def contest_spend_by_user(spark: SparkSession, root: str) -> DataFrame:
    return contest_spend_by_user_of(read_table(spark, root, "pagamentos"), read_table(spark, root, "participacoes"),
                                    read_table(spark, root, "grupos"))


def contest_shares_by_origin(spark: SparkSession, root: str) -> DataFrame:
    return contest_shares_by_origin_of(read_table(spark, root, "participacoes"), read_table(spark, root, "grupos"))


def top_contests_by_amount(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return top_contests_by_amount_of(read_table(spark, root, "pagamentos"), read_table(spark, root, "participacoes"),
                                     read_table(spark, root, "grupos"), read_table(spark, root, "concursos"), k)


def user_lifetime_spend(spark: SparkSession, root: str) -> DataFrame:
    return user_lifetime_spend_of(read_table(spark, root, "pagamentos"))


def user_first_names(spark: SparkSession, root: str) -> DataFrame:
    users = read_table(spark, root, "usuarios")
    return users.select("CodigoUsuario", first_name("Nome").alias("PrimeiroNome"))


def normalize_user_phones(spark: SparkSession, root: str) -> DataFrame:
    users = read_table(spark, root, "usuarios")
    return users.select("CodigoUsuario", "TelefoneCelular", normalize_phone("TelefoneCelular").alias("Phone"))


def approx_distinct_bettors_per_contest(spark: SparkSession, root: str, sketch: bool = False,
                                        rsd: float = 0.01) -> DataFrame:
    """Distinct users who bet in each contest, within the error the report allows.

    By default the count is exact and computed in two levels: (contest, user) pairs are
    de-duplicated on the map side and shuffled by both columns, so the year-end special contest
    spreads over many tasks, then each contest's pairs are counted. ``sketch=True`` uses
    HyperLogLog++ instead (``rsd`` relative standard deviation); its dense buffer is ~13 KB per
    contest and task at rsd 0.01, which outweighs the pairs when most contests are small, so it
    only pays off for few, very large contests."""
    parts = read_table(spark, root, "participacoes").select("CodigoPagamento", "CodigoConcurso")
    pays = read_table(spark, root, "pagamentos").select("CodigoPagamento", "CodigoUsuario") \
        .where(F.col("CodigoUsuario").isNotNull())
    joined = parts.join(pays, "CodigoPagamento")
    if sketch:
        return (joined.groupBy("CodigoConcurso")
                .agg(F.approx_count_distinct("CodigoUsuario", rsd).cast("bigint").alias("APOSTADORES_EST")))
    return (joined.select("CodigoConcurso", "CodigoUsuario").distinct()
            .groupBy("CodigoConcurso").agg(F.count(F.lit(1)).alias("APOSTADORES_EST")))


def participation_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes all checked participations once, split into failing ones (with the reason) and passing ones
    for downstream jobs (``passes=false`` and ``passes=true``); returns the failing ones."""
    path = f"{out or run_dir(spark, 'participation_quarantine')}/participations"
    checked = quarantine_participations(read_table(spark, root, "participacoes"), read_table(spark, root, "grupos"),
                                        read_table(spark, root, "pagamentos")).withColumn("passes", F.col("PROBLEMA").isNull())
    checked.write.mode("overwrite").partitionBy("passes").parquet(path)
    return spark.read.schema(checked.schema).parquet(path).where("not passes").drop("passes")


def pool_fill_rates(spark: SparkSession, root: str) -> DataFrame:
    return pool_fill_rates_of(read_table(spark, root, "grupos"), read_table(spark, root, "participacoes"))


def bettor_monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    return bettor_monthly_activity_of(read_table(spark, root, "pagamentos"))


def contest_sales_curve(spark: SparkSession, root: str) -> DataFrame:
    return sales_curve(read_table(spark, root, "pagamentos"), read_table(spark, root, "participacoes"),
                       read_table(spark, root, "concursos"))


def top_accounts_share_monthly(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return top_accounts_monthly(read_table(spark, root, "pagamentos"), k)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables registered as views under their own names).

_BETS_SQL = """
bets AS (SELECT p.CodigoUsuario, p.Valor, x.CodigoConcurso, x.Cotas, g.ValorCota, g.Origem,
                x.Cotas * g.ValorCota AS v
         FROM pagamentos p
         JOIN participacoes x ON x.CodigoPagamento = p.CodigoPagamento
         JOIN grupos g ON g.CodigoGrupo = x.CodigoGrupo
         WHERE p.TipoCompra IN ('CT', 'LS') AND p.Situacao = 'C')"""

_FIRST_NAME_LITERAL_SQL = """CASE WHEN trim(u.Nome, ' ') = '' OR u.Nome IS NULL THEN ''
  ELSE upper(substr(u.Nome, 1, 1)) || lower(substr(trim(u.Nome, ' '), 2,
       (CASE WHEN strpos(trim(u.Nome, ' '), ' ') > 0 THEN strpos(trim(u.Nome, ' '), ' ') - 1
             ELSE length(trim(u.Nome, ' ')) END) - 1)) END"""

_FIRST_NAME_SQL = """CASE WHEN trim(u.Nome, ' ') = '' OR u.Nome IS NULL THEN ''
  ELSE upper(substr(split_part(trim(u.Nome, ' '), ' ', 1), 1, 1))
       || lower(substr(split_part(trim(u.Nome, ' '), ' ', 1), 2)) END"""

_PHONE_SQL = """CASE WHEN length(regexp_replace(u.TelefoneCelular, '[^0-9]', '', 'g')) IN (10, 11)
       THEN '55' || regexp_replace(u.TelefoneCelular, '[^0-9]', '', 'g')
  WHEN length(regexp_replace(u.TelefoneCelular, '[^0-9]', '', 'g')) IN (12, 13)
       AND starts_with(regexp_replace(u.TelefoneCelular, '[^0-9]', '', 'g'), '55')
       THEN regexp_replace(u.TelefoneCelular, '[^0-9]', '', 'g') END"""

CONTEST_AUDIENCE_SQL = f"""
WITH {_BETS_SQL},
b AS (SELECT * FROM bets WHERE CodigoConcurso = 30348 AND Valor >= 1),
fsj AS (SELECT CodigoUsuario, count(Valor) AS QtdePedidosFSJ, sum(v) AS TotalFSJ
        FROM b WHERE Origem = 'C' GROUP BY 1),
pool AS (SELECT b.CodigoUsuario, s.Locale, count(b.Valor) AS QtdePedidosBolao, sum(b.v) AS TotalBolao
         FROM b JOIN (SELECT DISTINCT CodigoUsuario, Locale FROM segmentacao) s ON s.CodigoUsuario = b.CodigoUsuario
         WHERE b.Origem IN ('L', 'S') GROUP BY 1, 2)
SELECT u.CodigoUsuario, {_FIRST_NAME_LITERAL_SQL} AS PrimeiroNome, u.Email,
       coalesce(u.TelefoneCelular, 'Não informado') AS Celular, pool.Locale,
       fsj.QtdePedidosFSJ, fsj.TotalFSJ, pool.QtdePedidosBolao, pool.TotalBolao, u.SaldoTotal
FROM fsj JOIN pool ON pool.CodigoUsuario = fsj.CodigoUsuario
JOIN usuarios u ON u.CodigoUsuario = fsj.CodigoUsuario
WHERE fsj.QtdePedidosFSJ > 0 AND pool.QtdePedidosBolao > 0
"""

CONTEST_AUDIENCE_BRIEF_SQL = f"""
WITH {_BETS_SQL},
agg AS (SELECT CodigoUsuario, count(*) FILTER (WHERE Origem = 'C') AS QtdFSJ,
               count(*) FILTER (WHERE Origem IN ('L', 'S')) AS QtdBoloes, sum(v) AS ValorInvestidoNoConcurso
        FROM bets WHERE CodigoConcurso = 30348 AND Origem IN ('C', 'L', 'S') GROUP BY 1)
SELECT u.CodigoUsuario AS SubscriberKey, u.Email AS eMail, {_FIRST_NAME_SQL} AS PrimeiroNome,
       a.QtdFSJ, a.QtdBoloes, u.SaldoTotal, a.ValorInvestidoNoConcurso, 'BR' AS Locale, {_PHONE_SQL} AS Phone
FROM agg a JOIN usuarios u ON u.CodigoUsuario = a.CodigoUsuario
WHERE a.ValorInvestidoNoConcurso >= 1
"""

CONTEST_SPEND_BY_USER_SQL = f"""
WITH {_BETS_SQL}
SELECT CodigoConcurso, CodigoUsuario,
       count(*) FILTER (WHERE Origem = 'C') AS QTD_FSJ,
       count(*) FILTER (WHERE Origem IN ('L', 'S')) AS QTD_BOLAO,
       CAST(coalesce(sum(coalesce(v, 0)) FILTER (WHERE Origem = 'C'), 0) AS DECIMAL(38, 2)) AS TOTAL_FSJ,
       CAST(coalesce(sum(coalesce(v, 0)) FILTER (WHERE Origem IN ('L', 'S')), 0) AS DECIMAL(38, 2)) AS TOTAL_BOLAO
FROM bets WHERE Origem IN ('C', 'L', 'S') AND CodigoUsuario IS NOT NULL
GROUP BY 1, 2
"""

CONTEST_SHARES_BY_ORIGIN_SQL = """
SELECT x.CodigoConcurso, g.Origem, count(*) AS LINHAS, CAST(coalesce(sum(x.Cotas), 0) AS BIGINT) AS COTAS,
       CAST(coalesce(sum(x.Cotas * g.ValorCota), 0) AS DECIMAL(38, 2)) AS VALOR
FROM participacoes x JOIN grupos g ON g.CodigoGrupo = x.CodigoGrupo
GROUP BY 1, 2
"""

TOP_CONTESTS_BY_AMOUNT_SQL = f"""
WITH {_BETS_SQL},
t AS (SELECT CodigoConcurso, sum(v) AS VALOR FROM bets WHERE Origem IN ('C', 'L', 'S') GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY VALOR DESC, CodigoConcurso) AS POSICAO FROM t WHERE VALOR IS NOT NULL)
SELECT CAST(r.POSICAO AS INTEGER) AS POSICAO, r.CodigoConcurso, c.CodigoLoteria, CAST(r.VALOR AS DECIMAL(38, 2)) AS VALOR
FROM r LEFT JOIN concursos c ON c.CodigoConcurso = r.CodigoConcurso
WHERE r.POSICAO <= 10
"""

USER_LIFETIME_SPEND_SQL = """
SELECT CodigoUsuario, count(DISTINCT CodigoPagamento) AS PAGAMENTOS, count(*) AS PARCELAS,
       sum(Valor) AS VALOR_TOTAL, min(Data) AS PRIMEIRO, max(Data) AS ULTIMO
FROM pagamentos WHERE Situacao = 'C' AND CodigoUsuario IS NOT NULL
GROUP BY 1
"""

USER_FIRST_NAMES_SQL = f"""
SELECT u.CodigoUsuario, {_FIRST_NAME_SQL} AS PrimeiroNome FROM usuarios u
"""

NORMALIZE_USER_PHONES_SQL = f"""
SELECT u.CodigoUsuario, u.TelefoneCelular, {_PHONE_SQL} AS Phone FROM usuarios u
"""

# Exact distinct counts; the approximate job must fall within its error bound of these.
EXACT_DISTINCT_BETTORS_PER_CONTEST_SQL = """
SELECT x.CodigoConcurso, count(DISTINCT p.CodigoUsuario) AS APOSTADORES_EST
FROM participacoes x JOIN pagamentos p ON p.CodigoPagamento = x.CodigoPagamento
WHERE p.CodigoUsuario IS NOT NULL
GROUP BY 1
"""

PARTICIPATION_QUARANTINE_SQL = """
SELECT x.CodigoPagamento, x.CodigoGrupo, x.CodigoConcurso, x.Cotas,
  CASE WHEN g.CodigoGrupo IS NULL THEN 'pool_unknown'
       WHEN NOT EXISTS (SELECT 1 FROM pagamentos p WHERE p.CodigoPagamento = x.CodigoPagamento) THEN 'payment_unknown'
       WHEN x.CodigoConcurso <> g.CodigoConcurso THEN 'contest_mismatch'
       WHEN x.Cotas IS NULL OR x.Cotas <= 0 THEN 'bad_shares' END AS PROBLEMA
FROM participacoes x LEFT JOIN grupos g ON g.CodigoGrupo = x.CodigoGrupo
WHERE g.CodigoGrupo IS NULL
   OR NOT EXISTS (SELECT 1 FROM pagamentos p WHERE p.CodigoPagamento = x.CodigoPagamento)
   OR x.CodigoConcurso <> g.CodigoConcurso OR x.Cotas IS NULL OR x.Cotas <= 0
"""

POOL_FILL_RATES_SQL = """
SELECT g.CodigoGrupo, g.CodigoConcurso, g.TotalCotas, CAST(coalesce(s.sold, 0) AS BIGINT) AS VENDIDAS,
       CASE WHEN g.TotalCotas <> 0 THEN coalesce(s.sold, 0) / g.TotalCotas END AS TAXA,
       CASE WHEN g.TotalCotas IS NOT NULL THEN coalesce(s.sold, 0) >= g.TotalCotas END AS ESGOTADO
FROM grupos g LEFT JOIN (SELECT CodigoGrupo, sum(Cotas) AS sold FROM participacoes GROUP BY 1) s
  ON s.CodigoGrupo = g.CodigoGrupo
"""

BETTOR_MONTHLY_ACTIVITY_SQL = """
WITH c AS (SELECT CodigoUsuario, CAST(date_trunc('month', Data) AS DATE) AS MES, Valor
           FROM pagamentos WHERE Situacao = 'C' AND CodigoUsuario IS NOT NULL),
f AS (SELECT CodigoUsuario, min(MES) AS primeiro FROM c GROUP BY 1)
SELECT c.MES, count(DISTINCT c.CodigoUsuario) AS ATIVOS,
       count(DISTINCT c.CodigoUsuario) FILTER (WHERE c.MES = f.primeiro) AS NOVOS,
       count(DISTINCT c.CodigoUsuario) - count(DISTINCT c.CodigoUsuario) FILTER (WHERE c.MES = f.primeiro) AS RECORRENTES,
       sum(c.Valor) AS VALOR
FROM c JOIN f ON f.CodigoUsuario = c.CodigoUsuario
GROUP BY 1
"""

CONTEST_SALES_CURVE_SQL = """
WITH paid AS (SELECT CodigoPagamento, min(Data) AS pago FROM pagamentos
              WHERE CodigoPagamento IS NOT NULL AND Data IS NOT NULL GROUP BY 1),
r AS (SELECT x.CodigoConcurso, x.Cotas,
             greatest(floor(date_diff('second', p.pago, c.DataSorteio) / 3600), 0) AS h
      FROM participacoes x JOIN paid p ON p.CodigoPagamento = x.CodigoPagamento
      JOIN concursos c ON c.CodigoConcurso = x.CodigoConcurso WHERE c.DataSorteio IS NOT NULL),
g AS (SELECT CodigoConcurso, CAST(h AS BIGINT) AS HORAS_ANTES, count(*) AS LINHAS,
             CAST(coalesce(sum(Cotas), 0) AS BIGINT) AS COTAS FROM r GROUP BY 1, 2)
SELECT *, CAST(sum(COTAS) OVER (PARTITION BY CodigoConcurso ORDER BY HORAS_ANTES DESC
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS COTAS_ACUMULADAS
FROM g
"""

TOP_ACCOUNTS_SHARE_MONTHLY_SQL = """
WITH u AS (SELECT CAST(date_trunc('month', Data) AS DATE) AS MES, CodigoUsuario, sum(Valor) AS VALOR
           FROM pagamentos WHERE Situacao = 'C' AND CodigoUsuario IS NOT NULL AND Valor IS NOT NULL GROUP BY 1, 2),
t AS (SELECT MES, sum(VALOR) AS total FROM u GROUP BY 1),
r AS (SELECT *, row_number() OVER (PARTITION BY MES ORDER BY VALOR DESC, CodigoUsuario) AS POSICAO FROM u)
SELECT r.MES, CAST(r.POSICAO AS INTEGER) AS POSICAO, r.CodigoUsuario, r.VALOR,
       CASE WHEN t.total <> 0 THEN r.VALOR / t.total END AS PARTE
FROM r JOIN t ON t.MES = r.MES WHERE r.POSICAO <= 5
"""
