"""Payments: typing the staged JSON feed, upserting it, and reports over the payments table.

The staged feed (``pagamentos_json``) holds one JSON document per line of a staged file
(``arquivo``, ``linha``, ``registro``). Loading types each document into the 60 payment
columns and upserts it on (``CodigoPagamento``, ``NumeroParcela``).

Typing rules (field names are matched case-sensitively; unknown fields are ignored; an absent
or ``null`` field is NULL):

* integer fields accept a plainly written number, as JSON number or quoted text; a fraction
  is rounded half away from zero (``2.5`` gives 3); a value out of range fails;
* floating fields accept a plainly written number (no ``NaN``, infinities, words or numbers too large for a double);
* timestamp fields accept ISO text (``yyyy-MM-dd HH:mm:ss``, a ``T`` separator, or a date);
* text fields accept anything (numbers keep their JSON spelling).

A repeated field name keeps its last value, as JSON parsers commonly do. A file is rejected
whole, changing nothing, when any line is not one JSON object, a present non-null field fails
its rule, or two lines carry the same non-NULL key.

Files apply in ascending name order. Applied one after another, the result of a run equals
this single set-based step, which is what the job computes: per key, the record of the last
accepted file that holds it replaces every target row with that key (or is inserted once);
records with a NULL key part are all inserted; other rows stay. A restartable run keeps the
table as versions plus a commit log of the files it settled (see ``VersionedTable``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.parsing import month_start
from tessera.operators.graph import follow_links
from tessera.operators.merge import upsert
from tessera.session import remove_own_folder, run_dir, stage
from tessera.sources.sinks import VersionedTable
from tessera.sources.tables import read_table

KEYS = ["CodigoPagamento", "NumeroParcela"]

# The 60 payment columns, in table order, with their types.
PAYMENT_FIELDS = [
    ("CodigoPagamento", "bigint"), ("NumeroParcela", "bigint"), ("CodigoUsuario", "bigint"),
    ("Data", "timestamp_ntz"), ("Valor", "double"), ("TipoCompra", "string"),
    ("Situacao", "string"), ("Tipo", "string"), ("DataHoraExpiracao", "timestamp_ntz"),
    ("IP", "string"), ("DataConf", "timestamp_ntz"), ("LoginConf", "string"),
    ("CodigoMidia", "bigint"), ("idPublicacao", "string"), ("Revisita", "string"),
    ("ValorProduto", "double"), ("ValorFrete", "double"), ("ValorServico", "double"),
    ("ValorCredito", "double"), ("ValorDesconto", "double"), ("ValorPagar", "double"),
    ("SituacaoPedido", "string"), ("CodigoMidiaRecompra", "bigint"), ("CodigoPagamentoDe", "bigint"),
    ("CodigoSite", "bigint"), ("CodigoPagamentoCredito", "bigint"), ("ValorTarifa", "double"),
    ("NumeroLotePMSP", "bigint"), ("ValidadeDe", "timestamp_ntz"), ("ValidadeAte", "timestamp_ntz"),
    ("GoogleCanc", "string"), ("NumeroConcursoDe", "bigint"), ("NumeroConcursoAte", "bigint"),
    ("QuantidadeConcursos", "bigint"), ("ValorTarifaBancaria", "bigint"), ("Internacional", "string"),
    ("LS_Distribuido", "string"), ("Cupom", "string"), ("Semestral", "string"),
    ("Periodos", "bigint"), ("ExcedeuLimite", "string"), ("DataLiquidacao", "timestamp_ntz"),
    ("DataHoraVencimento", "timestamp_ntz"), ("MotivoCanc", "bigint"), ("ValorDolar", "double"),
    ("ValorTarifaDolar", "double"), ("Device", "string"), ("CupomLS", "string"),
    ("CodigoOrigemSite", "string"), ("NewUser", "string"), ("MotivoCancAdm", "bigint"),
    ("DescMotivoCancAdm", "string"), ("ValorDebitoCredito", "double"), ("ValorDebitoPremio", "double"),
    ("DataAntecipa", "timestamp_ntz"), ("LoginAntecipa", "string"), ("ValorProrata", "double"),
    ("ValorTaxaGateway", "double"), ("Email", "string"), ("PontosFidelizacao", "bigint"),
]
PAYMENT_COLUMNS = [name for name, _ in PAYMENT_FIELDS]

_END = "_fim"
_RAW_SCHEMA = T.ArrayType(T.StructType([T.StructField(n, T.StringType()) for n in [*PAYMENT_COLUMNS, _END]]))
# A JSON reader turns a number into a double before it becomes text; with quotes round it, it stays as written.
_NUMBER_OF_TEXT_FIELD = (r'(?<!\\)"(' + "|".join(n for n, t in PAYMENT_FIELDS if t == "string")
                         + r')"\s*:\s*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])')
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?\z"


def typed_value(raw: F.Column, type_name: str) -> F.Column:
    """One field's JSON text under the typing rules; NULL when absent or when it fails."""
    text = F.trim(raw)
    if type_name == "string":
        return raw
    if type_name == "bigint":
        # The decimal cast accepts exactly the plainly written numbers (no NaN, infinities or
        # suffixes) and rounds a fraction half away from zero.
        return text.try_cast("decimal(38,0)").try_cast("bigint")
    if type_name == "double":
        # Only digits, signs, points and exponents may appear; the cast rejects any other
        # arrangement. Cheaper per value than a regular expression, and equivalent to it.
        plain = F.translate(text, "0123456789+-.eE", "") == ""
        number = text.try_cast("double")
        return F.when(plain & (F.abs(number) < float("inf")), number)
    if type_name == "timestamp_ntz":
        # The cast alone would also take a bare year, and drop a zone offset.
        return F.when(text.rlike(_INSTANT), text.try_cast("timestamp_ntz"))
    raise ValueError(type_name)


def parse_feed(feed: DataFrame) -> DataFrame:
    """Every feed line with ``well_formed``, the array ``failed`` of fields that break their
    rule, and the 60 typed payment columns.

    One JSON parse per line, then native casts; no Python runs per row. A JSON reader ignores what
    follows the first value, so the line is read as the first element of an array that ends with a
    mark: only a line that is exactly one object leaves two elements with the mark second."""
    record = F.regexp_replace("registro", _NUMBER_OF_TEXT_FIELD, '"$1":"$2"')
    j = F.from_json(F.concat(F.lit("["), record, F.lit(f',{{"{_END}":"1"}}]')), _RAW_SCHEMA, _STRICT)
    one = (F.size("all") == 2) & F.get("all", F.lit(0)).isNotNull() & (F.get("all", F.lit(1))[_END] == "1")
    parsed = feed.select("arquivo", "linha", j.alias("all")).select(
        "arquivo", "linha", F.get("all", F.lit(0)).alias("j"), F.coalesce(one, F.lit(False)).alias("well_formed"))
    typed = {n: typed_value(F.col(f"j.{n}"), t) for n, t in PAYMENT_FIELDS}
    failures = F.filter(
        F.array(*[F.when(F.col(f"j.{n}").isNotNull() & typed[n].isNull(), F.lit(n)) for n, _ in PAYMENT_FIELDS]),
        lambda x: x.isNotNull())
    ok = F.col("well_formed")
    return parsed.select(
        "arquivo", "linha", "well_formed",
        F.when(ok, failures).otherwise(F.array().cast("array<string>")).alias("failed"),
        *[F.when(ok, typed[n]).cast(t).alias(n) for n, t in PAYMENT_FIELDS])


def _keys_present() -> F.Column:
    return F.col(KEYS[0]).isNotNull() & F.col(KEYS[1]).isNotNull()


def duplicate_key_lines(lines: DataFrame) -> DataFrame:
    """Well-formed lines whose non-NULL key repeats within their file."""
    keyed = lines.where(F.col("well_formed") & _keys_present())
    dup = keyed.groupBy("arquivo", *KEYS).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return keyed.join(dup.select("arquivo", *KEYS), ["arquivo", *KEYS], "left_semi")


def file_status(lines: DataFrame) -> DataFrame:
    """``arquivo, STATUS, MOTIVO, REGISTROS`` per staged file."""
    per_file = lines.groupBy("arquivo").agg(
        F.count(F.lit(1)).alias("REGISTROS"),
        F.max(~F.col("well_formed")).alias("_malformed"),
        F.max(F.size("failed") > 0).alias("_cast"))
    dup_files = duplicate_key_lines(lines).select("arquivo").distinct().withColumn("_dup", F.lit(True))
    reason = (F.when(F.col("_malformed"), "malformed").when(F.col("_cast"), "cast")
              .when(F.col("_dup").isNotNull(), "duplicate_key"))
    return per_file.join(dup_files, "arquivo", "left").select(
        "arquivo", F.when(reason.isNull(), "applied").otherwise("rejected").alias("STATUS"),
        reason.alias("MOTIVO"), "REGISTROS")


def staged_errors(lines: DataFrame) -> DataFrame:
    """``arquivo, linha, ERRO, CAMPO``: one row per problem found in the feed."""
    malformed = lines.where(~F.col("well_formed")).select(
        "arquivo", "linha", F.lit("malformed").alias("ERRO"), F.lit(None).cast("string").alias("CAMPO"))
    casts = lines.where(F.col("well_formed")).select(
        "arquivo", "linha", F.lit("cast").alias("ERRO"), F.explode("failed").alias("CAMPO"))
    dups = duplicate_key_lines(lines).select(
        "arquivo", "linha", F.lit("duplicate_key").alias("ERRO"), F.lit(None).cast("string").alias("CAMPO"))
    return malformed.unionByName(casts).unionByName(dups)


def latest_records(accepted: DataFrame) -> DataFrame:
    """Per non-NULL key, the record of the last file holding it; records with a NULL key part
    are all kept. (Within an accepted file a non-NULL key is unique.)"""
    keyed = accepted.where(_keys_present())
    latest = (keyed.groupBy(*KEYS)
              .agg(F.max_by(F.struct(*PAYMENT_COLUMNS), F.col("arquivo")).alias("r"))
              .select("r.*"))
    return latest.unionByName(accepted.where(~_keys_present()).select(*PAYMENT_COLUMNS))


def merge_counts(accepted: DataFrame, status: DataFrame, target: DataFrame) -> DataFrame:
    """``arquivo, STATUS, MOTIVO, REGISTROS, ATUALIZADOS, INSERIDOS`` for files applied in order.

    A record updates every target row holding its key; with none, it updates the row an
    earlier file of the same run inserted, or else inserts one."""
    keyed = accepted.where(_keys_present()).select("arquivo", *KEYS)
    first = keyed.withColumn("_first", F.row_number().over(Window.partitionBy(*KEYS).orderBy("arquivo")) == 1)
    held = (target.select(*KEYS).where(_keys_present())
            .join(keyed.select(*KEYS).distinct(), KEYS, "left_semi")
            .groupBy(*KEYS).agg(F.count(F.lit(1)).alias("_n")))
    counted = first.join(held, KEYS, "left").groupBy("arquivo").agg(
        F.sum(F.when(F.col("_n").isNotNull(), F.col("_n")).when(~F.col("_first"), 1).otherwise(0)).alias("_upd"),
        F.count(F.when(F.col("_n").isNull() & F.col("_first"), 1)).alias("_ins"))
    null_keyed = accepted.where(~_keys_present()).groupBy("arquivo").agg(F.count(F.lit(1)).alias("_ins_null"))
    applied = F.col("STATUS") == "applied"
    return (status.join(counted, "arquivo", "left").join(null_keyed, "arquivo", "left").select(
        "arquivo", "STATUS", "MOTIVO", "REGISTROS",
        F.when(applied, F.coalesce("_upd", F.lit(0))).otherwise(0).cast("bigint").alias("ATUALIZADOS"),
        F.when(applied, F.coalesce("_ins", F.lit(0)) + F.coalesce("_ins_null", F.lit(0))).otherwise(0)
        .cast("bigint").alias("INSERIDOS")))


def file_contents(feed: DataFrame) -> DataFrame:
    """``arquivo, CONTEUDO``: a digest of each staged file's numbered lines, in any order."""
    line = F.xxhash64("linha", "registro")
    return feed.groupBy("arquivo").agg(F.concat_ws(":", F.count(F.lit(1)), F.bit_xor(line)).alias("CONTEUDO"))


def _unsettled(feed: DataFrame, done: DataFrame | None) -> DataFrame:
    """The lines of files that are new, or were rejected and have changed since.

    A file that was applied and has changed is an error: applying it again would count it twice, and
    leaving its new lines out would lose them."""
    if done is None:
        return feed
    settled = done.groupBy("arquivo").agg(F.max(F.col("STATUS") == "applied").alias("_applied"),
                                          F.collect_set("CONTEUDO").alias("_seen"))
    seen = file_contents(feed).join(settled, "arquivo").withColumn("_same", F.array_contains("_seen", F.col("CONTEUDO")))
    changed = seen.where(F.col("_applied") & ~F.col("_same")).select("arquivo").orderBy("arquivo").first()
    if changed:
        raise ValueError(f"staged file {changed['arquivo']} was applied and has changed since")
    return feed.join(seen.where("_same").select("arquivo"), "arquivo", "left_anti")


def apply_staged_files(spark: SparkSession, table: VersionedTable, initial_target: DataFrame, feed: DataFrame) -> DataFrame:
    """Applies the files of ``feed`` not yet settled in ``table``'s log and commits a new version.

    Returns the log rows of this step (empty when there was nothing new). Files that the log holds
    with the same content are skipped, so a retry never applies a file twice; a rejected file that
    was corrected is taken again. The lines of rejected files are kept, with the reason, in the
    table's ``_quarantine`` folder under the same commit number."""
    current = table.read()
    target = current if current is not None else initial_target.select(*PAYMENT_COLUMNS)
    pending = _unsettled(feed, table.log())
    work = f"{table.root}/_work/{uuid.uuid4().hex}"
    try:
        lines = stage(parse_feed(pending), f"{work}/lines")
        status = stage(file_status(lines), f"{work}/status")
        if status.isEmpty():
            return _empty_summary(spark)
        accepted = _accepted(lines, status)
        summary = merge_counts(accepted, status, target).join(file_contents(pending), "arquivo")
        merged = upsert(target, stage(latest_records(accepted), f"{work}/records"), KEYS)
        rejected = pending.join(status.where(F.col("STATUS") == "rejected").select("arquivo", "MOTIVO"), "arquivo")
        version = table.commit(merged, summary, {"quarantine": rejected.select("arquivo", "linha", "registro", "MOTIVO")})
        return table.log().where(F.col("version") == version).drop("version", "commit", "CONTEUDO")
    finally:
        remove_own_folder(spark, work)


def _accepted(lines: DataFrame, status: DataFrame) -> DataFrame:
    return (lines.where(F.col("well_formed"))
            .join(status.where(F.col("STATUS") == "applied").select("arquivo"), "arquivo", "left_semi"))


def _empty_summary(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "arquivo string, STATUS string, MOTIVO string, REGISTROS bigint, "
                                     "ATUALIZADOS bigint, INSERIDOS bigint")


def load_staged_payments_into(spark: SparkSession, state_root: str, initial_target: DataFrame, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs the load against the versioned table at ``state_root``; returns (table, log of this run)."""
    table = VersionedTable(spark, state_root)
    summary = apply_staged_files(spark, table, initial_target, feed)
    current = table.read()
    return (current if current is not None else initial_target.select(*PAYMENT_COLUMNS)), summary


# ---------------------------------------------------------------------------------------
# Reports over the payments table


def key_audit(payments: DataFrame, buckets: int = 1 << 19) -> DataFrame:
    """Keys that a one-row-per-key upsert cannot handle: NULL parts, or several rows.

    Key counts are a cheap aggregate over two columns. The keys it finds may be many, so only their hash
    buckets are broadcast, at most ``buckets`` small numbers whatever the table's size. Only rows in these
    buckets are then grouped by all 60 columns to count distinct rows (NULLs compare equal in grouping)."""
    unfit = (F.col("LINHAS") > 1) | F.col(KEYS[0]).isNull() | F.col(KEYS[1]).isNull()
    bucket = F.pmod(F.xxhash64(*KEYS), F.lit(buckets)).alias("_bucket")
    found = payments.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("LINHAS")).where(unfit).select(bucket).distinct()
    rows = payments.select(*PAYMENT_COLUMNS, bucket).join(F.broadcast(found), "_bucket", "left_semi")
    # A bucket holds all rows of its keys, and may hold sound keys too, which the last filter drops.
    return (rows.groupBy(*PAYMENT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
            .groupBy(*KEYS).agg(F.sum("_n").alias("LINHAS"), F.count(F.lit(1)).alias("DISTINTAS")).where(unfit))


def daily_confirmed_revenue_of(payments: DataFrame) -> DataFrame:
    return (payments.where(F.col("Situacao") == "C")
            .groupBy(F.to_date("Data").alias("DIA"), "TipoCompra")
            .agg(F.count(F.lit(1)).alias("PARCELAS"), F.sum("Valor").alias("VALOR")))


def status_mix_monthly(payments: DataFrame) -> DataFrame:
    per = payments.groupBy(month_start("Data").alias("MES"), F.upper(F.trim("Situacao")).alias("SITUACAO")).agg(
        F.count(F.lit(1)).alias("LINHAS"), F.count_distinct("CodigoPagamento").alias("PAGAMENTOS"))
    # One row per (month, status): a tiny, calendar-bounded result.
    return per.withColumn("PARTE", F.col("LINHAS") / F.sum("LINHAS").over(Window.partitionBy("MES")))


def chain_roots(payments: DataFrame) -> DataFrame:
    """For every payment, the original payment of its renewal chain and the number of links."""
    codes = payments.select("CodigoPagamento").where(F.col("CodigoPagamento").isNotNull()).distinct()
    links = (payments.where(F.col("CodigoPagamento").isNotNull() & F.col("CodigoPagamentoDe").isNotNull())
             .groupBy("CodigoPagamento").agg(F.min("CodigoPagamentoDe").alias("next")))
    followable = links.join(codes.withColumnRenamed("CodigoPagamento", "next"), "next", "left_semi")
    roots = follow_links(codes.withColumnRenamed("CodigoPagamento", "node"),
                         followable.select(F.col("CodigoPagamento").alias("node"), "next"))
    return roots.select(F.col("node").alias("CodigoPagamento"), F.col("root").alias("RAIZ"),
                        F.col("depth").cast("int").alias("PROFUNDIDADE"))


def value_quantiles(payments: DataFrame, accuracy: int = 1000) -> DataFrame:
    return (payments.where(F.col("Valor").isNotNull()).groupBy("TipoCompra")
            .agg(F.count(F.lit(1)).alias("N"), F.percentile_approx("Valor", [0.5, 0.9, 0.99], accuracy).alias("_q"))
            .select("TipoCompra", "N", F.col("_q")[0].alias("P50"), F.col("_q")[1].alias("P90"),
                    F.col("_q")[2].alias("P99")))


# ---------------------------------------------------------------------------------------
# Runners


def load_staged_payments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Applies the whole staged feed to the payments table; returns the resulting table."""
    state = out or f"{run_dir(spark, 'load_staged_payments')}/pagamentos"
    table, _ = load_staged_payments_into(spark, state, read_table(spark, root, "pagamentos"),
                                         read_table(spark, root, "pagamentos_json"))
    return table


def payments_merge_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per staged file of a load: applied or rejected, lines, rows updated and inserted. Only counts; no
    table is written."""
    lines = stage(parse_feed(read_table(spark, root, "pagamentos_json")).select("arquivo", "linha", "well_formed", "failed", *KEYS),
                  f"{run_dir(spark, 'payments_merge_summary')}/lines")
    status = file_status(lines)
    counts = merge_counts(_accepted(lines, status), status, read_table(spark, root, "pagamentos"))
    return counts.select("arquivo", "STATUS", "REGISTROS", "ATUALIZADOS", "INSERIDOS")


def typed_staged_payments(spark: SparkSession, root: str) -> DataFrame:
    """Every staged line typed into the 60 payment columns, with ``BEM_FORMADA`` (the line is one
    JSON object) and ``FALHAS`` (fields present but failing their typing rule); the common first
    step of the load, its error report and its stream, exposed for inspection."""
    lines = parse_feed(read_table(spark, root, "pagamentos_json"))
    return lines.select("arquivo", "linha", F.col("well_formed").alias("BEM_FORMADA"),
                        F.col("failed").alias("FALHAS"), *PAYMENT_COLUMNS)


def staged_payment_errors(spark: SparkSession, root: str) -> DataFrame:
    """Every problem of the staged feed. The feed is parsed once; only keys and failures are kept."""
    lines = parse_feed(read_table(spark, root, "pagamentos_json")).select("arquivo", "linha", "well_formed", "failed", *KEYS)
    return staged_errors(stage(lines, f"{run_dir(spark, 'staged_payment_errors')}/lines"))


def payments_target_key_audit(spark: SparkSession, root: str) -> DataFrame:
    return key_audit(read_table(spark, root, "pagamentos"))


def daily_confirmed_revenue(spark: SparkSession, root: str) -> DataFrame:
    return daily_confirmed_revenue_of(read_table(spark, root, "pagamentos"))


def payment_status_mix_monthly(spark: SparkSession, root: str) -> DataFrame:
    return status_mix_monthly(read_table(spark, root, "pagamentos"))


def payment_chain_roots(spark: SparkSession, root: str) -> DataFrame:
    return chain_roots(read_table(spark, root, "pagamentos"))


def approx_payment_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return value_quantiles(read_table(spark, root, "pagamentos"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables registered as views under their own names).

PAYMENTS_TARGET_KEY_AUDIT_SQL = """
WITH g AS (SELECT CodigoPagamento, NumeroParcela, count(*) AS LINHAS FROM pagamentos GROUP BY 1, 2),
d AS (SELECT CodigoPagamento, NumeroParcela, count(*) AS DISTINTAS FROM (SELECT DISTINCT * FROM pagamentos)
      GROUP BY 1, 2)
SELECT g.CodigoPagamento, g.NumeroParcela, g.LINHAS, d.DISTINTAS
FROM g JOIN d ON d.CodigoPagamento IS NOT DISTINCT FROM g.CodigoPagamento
             AND d.NumeroParcela IS NOT DISTINCT FROM g.NumeroParcela
WHERE g.LINHAS > 1 OR g.CodigoPagamento IS NULL OR g.NumeroParcela IS NULL
"""

DAILY_CONFIRMED_REVENUE_SQL = """
SELECT CAST(Data AS DATE) AS DIA, TipoCompra, count(*) AS PARCELAS, sum(Valor) AS VALOR
FROM pagamentos WHERE Situacao = 'C' GROUP BY 1, 2
"""

PAYMENT_STATUS_MIX_MONTHLY_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', Data) AS DATE) AS MES, upper(trim(Situacao, ' ')) AS SITUACAO,
                  count(*) AS LINHAS, count(DISTINCT CodigoPagamento) AS PAGAMENTOS
           FROM pagamentos GROUP BY 1, 2)
SELECT MES, SITUACAO, LINHAS, PAGAMENTOS, LINHAS / sum(LINHAS) OVER (PARTITION BY MES) AS PARTE FROM m
"""

PAYMENT_CHAIN_ROOTS_SQL = """
WITH RECURSIVE codes AS (SELECT DISTINCT CodigoPagamento AS c FROM pagamentos WHERE CodigoPagamento IS NOT NULL),
links AS (SELECT p.CodigoPagamento AS c, min(p.CodigoPagamentoDe) AS nxt FROM pagamentos p
          WHERE p.CodigoPagamento IS NOT NULL AND p.CodigoPagamentoDe IS NOT NULL GROUP BY 1),
follow AS (SELECT l.c, l.nxt FROM links l JOIN codes k ON k.c = l.nxt),
walk(start, cur, depth, path) AS (
  SELECT c, c, 0, [c] FROM codes
  UNION ALL
  SELECT w.start, f.nxt, w.depth + 1, list_append(w.path, f.nxt)
  FROM walk w JOIN follow f ON f.c = w.cur
  WHERE NOT list_contains(w.path, f.nxt)),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY start ORDER BY depth DESC) AS rn FROM walk)
         WHERE rn = 1)
SELECT start AS CodigoPagamento,
       CASE WHEN EXISTS (SELECT 1 FROM follow f WHERE f.c = last.cur) THEN NULL ELSE cur END AS RAIZ,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM follow f WHERE f.c = last.cur) THEN NULL ELSE depth END AS INTEGER)
         AS PROFUNDIDADE
FROM last
"""

# Exact per-group sorted values; the approximate job is checked against its rank-error bound.
PAYMENT_VALUES_SQL = """
SELECT TipoCompra, list(Valor ORDER BY Valor) AS vals FROM pagamentos WHERE Valor IS NOT NULL GROUP BY 1
"""
