"""Structured Streaming versions of the incremental jobs.

Each job reads one raw table as an append-only stream, joins static lookups, and keeps a
running aggregate in Spark's state store. Contest sales and daily generation publish only the
keys each batch changed; live token counts publish the full current counts every batch. Every micro-batch is partially aggregated before
its shuffle to the state store, so a hot key (the year-end special contest, a busy day)
arrives there as one updated row per batch and never holds back the other keys. No job
uses a watermark: late readings and late result rows must still be counted, and the state
is bounded by the result size (contests x origins, days x subsystems, games x tokens).

The final result after all input has arrived equals the batch job of the same name, whatever
the batch boundaries, because every aggregate is a sum or count.

``*_query`` functions start the query (for continuous runs); the runners process everything
available now, wait, and return the newest published result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.joins import salted_key_join
from tessera.plans import audience, draws, generation
from tessera.plans.payments import PAYMENT_COLUMNS, apply_staged_files
from tessera.session import run_dir
from tessera.sources.sinks import VersionedTable
from tessera.sources.staged import read_staged_files_stream
from tessera.sources.tables import read_table, read_table_stream
from tessera.streaming.publish import latest_by_key, latest_published, publish_complete, publish_updates


def _paths(spark: SparkSession, job: str, out: str | None, checkpoint: str | None) -> tuple[str, str]:
    if out and checkpoint:
        return out, checkpoint
    base = run_dir(spark, job)
    return out or f"{base}/out", checkpoint or f"{base}/checkpoint"


def _wait(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _finish(spark: SparkSession, query: StreamingQuery, out: str) -> DataFrame:
    _wait(query)
    return latest_published(spark, out)


# --- contest sales -----------------------------------------------------------------------


def contest_sales_query(spark: SparkSession, root: str, out: str, checkpoint: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    parts = read_table_stream(spark, root, "participacoes", max_files_per_trigger)
    pools = read_table(spark, root, "grupos").select("CodigoGrupo", "ValorCota", "Origem")
    # Pools that are heavy when the query starts are spread over several tasks of each batch.
    rows = salted_key_join(parts.select("CodigoGrupo", "CodigoConcurso", "Cotas"), pools, "CodigoGrupo",
                           source=read_table(spark, root, "participacoes"))
    return publish_updates(audience.shares_by_origin_totals(rows), out, checkpoint, available_now)


def contest_sales_stream(spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Totals per contest and origin; each batch publishes only the (contest, origin) pairs it
    changed, and the result is the latest row per pair."""
    out, checkpoint = _paths(spark, "contest_sales_stream", out, checkpoint)
    q = contest_sales_query(spark, root, out, checkpoint, True, max_files_per_trigger)
    _wait(q)
    return latest_by_key(spark, out, ["CodigoConcurso", "Origem"])


# --- daily generation --------------------------------------------------------------------


def generation_daily_query(spark: SparkSession, root: str, out: str, checkpoint: str, available_now: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    raw = read_table_stream(spark, root, "geracao", max_files_per_trigger)
    daily = (generation.readings_of(raw)
             .groupBy(F.to_date("din_instante").alias("Data"), "nom_subsistema")
             .agg(F.sum("val_geracao").alias("_v"))
             .select("Data", "nom_subsistema", F.coalesce("_v", F.lit(0.0)).alias("val_geracao")))
    return publish_updates(daily, out, checkpoint, available_now)


def generation_daily_stream(spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily totals per subsystem; a late reading re-publishes the corrected total of its day."""
    out, checkpoint = _paths(spark, "generation_daily_stream", out, checkpoint)
    q = generation_daily_query(spark, root, out, checkpoint, True, max_files_per_trigger)
    _wait(q)
    return latest_by_key(spark, out, ["Data", "nom_subsistema"])


# --- live token counts -------------------------------------------------------------------


def token_counts_query(spark: SparkSession, root: str, out: str, checkpoint: str, as_of=draws.DEFAULT_AS_OF,
                       available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    results = read_table_stream(spark, root, "resultados", max_files_per_trigger)
    windowed = draws.contests_in_window(read_table(spark, root, "concursos"), as_of)
    counts = draws.token_counts(results, windowed, read_table(spark, root, "loterias")).drop("AS_OF")
    return publish_complete(counts, out, checkpoint, available_now)


def live_token_counts_stream(spark: SparkSession, root: str, as_of=draws.DEFAULT_AS_OF, out: str | None = None,
                             checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    out, checkpoint = _paths(spark, "live_token_counts_stream", out, checkpoint)
    q = token_counts_query(spark, root, out, checkpoint, as_of, True, max_files_per_trigger)
    return _finish(spark, q, out)


# --- payment upserts ---------------------------------------------------------------------


_FEED = "arquivo string, linha bigint, registro string, batch bigint"


def payments_upsert_query(spark: SparkSession, root: str, state: str, checkpoint: str, available_now: bool = True,
                          max_files_per_trigger: int | None = None, staged_path: str | None = None,
                          apply_every: int | None = 1) -> StreamingQuery:
    """Loads staged payment files as they land. The table is a ``VersionedTable`` at ``state``.

    Each micro-batch adds its lines to the table's ``_feed`` folder, in a folder of its own that a repeated batch
    replaces. Every ``apply_every``-th one then applies the files gathered so far; each application writes the whole table,
    so a busy feed is better served every ten batches, say. Files must arrive in name order for that. With None, nothing
    is applied until ``apply_feed`` is called, and files may arrive in any order.

    The feed is the ``pagamentos_json`` table of ``root`` as it grows, or, with ``staged_path``, the staged JSON Lines
    files landing in that folder (each file whole in one batch). A growing table may hold a file's lines in several
    parts; such a file is applied once a later one has begun, the last by ``apply_feed``."""
    if staged_path:
        feed = read_staged_files_stream(spark, staged_path, max_files_per_trigger=max_files_per_trigger)
    else:
        feed = read_table_stream(spark, root, "pagamentos_json", max_files_per_trigger)
    whole = bool(staged_path) or (available_now and not max_files_per_trigger)
    # An empty first part, so that a run without any new line finds a feed to read.
    spark.createDataFrame([], "arquivo string, linha bigint, registro string").write.mode("overwrite").parquet(f"{state}/_feed/batch=-1")

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.select("arquivo", "linha", "registro").write.mode("overwrite").parquet(f"{state}/_feed/batch={batch_id}")
        if apply_every and (batch_id + 1) % apply_every == 0:
            apply_feed(spark, root, state, whole)

    writer = feed.writeStream.foreachBatch(keep).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def payments_stream_upsert(spark: SparkSession, root: str, state: str | None = None, checkpoint: str | None = None,
                           max_files_per_trigger: int | None = None, staged_path: str | None = None,
                           apply_every: int | None = 1) -> DataFrame:
    """Loads everything that has landed, in micro-batches, and returns the payments table."""
    state, checkpoint = _paths(spark, "payments_stream_upsert", state, checkpoint)
    _wait(payments_upsert_query(spark, root, state, checkpoint, True, max_files_per_trigger, staged_path, apply_every))
    return apply_feed(spark, root, state)


def apply_feed(spark: SparkSession, root: str, state: str, last_is_whole: bool = True) -> DataFrame:
    """Applies the staged files gathered below ``state`` that are not settled yet; returns the payments table.

    ``last_is_whole=False`` leaves the last file, of which more lines may come. How far the feed is settled is noted in
    ``_settled``: of the batches up to ``last``, only the lines of the file left open are read again, from ``first`` on."""
    table, initial = VersionedTable(spark, state), read_table(spark, root, "pagamentos")
    feed, noted = spark.read.schema(_FEED).parquet(f"{state}/_feed"), latest_published(spark, f"{state}/_settled")
    if noted is not None:
        n = noted.first()
        feed = feed.where((F.col("batch") > n["last"]) | ((F.col("batch") >= n["first"]) & (F.col("arquivo") == n["arquivo"])))
    # The last file by name, with the first batch that holds it.
    newest = F.max(F.struct("arquivo", (-F.col("batch")).alias("first")))
    got = feed.agg(newest.alias("newest"), F.max("batch").alias("last")).first()
    if got["newest"] is not None:
        name, first, last = got["newest"]["arquivo"], -got["newest"]["first"], got["last"]
        apply_staged_files(spark, table, initial, (feed if last_is_whole else feed.where(F.col("arquivo") < name)).drop("batch"))
        note = [(last, last + 1, None) if last_is_whole else (last, first, name)]
        spark.createDataFrame(note, "last bigint, first bigint, arquivo string").write.mode("overwrite").parquet(f"{state}/_settled/batch={last}")
    current = table.read()
    return current if current is not None else initial.select(*PAYMENT_COLUMNS)


__all__ = ["contest_sales_stream", "generation_daily_stream", "live_token_counts_stream", "payments_stream_upsert",
           "contest_sales_query", "generation_daily_query", "token_counts_query", "payments_upsert_query", "apply_feed"]
