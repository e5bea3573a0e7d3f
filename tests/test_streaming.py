"""Streaming jobs: after all input has arrived they equal the batch jobs, whatever the batch
boundaries, and a restart from the checkpoint neither loses nor double-counts input."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.plans import audience, draws, generation, payments
from tessera.sources.sinks import VersionedTable
from tessera.streaming import jobs
from tests.oracle import spark_rows

STATIC = ["grupos", "concursos", "loterias", "pagamentos"]


@pytest.fixture(scope="module")
def split_root(spark, sf001):
    """A copy of the tables with each streamed table split into several files written one after
    another, so the file source sees them as separate arrivals."""
    root = tempfile.mkdtemp(prefix="tessera-stream-")
    for name in STATIC:
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    return root


def _write_parts(spark, src, dest, name, order_col, parts, first=None):
    df = spark.read.parquet(f"{src}/{name}.parquet")
    keys = sorted(r[0] for r in df.select(order_col).distinct().collect() if r[0] is not None)
    chunks = [keys[i::parts] for i in range(parts)] if order_col != "arquivo" else \
        [keys[i * len(keys) // parts:(i + 1) * len(keys) // parts] for i in range(parts)]
    nulls = df.where(F.col(order_col).isNull())
    for i, chunk in enumerate(chunks[:first] if first else chunks):
        part = df.where(F.col(order_col).isin(chunk))
        if i == 0:
            part = part.unionByName(nulls)
        part.coalesce(1).write.mode("append").parquet(f"{dest}/{name}.parquet")
    return chunks


def test_contest_sales_restart(spark, sf001, split_root):
    root = tempfile.mkdtemp(prefix="tessera-sales-", dir=split_root)
    for name in STATIC:
        os.symlink(f"{split_root}/{name}.parquet", f"{root}/{name}.parquet")
    _write_parts(spark, sf001, root, "participacoes", "CodigoPagamento", 4, first=2)
    out, ck = f"{root}/_out", f"{root}/_ck"
    jobs.contest_sales_stream(spark, root, out, ck, max_files_per_trigger=1)
    df = spark.read.parquet(f"{sf001}/participacoes.parquet")
    keys = sorted(r[0] for r in df.select("CodigoPagamento").distinct().collect())
    for i in (2, 3):
        df.where(F.col("CodigoPagamento").isin(keys[i::4])).coalesce(1).write.mode("append").parquet(
            f"{root}/participacoes.parquet")
    got = jobs.contest_sales_stream(spark, root, out, ck, max_files_per_trigger=1)
    assert spark_rows(got) == spark_rows(audience.contest_shares_by_origin(spark, sf001))


def test_generation_daily_in_batches(spark, sf001, split_root):
    root = tempfile.mkdtemp(prefix="tessera-gen-", dir=split_root)
    _write_parts(spark, sf001, root, "geracao", "nom_usina", 3)
    got = jobs.generation_daily_stream(spark, root, max_files_per_trigger=1)
    assert spark_rows(got, 9) == spark_rows(generation.daily_generation_by_subsystem(spark, sf001), 9)


def test_live_token_counts_in_batches(spark, sf001, split_root):
    root = tempfile.mkdtemp(prefix="tessera-tok-", dir=split_root)
    for name in ("concursos", "loterias"):
        os.symlink(f"{split_root}/{name}.parquet", f"{root}/{name}.parquet")
    _write_parts(spark, sf001, root, "resultados", "CodigoConcurso", 3)
    got = jobs.live_token_counts_stream(spark, root, max_files_per_trigger=1)
    assert spark_rows(got) == spark_rows(draws.token_frequency(spark, sf001))


def test_payment_stream_equals_batch_load(spark, sf001, split_root):
    root = tempfile.mkdtemp(prefix="tessera-pay-", dir=split_root)
    os.symlink(f"{split_root}/pagamentos.parquet", f"{root}/pagamentos.parquet")
    _write_parts(spark, sf001, root, "pagamentos_json", "arquivo", 3)
    got = jobs.payments_stream_upsert(spark, root, max_files_per_trigger=1)
    assert spark_rows(got) == spark_rows(payments.load_staged_payments(spark, sf001))


def test_a_running_stream_applies_files_by_itself(spark, sf0001):
    root = tempfile.mkdtemp(prefix="tessera-live-pay-")
    os.symlink(f"{sf0001}/pagamentos.parquet", f"{root}/pagamentos.parquet")
    feed = spark.read.parquet(f"{sf0001}/pagamentos_json.parquet").orderBy("arquivo", "linha").toPandas()
    cuts = [0, len(feed) // 3 + 1, 2 * len(feed) // 3 + 1, len(feed)]  # parts in order; files may be cut in two
    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        os.makedirs(f"{root}/pagamentos_json.parquet", exist_ok=True)
        feed[a:b].to_parquet(f"{root}/pagamentos_json.parquet/{i}.parquet", index=False)
        os.utime(f"{root}/pagamentos_json.parquet/{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    state = f"{root}/state"
    jobs._wait(jobs.payments_upsert_query(spark, root, state, f"{root}/checkpoint", max_files_per_trigger=1))
    table = VersionedTable(spark, state)
    applied = {r.arquivo for r in table.log().select("arquivo").collect()}
    assert applied == set(feed.arquivo) - {feed.arquivo.max()}  # the last file may go on
    want = spark_rows(payments.load_staged_payments(spark, sf0001))
    assert spark_rows(jobs.apply_feed(spark, root, state)) == want
    versions = table.current_version()
    assert spark_rows(jobs.apply_feed(spark, root, state)) == want and table.current_version() == versions


def test_payment_stream_from_staged_files(spark, sf001, split_root):
    root = tempfile.mkdtemp(prefix="tessera-files-", dir=split_root)
    os.symlink(f"{split_root}/pagamentos.parquet", f"{root}/pagamentos.parquet")
    staged = os.path.join(root, "staged")
    os.mkdir(staged)
    lines = spark.read.parquet(f"{sf001}/pagamentos_json.parquet").orderBy("arquivo", "linha").collect()
    files: dict[str, list[str]] = {}
    for r in lines:
        files.setdefault(r["arquivo"], []).append(r["registro"])
    for i, name in enumerate(sorted(files)):
        path = os.path.join(staged, name)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(files[name]) + "\n")
        # Files land one after another, in name order.
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    got = jobs.payments_stream_upsert(spark, root, max_files_per_trigger=2, staged_path=staged)
    assert spark_rows(got) == spark_rows(payments.load_staged_payments(spark, sf001))


def test_live_token_counts_snapshot_and_restart(spark, sf001, split_root):
    root = tempfile.mkdtemp(prefix="tessera-live-", dir=split_root)
    partial = tempfile.mkdtemp(prefix="tessera-live-partial-", dir=split_root)
    for folder in (root, partial):
        for name in ("concursos", "loterias"):
            os.symlink(f"{split_root}/{name}.parquet", f"{folder}/{name}.parquet")
    chunks = _write_parts(spark, sf001, root, "resultados", "CodigoConcurso", 3, first=2)
    _write_parts(spark, sf001, partial, "resultados", "CodigoConcurso", 3, first=2)
    out, ck = f"{root}/_out", f"{root}/_ck"
    first = jobs.live_token_counts_stream(spark, root, out=out, checkpoint=ck, max_files_per_trigger=1)
    assert spark_rows(first) == spark_rows(draws.token_frequency(spark, partial))
    df = spark.read.parquet(f"{sf001}/resultados.parquet")
    df.where(F.col("CodigoConcurso").isin(chunks[2])).coalesce(1).write.mode("append").parquet(
        f"{root}/resultados.parquet")
    final = jobs.live_token_counts_stream(spark, root, out=out, checkpoint=ck, max_files_per_trigger=1)
    assert spark_rows(final) == spark_rows(draws.token_frequency(spark, sf001))
