"""Identifies the language of texts by combining evidence in Bayes' rule.

Evidence for each language is added up in logarithms: how likely its letter triples make the text, how
often texts of the language carry the declared markup language, and how common the language is on the
host. A host's shares are smoothed towards those of its address suffix, and these towards the whole
table's, so a host with few pages speaks softly. Shares and declarations are counted over all rows by
grouped sums of what the text alone suggests. One more candidate, ``und``, has every triple equally
likely; it wins where a text resembles no known language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.sampling import distinct_texts
from tessera.llm.words import NOT_LETTERS, small_batches, text_bytes
from tessera.session import run_dir, stage

UNKNOWN = "und"
_BITS = 16
_LETTER = np.arange(256, dtype=np.uint32)
_LETTER[65:91] += 32
_LETTER[NOT_LETTERS] = 32


class TextModel(NamedTuple):
    languages: list[str]
    log_likelihood: np.ndarray  # a row for each hashed triple, a column for each language


def _triples(column: pa.Array, block_bytes: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of texts: first row, hashed letter triples, and where each text's begin."""
    data, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        last = min(len(column), max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1))
        own, cuts = _LETTER[data[offsets[first]: offsets[last]]], offsets[first: last + 1] - offsets[first]
        before, after = np.roll(own, 1), np.roll(own, -1)
        filled = cuts[:-1][np.diff(cuts) > 0]
        before[filled] = 32
        after[np.append(filled[1:], len(own))[: len(filled)] - 1] = 32
        at = np.flatnonzero(own != 32)
        mixed = (before[at] * np.uint32(65599) + own[at]) * np.uint32(65599) + after[at]
        yield first, (mixed * np.uint32(2654435761)) >> np.uint32(32 - _BITS), np.searchsorted(at, cuts)
        first = last


def train(docs: DataFrame, most_texts: int = 1000) -> TextModel:
    """Learns triples from at most ``most_texts`` texts of each ``lang`` (see ``sampling``), so rare languages are known too.

    Only sums per language and triple reach the driver. Without labelled texts only ``und`` is known."""
    labelled = distinct_texts(docs.select("lang", "text"), most_texts, "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            langs = np.array(batch.column("lang").to_pylist())
            for first, triples, bounds in _triples(batch.column("text")):
                owner = np.repeat(langs[first: first + len(bounds) - 1], np.diff(bounds))
                for lang in np.unique(owner):
                    ids, n = np.unique(triples[owner == lang], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([str(lang)] * len(ids)), pa.array(ids.astype("i4")), pa.array(n)],
                                                     names=["lang", "triple", "n"])

    sums = (labelled.mapInArrow(count, "lang string, triple int, n long").groupBy("lang", "triple")
            .agg(F.sum("n").alias("n")).toArrow().to_pandas())
    languages = sorted(sums.lang.unique())
    table = np.full((1 << _BITS, len(languages) + 1), 0.05)
    table[sums.triple, np.searchsorted(languages, sums.lang)] += sums.n
    return TextModel([*languages, UNKNOWN], np.log(table / table.sum(0)).astype("f4"))


def text_evidence(rows: DataFrame, model: TextModel, tempering: float = 0.1, keep_text: bool = False) -> DataFrame:
    """``rows`` with ``_evidence``, each language's log-likelihood, and ``_letters``, in place of ``_text`` or beside it.

    Neighbouring triples overlap and so tell less than independent ones would; ``tempering`` scales their
    sum down accordingly."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sums, letters = np.zeros((batch.num_rows, len(model.languages))), np.zeros(batch.num_rows, np.int64)
            for first, triples, bounds in _triples(batch.column("_text")):
                letters[first: first + len(bounds) - 1] = np.diff(bounds)
                for k in range(len(model.languages)):
                    total = np.concatenate([[0], model.log_likelihood[triples, k].astype(float).cumsum()])
                    sums[first: first + len(bounds) - 1, k] = tempering * np.diff(total[bounds])
            evidence = pa.ListArray.from_arrays(pa.array(np.arange(0, sums.size + 1, sums.shape[1]), pa.int32()), pa.array(sums.ravel()))
            kept = [c for c in batch.schema.names if keep_text or c != "_text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), evidence, pa.array(letters)],
                                             names=[*kept, "_evidence", "_letters"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in (rows if keep_text else rows.drop("_text")).schema)
    return rows.mapInArrow(run, f"{schema}, _evidence array<double>, _letters long")


def identify(rows: DataFrame, model: TextModel, text: Column, declared: Column, suffix: Column, host: Column,
             keep: list[str], weight: float = 20.0, keep_text: bool = False) -> DataFrame:
    """Columns ``keep`` of ``rows`` with ``language`` and ``confidence``, its posterior probability.

    ``declared``, ``suffix`` and ``host`` may be NULL, which is counted like any other value. ``weight`` is
    how many rows of its own a host needs to count as much as its suffix. A text without letters (NULL and
    empty ones too) has a NULL language and confidence. Names in ``keep`` may not start with an underscore. With
    ``keep_text`` the text comes back as ``_text``, which spares a caller who needs it a second copy in ``keep``.
    """
    languages, work = model.languages, run_dir(rows.sparkSession, "identify_languages")
    some = lambda c: F.coalesce(c.cast("string"), F.lit("\0"))  # joins and groups treat NULL as a value
    seen = stage(text_evidence(rows.select(*keep, text.alias("_text"), some(F.lower(F.trim(declared))).alias("_declared"),
                                           some(suffix).alias("_suffix"), some(host).alias("_host")), model, keep_text=keep_text),
                 f"{work}/text")
    guess = F.array_position("_evidence", F.array_max("_evidence"))
    tallies = [F.sum(F.when((guess == k + 1) & (F.col("_letters") > 0), 1.0).otherwise(0.0)).alias(f"n{k}")
               for k in range(len(languages))]
    hosts = seen.groupBy("_suffix", "_host").agg(*tallies)
    columns = [f"n{k}" for k in range(len(languages))]
    suffixes = hosts.groupBy("_suffix").agg(*(F.sum(c).alias(c) for c in columns))
    overall = suffixes.agg(*(F.sum(c).alias(c) for c in columns)).first()
    total = sum(overall[c] or 0 for c in columns)
    base = [((overall[c] or 0) + 1) / (total + len(columns)) for c in columns]

    def smoothed(values: list[Column], towards: list[Column]) -> Column:
        n = sum(values[1:], values[0])
        return F.array(*((v + weight * t) / (n + weight) for v, t in zip(values, towards, strict=True)))

    by_suffix = suffixes.select("_suffix", smoothed([F.col(c) for c in columns], [F.lit(b) for b in base]).alias("_shares"))
    # Stored, so that their sizes are known: where hosts are few, the texts need no shuffle to meet their priors.
    priors = stage(hosts.join(by_suffix, "_suffix").select("_suffix", "_host", smoothed(
        [F.col(c) for c in columns], [F.col("_shares")[k] for k in range(len(columns))]).alias("_prior")), f"{work}/priors")
    said = seen.groupBy("_declared").agg(*tallies)
    # How often each language comes with this declaration, against how often it comes at all.
    fits = stage(said.select("_declared", F.array(*(
        (F.col(c) + 0.5) / ((overall[c] or 0) + 50.0) for c in columns)).alias("_fit")), f"{work}/declared")
    posts = seen.join(priors, ["_suffix", "_host"]).join(fits, "_declared").withColumn("_log", F.array(*(
        F.col("_evidence")[k] + F.log(F.col("_prior")[k]) + F.log(F.col("_fit")[k]) for k in range(len(languages)))))
    top = F.array_max("_log")
    return posts.select(
        *keep, *(["_text"] if keep_text else []), F.when(F.col("_letters") > 0, F.element_at(F.array(*map(F.lit, languages)), F.array_position("_log", top).cast("int"))
                      ).alias("language"),
        F.when(F.col("_letters") > 0, 1 / F.aggregate(F.transform("_log", lambda x: F.exp(x - top)), F.lit(0.0), lambda a, x: a + x)
               ).alias("confidence"))


def page_languages(spark, root: str) -> DataFrame:
    """The language of every web page: ``page_id, url, declared, language, confidence``.

    Text models come from the labelled documents; the markup's ``lang``, the address's last label and the
    host are the other evidence."""
    docs, pages = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "pages"))
    host = F.lower(F.regexp_extract("url", r"^\w+://([^/?#:]+)", 1))
    rows = pages.select("page_id", "url", "html", host.alias("host"),
                        F.nullif(F.regexp_extract("html", r"(?i)<html[^>]*\blang=[\"']?([\w-]+)", 1), F.lit("")).alias("declared"))
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&\w+;", " ")
    return identify(rows, train(docs), text, F.col("declared"), F.regexp_extract("host", r"([^.]*)$", 1), F.col("host"),
                    ["page_id", "url", "declared"])
