"""Removes byte strings of a given length that a corpus holds more than once, wherever they start.

Every string has one anchor, the place of the smallest hash among its short runs of bytes. Equal strings have
equal anchors, so only strings around anchors that occur again can repeat; the text around these is cut out as
a context, which covers all starts with that anchor. Contexts of an anchor form a shard. Those that share too little
around the anchor with any other are left out. The suffix array of the rest (see ``suffixes``), sorted as deep as the
strings are long, puts equal strings side by side. An anchor with very many different contexts is dealt out over
several shards; their sorted strings are then merged by binary search on fingerprints.

Equal texts and equal contexts are recognised before that and compared once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import bitmap
from tessera.llm.suffixes import equal_strings
from tessera.llm.words import mix, small_batches, text_bytes
from tessera.session import run_dir, stage

GRAM = 32  # bytes hashed for an anchor
SEGMENT = 1 << 20  # bytes of text handled at once
SHARD_CONTEXTS = 1024  # contexts of one anchor that share a shard
_M = 0xD6E8FEB86659FD93
_VALUES = np.random.default_rng(400).integers(1, 2**63, 256, dtype=np.uint64)


class _Powers:
    """Powers of a multiplier and its inverse, for hashes of any part of a text from running sums."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            both = []
            for factor in (_M, pow(_M, -1, 1 << 64)):
                steps = np.full(n + (n >> 2), factor, np.uint64)
                steps[0] = 1
                both.append(np.multiply.accumulate(steps))
            cls.up, cls.down = both
        return cls.up, cls.down


def _running(text: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_VALUES[text] * _Powers.upto(len(text) + 1)[0][: len(text)], out=sums[1:])
    return sums


def _part_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * _Powers.upto(len(sums))[1][starts] + (ends - starts).astype(np.uint64))


def anchors(column: pa.Array, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For segments of texts: rows, first and last starts with one anchor, the anchor's hash, the hash of the
    context from the first start to the end of the last string, the context's place in the segment, the segment, and
    the anchor's place in the context."""
    data, offsets = text_bytes(column)
    row = 0
    while row < len(column):
        size = offsets[row + 1] - offsets[row]
        if size > SEGMENT:  # a long text in segments that overlap by one string
            for at in range(0, int(size - length + 1), SEGMENT):
                piece = data[offsets[row] + at: offsets[row] + min(at + SEGMENT + length - 1, size)]
                yield _anchors_of(piece, np.array([0, len(piece)]), np.array([row]), np.array([at]), length)
            row += 1
            continue
        last = int(np.searchsorted(offsets, offsets[row] + SEGMENT, "right")) - 1
        last = min(max(last, row + 1), len(column))
        cuts = offsets[row: last + 1] - offsets[row]
        yield _anchors_of(data[offsets[row]: offsets[last]], cuts, np.arange(row, last), np.zeros(last - row, np.int64), length)
        row = last


def _anchors_of(text: np.ndarray, cuts: np.ndarray, rows: np.ndarray, shifts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    if len(text) < length:
        none = np.empty(0, np.int64)
        return none, none, none, none.view(np.uint64), none.view(np.uint64), none, text, none
    sums = _running(text)
    at = np.arange(len(text) - GRAM + 1)
    grams = _part_hashes(sums, at, at + GRAM)
    low = np.uint64((1 << 22) - 1)
    least, width, window = (grams & ~low) | at.astype(np.uint64), 1, length - GRAM + 1
    while width * 2 <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if window > width:
        least = np.minimum(least[: len(least) - (window - width)], least[window - width:])
    owner = np.searchsorted(cuts, np.arange(len(least)), "right") - 1
    valid = np.flatnonzero(np.arange(len(least)) + length <= cuts[owner + 1])
    place, owner = (least[valid] & low).astype(np.int64), owner[valid]
    new = np.concatenate([[True], (np.diff(place) != 0) | (np.diff(owner) != 0)]) if len(valid) else np.empty(0, bool)
    first = valid[new]
    last = valid[np.append(np.flatnonzero(new)[1:], len(valid)) - 1] if len(valid) else first
    shift = shifts[owner[new]] - cuts[owner[new]]
    # Where the anchor stands in the context is part of what equal contexts share.
    context = mix(_part_hashes(sums, first, last + length) + (place[new] - first).astype(np.uint64))
    return rows[owner[new]], first + shift, last + shift, grams[place[new]], context, first, text, place[new] - first


def _shard(texts: list[np.ndarray], starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every start of every context (``starts`` many each): its context, its place in it, and a number that
    equal strings share."""
    text = np.concatenate(texts)
    begin = np.concatenate([[0], np.cumsum([len(t) for t in texts])])[:-1]
    number = equal_strings(text, length)
    of = np.repeat(np.arange(len(texts)), starts)
    at = np.arange(len(of)) - np.repeat(starts.cumsum() - starts, starts)
    return of, at, number[begin[of] + at]


def _may_repeat(texts: list[np.ndarray], anchor: np.ndarray, length: int) -> np.ndarray:
    """Whether each context may share a string with another of these.

    A string holds its anchor, and at least half of what else it holds stands on one side of it. So contexts that share
    a string agree in that many bytes before the anchor or after it."""
    sizes = np.array([len(t) for t in texts])
    at = sizes.cumsum() - sizes + anchor
    half = (length - GRAM) // 2
    sums = _running(np.concatenate(texts))
    out = np.zeros(len(texts), bool)
    for before, after in ((half, 0), (0, half)):
        wide = np.flatnonzero((anchor >= before) & (anchor + GRAM + after <= sizes))
        _, back, count = np.unique(_part_hashes(sums, at[wide] - before, at[wide] + GRAM + after), return_inverse=True, return_counts=True)
        out[wide[count[back] > 1]] = True
    return out


def _stretches(of: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Consecutive places of one context as first and last."""
    if not len(of):
        return of, at, at
    cut = np.flatnonzero((np.diff(of) != 0) | (np.diff(at) != 1))
    first, last = np.append(0, cut + 1), np.append(cut, len(of) - 1)
    return of[first], at[first], at[last]


def _compare(length: int, slices: int):
    """Finds equal strings among the contexts of each shard, read in order of their shard.

    Repeated strings come out as stretches of starts. Strings of an anchor with several shards also come out with
    a fingerprint: each distinct one once, with its start if it is still alone. Fingerprints leave in packed lists,
    one for each slice of their range."""
    def flush(held: list[pa.Table]) -> pa.RecordBatch:
        table = pa.concat_tables(held)
        texts = [np.frombuffer(b.as_buffer(), np.uint8) for b in table.column("bytes")]
        # An anchor's other shards may hold what a context shares, so there every context stays.
        stay = np.flatnonzero(_may_repeat(texts, table.column("anchor_at").to_numpy(), length) | (table.column("shards").to_numpy() > 1))
        table, texts = table.take(pa.array(stay)), [texts[i] for i in stay.tolist()]
        of, at, number = _shard(texts, table.column("starts").to_numpy(), length)
        _, first, back, count = np.unique(number, return_index=True, return_inverse=True, return_counts=True)
        again = count[back] > 1
        row, low, high = _stretches(of[again], at[again])
        spread = table.column("shards").to_numpy() > 1
        send = first[spread[of[first]]]
        begin = np.concatenate([[0], np.cumsum([len(t) for t in texts])])[:-1]
        places = begin[of[send]] + at[send]
        prints = _part_hashes(_running(np.concatenate(texts)), places, places + length) if len(send) else np.empty(0, np.uint64)
        context = table.column("context").to_numpy()
        own = np.stack([prints.view(np.int64), context[of[send]], np.where(again[send], -1, at[send])], 1)
        slice_of = (prints % np.uint64(slices)).astype(np.int64)
        own = own[by := np.argsort(slice_of, kind="stable")]
        cuts = np.searchsorted(slice_of[by], np.arange(slices + 1))
        filled = np.flatnonzero(np.diff(cuts))
        packed = [own[cuts[i]: cuts[i + 1]].tobytes() for i in filled]
        none = [None] * len(filled)
        return pa.RecordBatch.from_arrays(
            [pa.array([*context[row].tolist(), *none], pa.int64()), pa.array([*low.tolist(), *none], pa.int64()),
             pa.array([*high.tolist(), *none], pa.int64()), pa.array([None] * len(row) + filled.tolist(), pa.int64()),
             pa.array([None] * len(row) + packed, pa.binary())], names=["context", "low", "high", "slice", "prints"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        size = 0
        for batch in batches:
            shard = batch.column("shard").to_numpy()
            ends = np.append(np.flatnonzero(np.diff(shard)) + 1, len(shard)).tolist() if len(shard) else []
            start = 0
            for end in ends:
                same = held and held[-1].column("shard")[-1].as_py() == shard[start]
                if size > SEGMENT and not same:
                    yield flush(held)
                    held, size = [], 0
                part = pa.Table.from_batches([batch.slice(start, end - start)])
                held.append(part)
                size += part.column("bytes").nbytes
                start = end
        if held:
            yield flush(held)
    return run


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Starts whose string another shard holds too, found by binary search in the sorted fingerprints."""
    packed = [np.frombuffer(b.as_buffer(), np.int64) for batch in batches for b in batch.column("prints")]
    if packed:
        prints, context, start = np.concatenate(packed).reshape(-1, 3).T
        ordered = np.sort(prints)
        several = np.searchsorted(ordered, prints, "right") - np.searchsorted(ordered, prints, "left") > 1
        found = np.flatnonzero(several & (start >= 0))
        found = found[np.lexsort((start[found], context[found]))]
        numbers, of = np.unique(context[found], return_inverse=True)
        of, low, high = _stretches(of, start[found])
        yield pa.RecordBatch.from_arrays([pa.array(numbers[of]), pa.array(low), pa.array(high)], names=["context", "low", "high"])


def _text(kept: bytes) -> str:
    return kept.decode("utf-8", "replace")


def remove_repeats(docs: DataFrame, length: int = 400, finish: Callable[[bytes], str] = _text) -> DataFrame:
    """``docs`` (``doc_id, text``) without every byte that a string of ``length`` bytes covers which also starts
    anywhere else, in the same text or another.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``: the size of the text in UTF-8, the bytes removed, the
    number of separate stretches removed, and the bytes that stay, joined and passed through ``finish`` (by default
    they are read as text again; a cut may fall inside a character, whose rest is replaced). Strings are judged on the texts as they
    came, so all copies go. NULL texts count as empty; shorter texts than ``length`` stay whole, whatever repeats.
    """
    if length < GRAM:
        raise ValueError(f"length must be at least {GRAM}, the number of bytes hashed for an anchor")
    spark, work = docs.sparkSession, run_dir(docs.sparkSession, "remove_repeats")
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    long = docs.where(F.octet_length("text") >= length).select("text", "text_key")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            keys = batch.column("text_key").to_numpy()
            found = ((row, anchor) for row, _, _, anchor, *_ in anchors(batch.column("text"), length) if len(row))
            for _, parts in groupby(found, lambda part: part[0][-1]):  # a long text's segments count together
                row, anchor = (np.concatenate(x) for x in zip(*parts, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in _pairs(anchor, keys[row])], names=["key", "text_key", "n"])

    counted = stage(long.mapInArrow(count, "key long, text_key long, n long").groupBy("key").agg(
        F.min("text_key").alias("a"), F.max("text_key").alias("b"), F.max("n").alias("n")).where("a != b or n > 1").select("key"), f"{work}/anchors")
    again = spark.sparkContext.broadcast(bitmap.build(counted, 27))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        sent: set[int] = set()
        for batch in small_batches(batches):
            keys = batch.column("text_key").to_numpy()
            fresh = np.array([k not in seen and not seen.add(k) for k in keys.tolist()], bool)
            for row, low, high, anchor, context, place, text, anchor_at in anchors(batch.column("text"), length):
                keep = np.flatnonzero(fresh[row] & bitmap.holds(again.value, anchor))
                ends = place + (high - low) + length
                # A context's bytes leave a task once, however many texts hold it.
                parts = [None if c in sent or sent.add(c) else text[a:b].tobytes()
                         for c, a, b in zip(context[keep].tolist(), place[keep].tolist(), ends[keep].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[keep].view(np.int64)), pa.array(context[keep].view(np.int64)), pa.array(keys[row[keep]]),
                     pa.array(low[keep]), pa.array((high - low)[keep] + 1), pa.array(anchor_at[keep]), pa.array(parts, pa.binary())],
                    names=["anchor", "context", "text_key", "low", "starts", "anchor_at", "bytes"])

    found = stage(long.mapInArrow(cut, "anchor long, context long, text_key long, low long, starts long, anchor_at long, bytes binary"), f"{work}/found")
    members = found.select("anchor", "context", "text_key", "low", "starts").distinct()
    contexts = members.groupBy("anchor", "context").agg(F.count(F.lit(1)).alias("copies"))
    crowds = contexts.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shards = F.ceil(F.col("n") / SHARD_CONTEXTS)
    dealt = (found.where("bytes is not null").select("anchor", "context", "starts", "anchor_at", "bytes").join(crowds, "anchor").withColumn("shards", shards)
             .withColumn("shard", F.xxhash64("anchor", F.pmod("context", "shards")))
             .repartition("shard").dropDuplicates(["shard", "context"]).sortWithinPartitions("shard"))
    spread = crowds.withColumn("shards", shards).where("shards > 1").agg(F.sum("n")).first()[0] or 0
    slices = 1 + spread // SHARD_CONTEXTS  # lists of fingerprints keep their size as contexts grow in number
    compared = stage(dealt.select("shard", "shards", "context", "starts", "anchor_at", "bytes").mapInArrow(
        _compare(length, slices), "context long, low long, high long, slice long, prints binary"), f"{work}/compared")
    merged = (compared.where("prints is not null").select("slice", "prints").repartition("slice")
              .mapInArrow(_merge, "context long, low long, high long"))
    repeated = compared.where("prints is null").select("context", "low", "high").unionByName(merged)
    whole = contexts.where("copies > 1").select("context")
    starts = (members.join(repeated.withColumnsRenamed({"low": "from", "high": "to"}), "context")
              .select("text_key", (F.col("low") + F.col("from")).alias("low"), (F.col("low") + F.col("to")).alias("high"))
              .unionByName(members.join(whole, "context").select("text_key", "low", (F.col("low") + F.col("starts") - 1).alias("high"))))
    copies = (long.groupBy("text_key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
              .selectExpr("text_key", "0L as low", "-1L as high"))  # the whole text
    cover = stage(starts.unionByName(copies).groupBy("text_key").agg(F.collect_list(F.struct("low", "high")).alias("starts")), f"{work}/cover")
    touched = spark.sparkContext.broadcast(bitmap.build(cover.select(F.col("text_key").alias("key")), 26))
    return _without(docs, cover, touched, length, finish)


def _pairs(anchor: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of anchor and text with their counts."""
    order = np.lexsort((keys, anchor))
    a, k = anchor[order].view(np.int64), keys[order]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(a) != 0) | (np.diff(k) != 0)])) if len(a) else np.empty(0, np.int64)
    return a[first], k[first], np.diff(np.append(first, len(a)))


def _removed(starts: list[dict], size: int, length: int) -> list[tuple[int, int]]:
    """Separate stretches of bytes that the strings with these first and last starts cover."""
    out: list[tuple[int, int]] = []
    for low, high in sorted((0, size) if s["high"] < 0 else (s["low"], s["high"] + length) for s in starts):
        if out and low <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], high))
        else:
            out.append((low, high))
    return out


def _without(docs: DataFrame, cover: DataFrame, touched, length: int, finish: Callable[[bytes], str]) -> DataFrame:
    """Texts that lose nothing are finished where they are read; only the others meet their stretches by a join."""
    def early(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            data, offsets = text_bytes(batch.column("text"))
            later = bitmap.holds(touched.value, batch.column("text_key").to_numpy().view(np.uint64))
            texts = [data[a:b].tobytes() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(np.diff(offsets)),
                 pa.array([t if w else None for t, w in zip(texts, later, strict=True)], pa.binary()),
                 pa.array([None if w else finish(t) for t, w in zip(texts, later, strict=True)], pa.string())],
                names=["doc_id", "text_key", "n_bytes", "bytes", "kept"])

    def late(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            kept, removed, spans = [], [], []
            for text, done, starts in zip(*(batch.column(c).to_pylist() for c in ("bytes", "kept", "starts")), strict=True):
                gone = _removed(starts or [], len(text or b""), length)
                if text is not None:
                    edges = [0, *(e for span in gone for e in span), len(text)]
                    done = finish(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                kept.append(done)
                removed.append(sum(b - a for a, b in gone))
                spans.append(len(gone))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                 pa.array(kept, pa.string())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    parts = docs.select("doc_id", "text_key", "text").mapInArrow(
        early, "doc_id long, text_key long, n_bytes long, bytes binary, kept string")
    return (parts.join(cover, "text_key", "left").select("doc_id", "n_bytes", "bytes", "kept", "starts")
            .mapInArrow(late, "doc_id long, n_bytes long, n_removed long, n_spans long, kept string"))


def _sha256(kept: bytes) -> str:
    return hashlib.sha256(kept).hexdigest()


def documents_without_repeats(spark, root: str) -> DataFrame:
    """What every document loses with its repeated 400-byte strings, and a digest of the rest."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs, 400, _sha256).withColumnRenamed("kept", "kept_sha256")
