"""Joins documents whose sets of word n-grams overlap, with an exact Jaccard threshold.

All sets follow one global order, frequent n-grams last. Two sets that reach the threshold share an n-gram
among the first few of each, and many n-grams among the first half of each. So a set with too few n-grams there that
occur again anywhere links with nothing and goes at once. Of the others only the first few n-grams are shuffled, and
only where they occur more than once. Candidates whose short sketches differ too much never leave the task that found
them. The others are compared in a prefix tree of the ordered sets: a set continues from the overlap already counted
for the part it shares with its neighbour in the tree, and is left as soon as the elements that remain cannot
reach the threshold.

Large groups of copies never become all their pairs. Equal sets are one class from the start. Every class is
first compared with one centre, the one it shares most with; what that links needs no further comparison, and
only n-grams that still join different groups are looked at again. Each of these is filed under the first of its
classes, its leader. All classes that share an n-gram of a leader meet in one task (in blocks, if they are many),
which knows what they share there and returns candidates only. So no n-gram leads to rows for all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm import bitmap
from tessera.llm.vectors import key_runs
from tessera.llm.words import blocks, mix, shingle_hashes, small_batches
from tessera.operators.graph import connected_components
from tessera.session import remove_own_folder, run_dir, stage

_TOP = np.uint64(1 << 62)
BLOCK_ROWS = 512


def _sets(column: pa.Array, size: int, frequent: np.ndarray | None) -> Iterator[tuple[int, np.ndarray]]:
    """Row and ordered set of n-grams of each text: 62-bit hashes, frequent ones raised above all others."""
    for block in blocks(column):
        for i in range(block.n):
            own = shingle_hashes(block.hashes[block.bounds[i]: block.bounds[i + 1]], size) >> np.uint64(2)
            if frequent is not None and len(own):
                own = own + _TOP * bitmap.holds(frequent, own).astype(np.uint64)
            yield block.first + i, np.unique(own)


def _class_of(own: np.ndarray) -> int:
    """A hash of the whole set."""
    return int(mix(np.array([np.bitwise_xor.reduce(mix(own)) + np.uint64(len(own)), own.sum()], np.uint64)).sum().view(np.int64))


def frequent_ngrams(docs: DataFrame, size: int, lot: int = 1 << 21, least: int = 4) -> np.ndarray:
    """A bitmap of n-grams that are frequent somewhere in ``docs``.

    All texts are counted, in lots of about ``lot`` n-grams; one that at least ``least`` different sets of a lot hold
    is frequent. So whatever occurs that often in an average lot is found, and no count has to be shuffled. The bitmap
    only shapes the global order, and any order gives the same result; this one keeps common lines and passages from
    making candidates."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        total = 0

        def often() -> pa.RecordBatch:
            keys = np.sort(np.concatenate([np.empty(0, np.uint64), *held.values()]))
            return pa.RecordBatch.from_arrays([pa.array(np.unique(keys[least - 1:][keys[least - 1:] == keys[: max(0, len(keys) - least + 1)]]).view(np.int64))], names=["key"])

        for batch in small_batches(batches):
            for _, own in _sets(batch.column("text"), size, None):
                if len(own) and held.setdefault(_class_of(own), own) is own:
                    total += len(own)
                if total >= lot:
                    yield often()
                    held, total = {}, 0
        yield often()

    # Small partitions are read together, since a lot never spans two tasks and few texts show little of what is frequent.
    texts = docs.select("text").coalesce(docs.sparkSession.sparkContext.defaultParallelism)
    return bitmap.build(texts.mapInArrow(count, "key long"), 26)


def _least_shared(n: np.ndarray, percent: int) -> np.ndarray:
    """The fewest elements that a set of size ``n`` shares with any set that links with it."""
    return -(-percent * n // 100)


def _first_parts(n: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sizes of a short and a long first part of ordered sets of sizes ``n``, and how many elements of the long one are
    in the long part of every set that links.

    Two linked sets share at least ``m`` elements each, so k of these stand among the first n - m + k of either set. The
    short part has k = 1, the long one a third of m more. What the smallest partner guarantees, every partner does."""
    m = _least_shared(n, percent)
    return n - m + 1, n - m + 1 + np.maximum(m - 1, 0) // 3, 1 + np.maximum(_least_shared(m, percent) - 1, 0) // 3


def _repeated(lists: DataFrame, lot: int = 1 << 21) -> DataFrame:
    """``key``: the lowest 36 bits of hashes that occur more than once in the arrays ``first``.

    Hashes travel in rows that hold those of one range, which stands for 10 bits. The other 26 bits are sorted and sent as
    differences, all their lowest bytes first, so that the high ones, nearly all zero, take no room once compressed."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def ranges() -> pa.RecordBatch:
            keys = np.sort(np.concatenate([np.empty(0, np.uint64), *held]) & np.uint64((1 << 36) - 1))
            cuts = np.searchsorted(keys, np.arange(1025, dtype=np.uint64) << np.uint64(26))
            low = (keys & np.uint64((1 << 26) - 1)).astype("<u4")
            packed = [np.diff(low[a:b], prepend=low.dtype.type(0)).view(np.uint8).reshape(-1, 4).T.tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            return pa.RecordBatch.from_arrays([pa.array(np.arange(1024, dtype="i4")), pa.array(packed, pa.binary())], names=["range", "hashes"])

        for batch in small_batches(batches):
            held.append(batch.column("first").flatten().to_numpy().view(np.uint64))
            if sum(map(len, held)) >= lot:
                yield ranges()
                held = []
        if held:
            yield ranges()

    def twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own in key_runs(batches, "range"):
            parts = [np.frombuffer(h, np.uint8).reshape(4, -1).T.copy().view("<u4")[:, 0].cumsum(dtype="<u4") for h in own.column("hashes").to_pylist()]
            low = np.sort(np.concatenate(parts))
            again = np.unique(low[1:][low[1:] == low[:-1]]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(again + (own.column("range")[0].as_py() << 26))], names=["key"])

    return (lists.select("first").mapInArrow(deal, "range int, hashes binary").where(F.length("hashes") > 0)
            .repartition("range").sortWithinPartitions("range").mapInArrow(twice, "key long"))


def _sketch(own: np.ndarray) -> np.ndarray:
    """One to two bits for each element (a power of two from 64 to 65,536), each the parity of the number of elements that fall
    on it."""
    bits = min(max(64, 1 << len(own).bit_length()), 1 << 16)
    odd = (np.bincount((own & np.uint64(bits - 1)).view(np.int64), minlength=bits) & 1).astype(np.uint8)
    return np.packbits(odd, bitorder="little").view(np.int64)


def _folded(sketch: np.ndarray, words: int) -> np.ndarray:
    """A sketch at a shorter length: the parities of the elements that fall on the same place there."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, words), axis=0)


def _sketches_differ(a: np.ndarray, b: np.ndarray) -> int:
    """Bits in which two sketches differ at the length of the shorter one: never more than their sets in elements."""
    words = min(len(a), len(b))
    return int(np.bitwise_count((_folded(a, words) ^ _folded(b, words)).view(np.uint64)).sum())


def _alike(pairs: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """``pairs`` without those whose sketches differ in more bits than sets that reach the threshold can. ``known`` has one
    row for each class."""
    known = known.select("class", "n", "sketch")
    both = pairs.join(known, "class").join(known.select(F.col("class").alias("other"), F.col("n").alias("o_n"), F.col("sketch").alias("o_sketch")), "other")

    def differ(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([_sketches_differ(x.values.to_numpy(), y.values.to_numpy()) for x, y in zip(a, b, strict=True)], pa.int64())

    return (both.where((100 + percent) * F.arrow_udf(differ, "long")("sketch", "o_sketch") <= (100 - percent) * (F.col("n") + F.col("o_n")))
            .select(*pairs.columns))


def overlaps(probe: np.ndarray, sets: list[np.ndarray], needed: list[int]) -> list[int]:
    """How many elements of ``probe`` each ordered set holds; -1 where it is certain that too few do.

    In lexicographic order, neighbours share the path from the root of a prefix tree; ``counted`` holds the
    overlap at each depth of the current path."""
    out = [-1] * len(sets)
    before, counted = np.empty(0, np.uint64), np.zeros(1, np.int64)
    for i in sorted(range(len(sets)), key=lambda i: sets[i].tobytes()):
        own = sets[i]
        n = min(len(before), len(own), len(counted) - 1)
        differs = before[:n] != own[:n]
        depth = int(differs.argmax()) if differs.any() else n
        counted, before = counted[: depth + 1], own
        while depth < len(own) and counted[-1] + len(own) - depth >= needed[i]:
            part = own[depth: depth + 256]
            at = np.minimum(np.searchsorted(probe, part), len(probe) - 1)
            counted = np.concatenate([counted, counted[-1] + (probe[at] == part).cumsum()])
            depth += len(part)
        if depth == len(own) and counted[-1] >= needed[i]:
            out[i] = int(counted[-1])
    return out


def _candidates(pairs: DataFrame, percent: int) -> DataFrame:
    """``class, other, common`` for pairs that may reach the threshold, from one row per shared first n-gram.

    All that two sets share up to the end of the shorter of their first parts is known. What may follow is bounded
    by the size of one set after its first part and of the other after the last n-gram they share."""
    rest = lambda n: F.ceil(percent * F.col(n) / 100) - 1
    most = F.greatest(F.least(rest("n"), F.col("o_n") - F.col("o_at")), F.least(rest("o_n"), F.col("n") - F.col("at")))
    return (pairs.where(100 * F.least("n", "o_n") >= percent * F.greatest("n", "o_n"))
            .groupBy("class", "other").agg(F.count(F.lit(1)).alias("common"), *(F.max(c).alias(c) for c in ("n", "at", "o_n", "o_at")))
            .where((100 + percent) * (F.col("common") + most) >= percent * (F.col("n") + F.col("o_n")))
            .select("class", "other", "common"))


def link_documents(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``doc_id, text``.

    A text's set holds its distinct runs of ``size`` words (see ``words``), or all its words as one run if
    there are fewer. Rows link when their sets share at least ``percent`` per cent of their union;
    ``component_id`` is the smallest ``doc_id`` that links reach. NULL texts and texts without words have an
    empty set, link with nothing and keep their own id. Repeated rows link like other copies. A row without
    ``doc_id`` takes part, and gets a NULL component only if no linked row has an id.
    """
    spark, work = docs.sparkSession, run_dir(docs.sparkSession, "link_documents")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    frequent = spark.sparkContext.broadcast(frequent_ngrams(docs, size))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            classes, sizes, first, sketches = [], [], [], []
            for _, own in _sets(batch.column("text"), size, frequent.value):
                n = len(own)
                classes.append(_class_of(own) if n else None)
                sizes.append(n)
                sketches.append(_sketch(own))
                first.append(own[: _first_parts(n, percent)[1]].view(np.int64))
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], [len(f) for f in first]]).cumsum().astype("i4")),
                                             pa.array(np.concatenate([np.empty(0, np.int64), *first])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(classes, pa.int64()),
                                              pa.array(sizes, pa.int64()), pa.array(sketches, pa.list_(pa.int64())), lists],
                                             names=["doc_id", "text_key", "class", "n", "sketch", "first"])

    full = stage(docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        features, "doc_id long, text_key long, class long, n long, sketch array<long>, first array<long>"), f"{work}/full")
    rows = stage(full.drop("first"), f"{work}/rows")
    more = spark.sparkContext.broadcast(bitmap.build(_repeated(full), 27))

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in small_batches(batches):
            keys, sizes = batch.column("first").flatten().to_numpy().view(np.uint64), batch.column("first").value_lengths().to_numpy()
            own, n = batch.column("class").to_numpy(), batch.column("n").to_numpy()
            fresh = np.array([c not in seen and not seen.add(c) for c in own.tolist()], bool)
            row = np.repeat(np.arange(len(sizes)), sizes)
            at = np.arange(len(keys)) - np.repeat(sizes.cumsum() - sizes, sizes)
            short, _, needed = _first_parts(n, percent)
            again = bitmap.holds(more.value, keys)
            occur = np.bincount(row[again], minlength=len(sizes))
            keep = np.flatnonzero(again & (fresh & (occur >= needed))[row] & (at < short[row]))
            shared_by = 1000 * occur // np.maximum(sizes, 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[keep].view(np.int64)), *(pa.array(c[row[keep]]) for c in (own, n, shared_by)), pa.array(at[keep] + 1)],
                names=["key", "class", "n", "typical", "at"])

    # One row for each class and n-gram that occurs in another class too, with the n-gram's centre. Edited copies often differ
    # more from each other than from their model, whose n-grams nearly all occur again. One shuffle serves all three steps.
    of_key = Window.partitionBy("key")
    found = stage(full.where("n > 0").select("class", "n", "first").mapInArrow(shared, "key long, class long, n long, typical long, at long")
                  .repartition("key").groupBy("key", "class").agg(*(F.first(c).alias(c) for c in ("n", "typical", "at")))
                  .withColumn("of", F.count(F.lit(1)).over(of_key)).withColumn("c", F.max(F.struct("typical", "class", "n", "at")).over(of_key))
                  .where("of > 1").select("key", "class", "n", "at", "c.class", "c.n", "c.at").toDF("key", "class", "n", "at", "other", "o_n", "o_at"), f"{work}/found")
    more.destroy()
    remove_own_folder(spark, f"{work}/full")  # the first parts are by far the largest columns
    known = stage(rows.join(found.select("class").distinct(), "class", "left_semi").groupBy("class").agg(
        F.min("text_key").alias("text_key"), *(F.first(c).alias(c) for c in ("n", "sketch"))), f"{work}/known")
    near = _candidates(found.where("class != other").drop("key"), percent)
    best = stage(near.groupBy("class").agg(F.max(F.struct("common", "other")).alias("b")).select("class", F.col("b.other").alias("other")), f"{work}/best")
    around = best.groupBy("other").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("parts"))
    best = best.join(around, "other").select("class", "other", F.xxhash64("other", F.pmod(F.xxhash64("class", F.lit(1)), F.col("parts"))).alias("group"))
    links = _verified(docs, _alike(best, known, percent), known, size, percent, frequent, f"{work}/centres")

    still = stage(_open(found, links), f"{work}/open")
    rest = _candidates_of_leaders(still, known, percent, f"{work}/leaders")
    links = links.unionByName(_verified(docs, rest, known, size, percent, frequent, f"{work}/rest"))
    frequent.destroy()

    for folder in ("found", "open", "leaders"):
        remove_own_folder(spark, f"{work}/{folder}")
    groups = connected_components(_memberships(links)).withColumnRenamed("item", "class")
    known = rows.where("n > 0").select("doc_id", "n", "class").join(groups, "class", "left").select(
        "doc_id", "n", F.coalesce("component", "class").alias("group"))
    smallest = known.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return (known.join(smallest, "group").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
            .unionByName(rows.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))))


def _open(found: DataFrame, links: DataFrame) -> DataFrame:
    """Rows of ``found`` whose n-gram occurs in more than one group, with their group so far and the n-gram's first class."""
    groups = connected_components(_memberships(links)).withColumnRenamed("item", "class")
    placed = found.select("key", "class", "n", "at").join(groups, "class", "left").withColumn("component", F.coalesce("component", "class"))
    of_key = Window.partitionBy("key")
    return (placed.withColumn("a", F.min("component").over(of_key)).withColumn("b", F.max("component").over(of_key))
            .withColumn("leader", F.min("class").over(of_key)).where("a < b").drop("n", "a", "b"))


def _candidates_of_leaders(still: DataFrame, known: DataFrame, percent: int, work: str) -> DataFrame:
    """``group, class, other`` for pairs of different groups that may reach the threshold. ``group`` is a block of classes
    that met under one leader, the first of those under which the pair shares an n-gram."""
    filed = stage(still.groupBy("leader", "class").agg(
        F.sort_array(F.collect_list(F.struct("key", "at"))).alias("o")), f"{work}/filed")
    # Only leaders with more than one block are stored, so most classes need no shuffle to learn theirs.
    followers = stage(filed.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("parts")).where("parts > 1"), f"{work}/followers")
    about = still.groupBy("class").agg(F.count(F.lit(1)).alias("held"), F.first("component").alias("component")).join(known.drop("text_key"), "class")
    dealt = (filed.join(followers, "leader", "left").na.fill(1, ["parts"]).join(about, "class")
             .withColumn("part", F.pmod(F.xxhash64("class", F.lit(1)), F.col("parts")).cast("int"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("class", "n", "component", "sketch", "held", F.col("o.key").alias("keys"), F.col("o.at").alias("places"), "part",
                     (F.col("part") != F.col("with")).alias("across"),
                     F.xxhash64("leader", F.least("part", "with"), F.greatest("part", "with")).alias("group")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in key_runs(batches, "group"):
            pairs = _pairs_of_block(group, percent)
            if len(pairs):
                own = group.column("class").to_numpy()[pairs]
                yield pa.RecordBatch.from_arrays([group.column("group").combine_chunks().take(pa.array(pairs[:, 0])), pa.array(own.min(1)), pa.array(own.max(1))],
                                                 names=["group", "class", "other"])

    met = dealt.repartition("group").sortWithinPartitions("group", "part").mapInArrow(compare, "group long, class long, other long")
    return met.groupBy("class", "other").agg(F.min("group").alias("group"))


def _pairs_of_block(group: pa.Table, percent: int) -> np.ndarray:
    """Row numbers of the candidates among classes that share n-grams of one leader.

    What two classes share there is counted. They may also share as many as the fewer of their other open n-grams, and
    what follows is bounded as in ``_candidates``. Sketches then tell most of the others that differ too much."""
    n, component, part, held = (group.column(c).to_numpy() for c in ("n", "component", "part", "held"))
    cut = int(np.searchsorted(part, part[0], "right")) if group.column("across")[0].as_py() else 0
    if cut == len(n) or (component == component[0]).all():
        return np.empty((0, 2), np.int64)
    keys, places = (group.column(c).combine_chunks() for c in ("keys", "places"))
    sizes = keys.value_lengths().to_numpy()
    row = np.repeat(np.arange(len(keys)), sizes)
    grams, column = np.unique(keys.flatten().to_numpy(), return_inverse=True)
    at = np.zeros((len(keys), len(grams)), np.int32)  # from 1; 0 where a class lacks the n-gram
    at[row, column] = places.flatten().to_numpy()
    holds = (at > 0).astype(np.float32)
    rest, elsewhere, out = _least_shared(n, percent) - 1, held - sizes, []
    sketches = [s.values.to_numpy() for s in group.column("sketch").combine_chunks()]
    words, folded = np.array([len(s) for s in sketches]), {}
    for i in range(cut or len(n) - 1):
        start = cut or i + 1
        shared = holds[start:] @ holds[i]
        known = shared + np.minimum(elsewhere[i], elsewhere[start:])
        needed = percent * (n[i] + n[start:]) / (100 + percent)
        may = (shared > 0) & (component[start:] != component[i]) & (known + np.maximum(rest[i], rest[start:]) >= needed)
        j = np.flatnonzero(may & (100 * np.minimum(n[i], n[start:]) >= percent * np.maximum(n[i], n[start:])))
        if len(j):
            both = (at[start + j] > 0) & (at[i] > 0)
            last = both.shape[1] - 1 - both[:, ::-1].argmax(1)
            most = np.maximum(np.minimum(rest[i], n[start + j] - at[start + j, last]), np.minimum(rest[start + j], n[i] - at[i, last]))
            j = start + j[known[j] + most >= needed[j] - 1e-6]
            shorter = np.minimum(words[i], words[j])
            for width in np.unique(shorter).tolist():
                if width not in folded:
                    folded[width] = np.stack([_folded(s, width) if len(s) >= width else np.zeros(width, np.int64) for s in sketches]).view(np.uint64)
                k = j[shorter == width]
                differ = np.bitwise_count(folded[width][k] ^ folded[width][i]).sum(1, dtype=np.int64)
                k = k[(100 + percent) * differ <= (100 - percent) * (n[i] + n[k])]
                out.append(np.stack([np.full(len(k), i), k], 1))
    return np.concatenate(out) if out else np.empty((0, 2), np.int64)


def _memberships(links: DataFrame) -> DataFrame:
    """Both ends of each link hold the second end as a key."""
    return links.select(F.col("class").alias("item"), F.col("other").alias("key")).unionByName(
        links.select(F.col("other").alias("item"), F.col("other").alias("key")))


def _verified(docs: DataFrame, pairs: DataFrame, known: DataFrame, size: int, percent: int, frequent, work: str) -> DataFrame:
    """The ``class, other`` pairs that reach the threshold. Sets are rebuilt from the texts of classes in pairs, and travel
    once to each ``group`` of pairs, which holds a bounded number of classes."""
    pairs = stage(pairs, f"{work}/pairs")
    ends = pairs.select("class").unionByName(pairs.select(F.col("other").alias("class"))).distinct()
    wanted = docs.sparkSession.sparkContext.broadcast(bitmap.build(ends.join(known, "class").select(F.col("text_key").alias("key")), 26))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in small_batches(batches):
            keys = batch.column("text_key").to_numpy()
            take = [i for i in np.flatnonzero(bitmap.holds(wanted.value, keys.view(np.uint64))).tolist()
                    if keys[i] not in seen and not seen.add(keys[i])]
            found = [own for _, own in _sets(batch.column("text").take(pa.array(take, pa.int64())), size, frequent.value) if len(own)]
            yield pa.RecordBatch.from_arrays([pa.array([_class_of(own) for own in found], pa.int64()),
                                              pa.array([own.tobytes() for own in found], pa.binary())], names=["class", "grams"])

    built = stage(docs.select("text", F.xxhash64("text").alias("text_key")).mapInArrow(sets, "class long, grams binary"), f"{work}/sets")

    wanted.destroy()
    with_whom = pairs.select("group", F.col("other").alias("class"), F.col("class").alias("with")).unionByName(
        pairs.select("group", "class", F.lit(None).cast("long").alias("with"))).groupBy("group", "class").agg(F.collect_set("with").alias("with"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in key_runs((part for batch in batches for part in small_batches([batch])), "group"):
            grams = block.column("grams").combine_chunks()
            place = {c: i for i, c in enumerate(block.column("class").to_pylist())}
            own = lambda c: np.frombuffer(grams[place[c]].as_buffer(), np.uint64)
            for other, partners in zip(block.column("class").to_pylist(), block.column("with").to_pylist(), strict=True):
                if not partners:
                    continue
                probe, sets = own(other), [own(c) for c in partners]
                needed = [-(-percent * (len(s) + len(probe)) // (100 + percent)) for s in sets]
                keep = [c for c, n in zip(partners, overlaps(probe, sets, needed), strict=True) if n >= 0]
                yield pa.RecordBatch.from_arrays([pa.array(keep, pa.int64()), pa.array([other] * len(keep), pa.int64())], names=["class", "other"])

    # Copies of a text may have sent their set once from each task, so a pair can come more than once.
    links = stage(with_whom.join(built, "class").repartition("group").sortWithinPartitions("group")
                  .mapInArrow(compare, "class long, other long").distinct(), f"{work}/links")
    remove_own_folder(docs.sparkSession, f"{work}/sets")
    return links


def near_duplicate_documents(spark, root: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word runs."""
    return link_documents(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
