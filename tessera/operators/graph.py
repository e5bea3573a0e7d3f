"""Iterative graph operators expressed as DataFrame joins and aggregates.

Both operators loop on the driver over *rounds*, never over data: each round is one or two
distributed joins, the state is written once to a folder below the shared checkpoint folder
(cutting the lineage so a lost executor recomputes one round, not the whole history), and
one small count decides whether another round is needed. Rounds older than the current one
are deleted as soon as the next is stored. The number of rounds grows with the logarithm of the
longest chain, and both loops run until nothing changes, however long that takes.

Hot keys: many nodes may point at the same node, and one shared key may link a large share
of all accounts. In every join the hot side meets a side that is unique on the join key, so
adaptive execution can split the hot partitions (skew join) without duplicating work.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import remove_own_folder, run_dir, stage


def follow_links(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Follows ``node -> next`` links to the end of each chain by pointer jumping.

    ``nodes`` has one row per ``node``; ``links`` at most one ``next`` per node, and only links
    whose ``next`` is itself a node. Returns ``node, root, depth``: the last node reached and the
    number of links followed (``node`` itself and 0 without a link). A node whose path enters a
    cycle gets NULL root and depth.

    Each round a pending node jumps to its pointer's pointer, doubling the distance covered.
    When a round settles no new node, every pending node is on or leads into a cycle: the
    pending node nearest to a chain end would otherwise have settled.
    """
    spark = nodes.sparkSession
    work = run_dir(spark, "follow_links")
    ends = nodes.join(links, "node", "left_anti").select(F.col("node").alias("ptr"), F.lit(True).alias("done"))
    state = stage(nodes.join(links, "node", "left")
                  .select("node", F.coalesce("next", "node").alias("ptr"),
                          F.when(F.col("next").isNotNull(), 1).otherwise(0).cast("bigint").alias("depth"))
                  .join(ends, "ptr", "left")
                  .select("node", "ptr", "depth", F.coalesce("done", F.lit(False)).alias("done")),
                  f"{work}/round=0")
    settled = state.where("done").count()
    for i in itertools.count(1):
        pointers = state.select(F.col("node").alias("ptr"), F.col("ptr").alias("ptr2"),
                                F.col("depth").alias("depth2"), F.col("done").alias("done2"))
        jumped = (state.where(~F.col("done")).join(pointers, "ptr")
                  .select("node", F.col("ptr2").alias("ptr"), (F.col("depth") + F.col("depth2")).alias("depth"),
                          F.col("done2").alias("done")))
        state = stage(state.where("done").unionByName(jumped), f"{work}/round={i}")
        remove_own_folder(spark, f"{work}/round={i - 1}")
        now = state.where("done").count()
        if now == settled:
            break
        settled = now
    return state.select("node", F.when(F.col("done"), F.col("ptr")).alias("root"),
                        F.when(F.col("done"), F.col("depth")).alias("depth"))


def connected_components(memberships: DataFrame) -> DataFrame:
    """Components of items linked through shared keys, labelled by their smallest item.

    ``memberships`` holds ``item, key`` rows (an item may hold several keys). Items sharing a
    key are linked, transitively. Returns ``item, component`` for every item with a key.

    Instead of emitting all item pairs of a key (quadratic in a hot key), each round sends the
    smallest label of every key back to its items. An item passes what it has seen on to its old
    label too, and adopts its label's own label (a pointer jump): together they at least double the
    distance a label travels, so a chain of n items takes about log n rounds. The loop ends when no
    label changes.
    """
    spark = memberships.sparkSession
    work = run_dir(spark, "connected_components")
    links = stage(memberships.select("item", "key").distinct(), f"{work}/links")
    labels = stage(links.select("item").distinct().withColumn("label", F.col("item")), f"{work}/round=0")
    for i in itertools.count(1):
        hop = labels.select(F.col("item").alias("label"), F.col("label").alias("hop"))
        jumped = labels.join(hop, "label").select("item", F.col("label").alias("old"), F.col("hop").alias("label"))
        key_min = links.join(jumped, "item").groupBy("key").agg(F.min("label").alias("klabel"))
        seen = links.join(key_min, "key").groupBy("item").agg(F.min("klabel").alias("seen"))
        met = jumped.join(seen, "item")
        passed_on = met.groupBy(F.col("label").alias("item")).agg(F.min("seen").alias("passed"))
        new = stage(met.join(passed_on, "item", "left")
                    .select("item", "old", F.least("seen", F.coalesce("passed", "seen")).alias("label")),
                    f"{work}/round={i}")
        changed = new.where("label != old").limit(1).count()
        remove_own_folder(spark, f"{work}/round={i - 1}")
        labels = new.select("item", "label")
        if changed == 0:
            break
    remove_own_folder(spark, f"{work}/links")
    return labels.select("item", F.col("label").alias("component"))
