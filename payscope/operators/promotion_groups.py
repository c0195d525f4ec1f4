"""Organised promotion use: buyers with nearly the same promotions, and the densest block of buyers and promotions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscope.functions.columns import is_promo, with_scalars
from payscope.operators.graph import connected_components, degrees, subgraph
from payscope.operators.ordered import SEQ, join_groups, sequence_within
from payscope.operators.rings import LARGE_GROUP
from payscope.sources.tables import step_table

# Rows of one key that a task compares with all rows of that key.
PAIRED_ROWS = 20_000


def promotion_use(tx: DataFrame) -> DataFrame:
    """Every buyer with every promotion it used, once."""
    return tx.where(F.col("buyer_id").isNotNull() & is_promo()).select("buyer_id", "dpt_promotion_id").distinct()


def promotion_rings(use: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """Pairs of buyers that share at least two promotions and ``min_similarity`` of all that either used, with their ring.

    Buyers with equal sets are compared as one class. A set's promotions are
    sorted from rare to common. Two sets that are similar enough share their
    first two common promotions within a prefix of both, so only sets with such
    a pair of promotions in common meet, and each two sets meet once. A ring
    holds all buyers connected by pairs; its id is the smallest of them.
    """
    use = step_table(use)
    users = use.groupBy("dpt_promotion_id").agg(F.count(F.lit(1)).alias("_users")).withColumn("_all", F.lit(0))
    # A promotion's place from rare to common stands for it, because a set is repeated for each of its keys.
    users = sequence_within(users, ["_all"], ["_users", "dpt_promotion_id"]).select("dpt_promotion_id", "_users", SEQ)
    # Nobody shares a promotion with one user: it counts for the size of the set only.
    token = F.when(F.col("_users") > 1, F.col(SEQ).cast("int"))
    sets = (join_groups(use, users, ["dpt_promotion_id"]).groupBy("buyer_id")
            .agg(F.array_sort(F.collect_list(token)).alias("tokens"), F.count(F.lit(1)).alias("size")).where(F.size("tokens") > 1))
    sets = step_table(sets)
    classes = step_table(sets.groupBy("tokens", "size").agg(F.min("buyer_id").alias("class")))
    members = step_table(join_groups(sets, classes, ["tokens", "size"]).select("buyer_id", "class"))

    least = F.greatest(F.lit(2), F.ceil(F.col("size") * min_similarity - 1e-9))  # promotions shared with any similar set
    prefix = classes.withColumn("prefix", F.slice("tokens", 1, F.greatest(F.lit(0), F.size("tokens") - least + 2).cast("int")))
    two = F.transform("prefix", lambda x, i: F.transform(F.slice("prefix", i + 2, F.size("prefix")), lambda y: F.array(x, y)))
    keyed = prefix.select("class", "size", "tokens", F.explode(F.flatten(two)).alias("key"))
    other = keyed.select("key", F.col("class").alias("class_b"), F.col("size").alias("size_b"), F.col("tokens").alias("tokens_b"))
    common = F.array_intersect("tokens", "tokens_b")
    met = (join_groups(keyed, other, ["key"], task_rows=PAIRED_ROWS).where(F.col("class") < F.col("class_b"))
           .withColumn("common", common).where(F.slice("common", 1, 2) == F.col("key"))
           .select("class", "class_b", F.size("common").alias("shared"), (F.col("size") + F.col("size_b")).alias("sizes")))
    same = classes.select("class", F.col("class").alias("class_b"), F.size("tokens").alias("shared"), (2 * F.col("size")).alias("sizes"))
    similarity = F.col("shared") / (F.col("sizes") - F.col("shared"))
    linked = step_table(met.unionByName(same).withColumn("similarity", similarity).where(F.col("similarity") >= min_similarity))

    rings = connected_components(linked.where(F.col("class") < F.col("class_b")).select(F.col("class").alias("src"), F.col("class_b").alias("dst")))
    linked = linked.join(rings.select(F.col("id").alias("class"), "component"), "class", "left")
    left = join_groups(members.withColumnRenamed("buyer_id", "x"), linked, ["class"], task_rows=PAIRED_ROWS)
    pairs = join_groups(left.withColumnRenamed("class", "class_a"), members.select(F.col("buyer_id").alias("y"), F.col("class").alias("class_b")),
                        ["class_b"], task_rows=PAIRED_ROWS).where((F.col("class_a") != F.col("class_b")) | (F.col("x") < F.col("y")))
    return pairs.select(F.coalesce("component", "class_a").alias("ring_id"), F.least("x", "y").alias("buyer_a"), F.greatest("x", "y").alias("buyer_b"),
                        F.col("shared").cast("long").alias("shared_promotions"), "similarity")


def densest_block(links: DataFrame, precision: float = 0.9, max_rounds: int = 500) -> DataFrame:
    """Members (``id``, ``degree``, ``density``) of a block of the graph ``links`` (``src``, ``dst``, each link once).

    A block's density is its links divided by its members; the block found has
    at least ``precision`` times the greatest density there is. Every link
    splits one unit of load between its two ends. However it is split, no block
    is denser than the greatest load of a member, so levelling the loads gives
    an ever lower upper bound, and the members with the highest loads form an
    ever denser block. The loop ends when the two are close enough.

    Each round moves load from the heavier to the lighter end of every link, in
    proportion to the ends' links, with momentum. Members with fewer links than
    the density reached cannot belong to the densest block and are dropped.
    """
    links = step_table(links.select("src", "dst", F.lit(0.5).alias("at_src"), F.lit(0.5).alias("ahead")))
    join = join_groups if links.count() > LARGE_GROUP else DataFrame.join
    reached, block, pace = 0.0, None, 1.0
    for _ in range(max_rounds):
        ends = F.array(F.struct(F.col("src").alias("id"), F.col("at_src").alias("load"), F.col("ahead").alias("ahead")),
                       F.struct(F.col("dst").alias("id"), (1 - F.col("at_src")).alias("load"), (1 - F.col("ahead")).alias("ahead")))
        loads = links.select(F.explode(ends).alias("e")).groupBy("e.id").agg(
            F.count(F.lit(1)).alias("n"), F.sum("e.load").alias("load"), F.sum("e.ahead").alias("ahead"))
        # Loads within 1% share a level, so there are a few thousand levels at most.
        loads = step_table(loads.withColumn("level", F.floor(F.log(F.greatest("load", F.lit(1e-6))) / math.log(1.01))))

        sides = links
        for end in ("src", "dst"):
            sides = join(sides, loads.select(F.col("id").alias(end), F.col("n").alias(f"n_{end}"), F.col("ahead").alias(f"ahead_{end}"),
                                             F.col("level").alias(f"level_{end}")), [end])
        moved = F.col("ahead") + (F.col("ahead_dst") - F.col("ahead_src")) / (F.col("n_src") + F.col("n_dst"))
        following = (1 + math.sqrt(1 + 4 * pace * pace)) / 2
        momentum, pace = (pace - 1) / following, following
        sides = step_table(sides.select("src", "dst", "n_src", "n_dst", F.least("level_src", "level_dst").alias("level"), F.col("at_src").alias("before"),
                                        F.least(F.greatest(moved, F.lit(0.0)), F.lit(1.0)).alias("at_src")))

        levels = (loads.select("level", "load", F.lit(1).alias("member"), F.lit(0).alias("link"))
                  .unionByName(sides.select("level", F.lit(0.0).alias("load"), F.lit(0).alias("member"), F.lit(1).alias("link")))
                  .groupBy("level").agg(F.max("load").alias("load"), F.sum("member").alias("member"), F.sum("link").alias("link")))
        down = Window.orderBy(F.col("level").desc())
        best = levels.select("level", F.max("load").over(down).alias("bound"), (F.sum("link").over(down) / F.sum("member").over(down)).alias("density"))
        found = best.orderBy(F.col("density").desc(), "level").first()
        if found is None:
            break
        if found["density"] > reached:
            reached, block = found["density"], (sides, loads.where(F.col("level") >= found["level"]).select("id"))
        if reached >= precision * found["bound"]:
            break
        enough = (F.col("n_src") >= reached - 1e-9) & (F.col("n_dst") >= reached - 1e-9)
        links = sides.where(enough).select("src", "dst", "at_src", (F.col("at_src") + momentum * (F.col("at_src") - F.col("before"))).alias("ahead"))
    else:
        raise RuntimeError(f"the densest block was not found in {max_rounds} rounds")
    if block is None:
        return links.select(F.col("src").alias("id"), F.lit(0).cast("long").alias("degree"), F.lit(0.0).alias("density")).limit(0)
    inside = degrees(subgraph(*block))
    return with_scalars(inside, inside.agg((F.sum("degree") / 2 / F.count(F.lit(1))).alias("density")))
