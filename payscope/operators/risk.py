"""Risk that spreads from known offenders along the payment graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.operators.ordered import join_groups, merge_join
from payscope.operators.rings import LARGE_GROUP
from payscope.sources.tables import step_table


def risk_spread(edges: DataFrame, flagged: DataFrame, tol: float = 2e-5, steps: int = 4, max_rounds: int = 500) -> DataFrame:
    """A risk score for every vertex of ``edges`` (``src``, ``dst``): 1 for those in ``flagged``, else half its neighbours' mean.

    Offenders give their neighbours a first share of risk, and every step passes
    half of what arrived on along the links between vertices without a flag. A
    round takes ``steps`` steps in one job and stores what arrived in the shared
    checkpoint folder. Passing on is linear and nothing is negative: once every
    vertex gets between ``low`` and ``high`` times what the round before
    brought, that holds for all later rounds. So their sum is known between
    two bounds, and the loop ends when these lie within ``tol`` of every
    score. A vertex that no risk reaches has no offender in its component and scores 0.
    """
    ends = F.explode(F.array(F.struct(F.col("src").alias("u"), F.col("dst").alias("v")), F.struct(F.col("dst").alias("u"), F.col("src").alias("v"))))
    both = step_table(edges.select(ends.alias("e")).select("e.*"))
    marks = flagged.select(F.col("company_id").alias("v"), F.lit(1).alias("_flagged")).distinct()
    marked = step_table(both.join(marks, "v", "left"))
    known = (marked.groupBy(F.col("u").alias("v")).agg(F.count(F.lit(1)).alias("neighbour_count"), F.count("_flagged").alias("flagged_neighbour_count"))
             .join(marks, "v", "left"))
    known = step_table(known.select(F.col("v").alias("company_id"), F.coalesce("_flagged", F.lit(0)).alias("is_flagged"),
                                    "neighbour_count", "flagged_neighbour_count"))

    open_ = known.where("is_flagged = 0")
    # Only a vertex with very many links needs its links spread over tasks, which counts them in every step.
    join = join_groups if (known.agg(F.max("neighbour_count")).first()[0] or 0) > LARGE_GROUP else merge_join
    # Risk is kept times the vertex's neighbours, so a link's weight depends on the passing side alone.
    weights = open_.select(F.col("company_id").alias("u"), (F.lit(0.5) / F.col("neighbour_count")).alias("weight"))
    links = step_table(join(marked.where(F.col("_flagged").isNull()).select("u", "v"), weights, ["u"]))
    given = open_.where("flagged_neighbour_count > 0").select("company_id", (F.lit(0.5) * F.col("flagged_neighbour_count")).alias("risk"))

    def passed_on(risk: DataFrame) -> DataFrame:
        return join(links, risk.withColumnRenamed("company_id", "u"), ["u"]).select(
            F.col("v").alias("company_id"), (F.col("weight") * F.col("risk")).alias("risk"))

    def summed(risk: DataFrame) -> DataFrame:
        return risk.groupBy("company_id").agg(F.sum("risk").alias("risk"))

    risk = given
    for _ in range(steps - 1):
        risk = summed(passed_on(risk).unionByName(given))
    scores = step_table(risk.withColumn("total", F.col("risk")))
    for _ in range(max_rounds):
        risk = scores.where("risk > 0").select("company_id", "risk")
        for _ in range(steps):
            risk = summed(passed_on(risk))
        old, new = F.coalesce("before", F.lit(0.0)), F.coalesce("risk", F.lit(0.0))
        scores = step_table(risk.join(scores.withColumnRenamed("risk", "before").hint("merge"), "company_id", "full").select(
            "company_id", new.alias("risk"), (F.coalesce("total", F.lit(0.0)) + new).alias("total"), old.alias("before")))
        growth = F.col("risk") / F.col("before")
        reached, low, high, part = scores.where("risk > 0").agg(
            F.count_if(F.col("before") == 0), F.min(F.when(F.col("before") > 0, growth)), F.max(F.when(F.col("before") > 0, growth)),
            F.max(F.col("risk") / F.col("total"))).first()
        scores = scores.drop("before")
        if reached == 0 and (high is None or high < 1):
            least, most = (q / (1 - q) for q in (low or 0.0, high or 0.0))
            if (part or 0.0) * (most - least) / 2 <= tol:
                break
    else:
        raise RuntimeError(f"risk scores did not settle in {max_rounds} rounds")
    total = F.col("total") + F.col("risk") * F.lit((least + most) / 2)
    score = F.when(F.col("is_flagged") == 1, 1.0).otherwise(F.coalesce(total / F.col("neighbour_count"), F.lit(0.0)))
    return known.join(scores, "company_id", "left").select("company_id", "is_flagged", "neighbour_count", "flagged_neighbour_count", score.alias("risk_score"))
