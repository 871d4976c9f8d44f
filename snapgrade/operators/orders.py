"""The orders in which learners of a course usually complete its activities.

An order is a chain of activities, each completed in the learner's next step after
the one before; a step is all that one export first shows as complete.  Chains grow
by one activity at a time, and only those that enough learners share grow on: a
longer chain never has more learners than its beginning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from snapgrade.config import shared_dir
from snapgrade.model import KEY


def completion_steps(snapshots: DataFrame) -> DataFrame:
    """One row per learner who completed anything: (course_code, learner, steps) with a struct (step, activity) for each
    first completion; learners are numbered, steps count from 1."""
    done = snapshots.where("pct >= 100").groupBy("course_code", *KEY, "activity").agg(F.min("snapshot_time").alias("done_at"))
    learners = done.groupBy("course_code", *KEY).agg(F.collect_list(F.struct("done_at", "activity")).alias("done"))
    times = learners.withColumn("times", F.array_sort(F.array_distinct("done.done_at")))
    steps = F.transform("done", lambda d: F.struct(
        F.array_position("times", d["done_at"]).cast("int").alias("step"), d["activity"].alias("activity")))
    return times.select("course_code", F.monotonically_increasing_id().alias("learner"), steps.alias("steps")).checkpoint()


def usual_orders(snapshots: DataFrame, min_share: float, max_length: int) -> DataFrame:
    """Chains of two to ``max_length`` activities that at least ``min_share`` of a course's learners completed in that order.

    Learners who completed nothing don't count.  Usual chains are numbered, so that what
    is moved for each learner are numbers; an activity is a chain of one.
    """
    if max_length < 2:
        raise ValueError("an order has at least two activities")
    shared_dir(snapshots.sparkSession)
    learners = completion_steps(snapshots)
    courses = learners.groupBy("course_code").agg(F.count("*").alias("all_learners"))

    def usual(counted: DataFrame, *keys: str) -> DataFrame:
        share = (F.col("learners") / F.col("all_learners")).alias("share")
        shares = counted.join(courses, "course_code").select("course_code", "activities", "learners", share, *keys)
        return shares.where(F.col("share") >= min_share).withColumn("longer", F.monotonically_increasing_id()).checkpoint()

    steps = learners.select("course_code", "learner", F.inline("steps"))
    counted = steps.groupBy("course_code", "activity").agg(F.count("*").alias("learners"))
    found = [usual(counted.withColumn("activities", F.array("activity")), "activity")]
    single = found[0].select("course_code", "activity", F.col("longer").alias("chain"))
    chains = steps.join(single, ["course_code", "activity"]).select("learner", "step", "chain").checkpoint()
    following = chains.select("learner", (F.col("step") - 1).alias("step"), F.col("chain").alias("next"))
    next_names = found[0].select(F.col("longer").alias("next"), "activity")
    for length in range(2, max_length + 1):
        grown = chains.join(following, ["learner", "step"]).select(
            "learner", (F.col("step") + 1).alias("step"), "chain", "next").checkpoint()
        shorter = found[-1].select(F.col("longer").alias("chain"), "course_code", "activities")
        counted = grown.groupBy("chain", "next").agg(F.count("*").alias("learners")).join(shorter, "chain").join(next_names, "next")
        found.append(usual(counted.withColumn("activities", F.concat("activities", F.array("activity"))), "chain", "next"))
        if length < max_length:
            chains = grown.join(found[-1].select("chain", "next", "longer"), ["chain", "next"]).select(
                "learner", "step", F.col("longer").alias("chain"))
    return reduce(DataFrame.unionByName, [chain.select("course_code", "activities", "learners", "share") for chain in found[1:]])
