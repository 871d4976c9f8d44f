"""Group learner identities that probably belong to one person.

Identities are linked when they share a non-empty student id, primary email
or school email (emails compared after lower-casing ASCII letters).  Clusters
are the connected components of those links.

Identities are numbered once, on a checkpointed table.  Each shared value then
links its identities to the least number among them, so a value shared by very
many identities gives one link each, and the components of those links are the
clusters, however long the chains between identities are.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, functions as F

from snapgrade.config import shared_dir
from snapgrade.model import KEY
from snapgrade.operators.components import component_labels


def ascii_lower(col: Column) -> Column:
    return F.translate(col, string.ascii_uppercase, string.ascii_lowercase)


def shared_values() -> Column:
    """The values of an identity that can link it to others, each marked with its kind; blank ones are null."""
    return F.array(
        F.when(F.col("student_id") != "", F.concat(F.lit("id:"), F.col("student_id"))),
        F.when(F.col("primary_email") != "", F.concat(F.lit("pe:"), ascii_lower(F.col("primary_email")))),
        F.when(F.col("school_email") != "", F.concat(F.lit("se:"), ascii_lower(F.col("school_email")))),
    )


def identity_clusters(nodes: DataFrame) -> DataFrame:
    """One row per identity with its cluster's size and least identity."""
    shared_dir(nodes.sparkSession)
    numbered = nodes.select(*KEY).distinct().withColumn("node", F.monotonically_increasing_id()).checkpoint()
    values = numbered.select("node", F.explode(shared_values()).alias("value")).where(F.col("value").isNotNull())
    least = values.groupBy("value").agg(F.min("node").alias("b"))
    labels = component_labels(values.join(least, "value").select(F.col("node").alias("a"), "b"))
    labelled = numbered.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    clusters = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"), F.min(F.struct(*KEY)).alias("rep"))
    return labelled.join(clusters, "label").select(*KEY, "cluster_size", *[F.col(f"rep.{k}").alias(f"rep_{k}") for k in KEY])
