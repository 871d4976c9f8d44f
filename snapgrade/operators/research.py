"""Progress for research: learners are followed across courses by code, never by name.

A code is a keyed hash (HMAC-SHA-256) of an identity, so it can't be found by
hashing known names without the secret.  Links between identities are followed on
codes alone, so neither checkpoints nor the extract hold a name, email or id.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, functions as F

from snapgrade.model import KEY
from snapgrade.operators.components import component_labels
from snapgrade.operators.identity import shared_values

BLOCK_BYTES = 64


def keyed_hash(secret: str, message: Column) -> Column:
    """HMAC-SHA-256 of a text in hex. The padded secret stands in the query plan, so keep plans and event logs private."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > BLOCK_BYTES else key).ljust(BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(message, "UTF-8")), 256))), 256)


def identity_code(secret: str) -> Column:
    """The code of one exact identity; lengths keep its parts apart."""
    return keyed_hash(secret, F.concat(*[F.concat(F.length(k).cast("string"), F.lit(":"), F.col(k)) for k in KEY]))


def learner_codes(identities: DataFrame, secret: str) -> DataFrame:
    """(code, learner_code) of every identity that shares a student id or email with another; the rest keep their own code."""
    coded = identities.select(*KEY).distinct().select(identity_code(secret).alias("a"), F.explode(shared_values()).alias("value"))
    values = coded.where(F.col("value").isNotNull())
    least = values.groupBy("value").agg(F.min("a").alias("b"))
    return component_labels(values.join(least, "value").select("a", "b")).select(F.col("node").alias("code"), F.col("label").alias("learner_code"))


def research_extract(history: DataFrame, identities: DataFrame, secret: str) -> DataFrame:
    """Periods of unchanged progress with a learner code in place of the identity."""
    rows = history.withColumn("code", identity_code(secret)).join(learner_codes(identities, secret), "code", "left")
    return rows.select(
        F.coalesce("learner_code", "code").alias("learner_code"), "course_code", "activity", "valid_from", "valid_to", "pct", "points")
