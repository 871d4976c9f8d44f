"""Find credentials in texts, linking the parts of those that come in several.

Three kinds stand on their own: values assigned to a name such as ``token``,
access key ids and long runs of hexadecimal digits. Three weak kinds are common
in harmless text: random-looking values, user or client ids, and endpoints. A
weak part is reported only where complementary parts lie within its scope, that
is so many characters before or after it:

* a value, if an id or access key is in scope;
* an id, if a value or a secret of the strong kinds is in scope;
* an endpoint, if both an id and a value or secret are in scope.

Spans are found and joined inside each row by built-in functions, so nothing is
shuffled. Starts and ends count code points; ends are exclusive.

Edge cases: a null or empty text has no spans. Repeated rows give equal results
and an empty table an empty one. Columns of the input travel in one struct, so
their names can't clash with those used here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCOPE_CHARS = 300
MIN_ASSIGNED_CHARS = 12
REPLACEMENT = "[SECRET]"

#: Kinds in the order in which spans with one start are listed.
STRONG_KINDS = ["assign", "access", "hex"]
WEAK_KINDS = ["value", "id", "endpoint"]

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX_DIGITS = r"[0-9a-f]{16,}"
#: Letters of both cases and digits in one unbroken run.
RANDOM_VALUE = r"\b(?=[A-Za-z+/=_-]{0,40}[0-9])(?=[a-z0-9+/=_-]{0,40}[A-Z])(?=[A-Z0-9+/=_-]{0,40}[a-z])[A-Za-z0-9+/=_-]{20,}"
ASSIGNED_ID = r"""(?i)(?:client|account|user|access|login)(?:_?(?:id|name|key))?["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{4,}"""
ENDPOINT = r"""[A-Za-z][A-Za-z0-9+.-]{1,20}://[^\x20\x09-\x0D"'<>]{4,}"""

_SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _matches(text: str, pattern: str, kind: str) -> Column:
    """Spans of all matches, in order: the pieces between matches give their places."""
    rank = (STRONG_KINDS + WEAK_KINDS).index(kind)
    literal = "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return F.expr(f"""
        aggregate(
            zip_with(regexp_extract_all({text}, {literal}, 0), split({text}, {literal}, -1), (m, p) -> struct(m, p)),
            named_struct('at', 0, 'spans', CAST(array() AS {_SPAN})),
            (a, x) -> named_struct(
                'at', a.at + length(x.p) + coalesce(length(x.m), 0),
                'spans', concat(a.spans, IF(x.m IS NULL, array(), array(named_struct('start', a.at + length(x.p),
                    'rank', {rank}, 'end', a.at + length(x.p) + length(x.m), 'kind', '{kind}'))))),
            a -> a.spans)""")


def _when_found(text: str, pattern: str, spans: Column) -> Column:
    return F.when(F.col(text).rlike(pattern), spans).otherwise(F.expr(f"CAST(array() AS {_SPAN})"))


def _assigned(text: str) -> Column:
    """Assigned values; a match with too short a value is passed over as a whole."""
    values = F.regexp_extract_all(text, F.lit(ASSIGNED), F.lit(2))
    long_enough = F.filter(
        F.zip_with(_matches(text, ASSIGNED, "assign"), values, lambda s, v: F.struct(s.alias("span"), v.alias("value"))),
        lambda x: F.length(x["value"]) >= MIN_ASSIGNED_CHARS)
    return _when_found(text, ASSIGNED, F.transform(long_enough, lambda x: x["span"]))


def _in_scope(part: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] <= part["end"] + SCOPE_CHARS) & (o["end"] >= part["start"] - SCOPE_CHARS))


def _without_overlaps(parts: Column, others: Column) -> Column:
    return F.filter(parts, lambda p: ~F.exists(others, lambda o: (o["start"] < p["end"]) & (o["end"] > p["start"])))


def listed(spans: str) -> Column:
    """The spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame) -> DataFrame:
    """Each input row as the struct ``row`` with the arrays ``strong`` and ``spans`` (strong and linked weak ones), by start."""
    found = (
        docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("assigned", _assigned("text"))
        .withColumn("access", _when_found("text", ACCESS_KEY, _matches("text", ACCESS_KEY, "access")))
        .withColumn("hex", _when_found("text", HEX_DIGITS, _matches("text", HEX_DIGITS, "hex")))
        .withColumn("strong", F.array_sort(F.concat("assigned", "access", "hex")))
        .withColumn("value", _when_found("text", RANDOM_VALUE, _matches("text", RANDOM_VALUE, "value")))
        .withColumn("id", _when_found("text", ASSIGNED_ID, _matches("text", ASSIGNED_ID, "id")))
        .withColumn("endpoint", _when_found("text", ENDPOINT, _matches("text", ENDPOINT, "endpoint")))
        .withColumn("value", _without_overlaps(F.col("value"), F.concat("strong", "endpoint")))
        .withColumn("id", _without_overlaps(F.col("id"), F.col("strong")))
        .withColumn("ids", F.concat("id", "access"))
        .withColumn("values", F.concat("value", "assigned", "hex"))
    )
    linked = F.concat(
        F.filter("value", lambda p: _in_scope(p, F.col("ids"))),
        F.filter("id", lambda p: _in_scope(p, F.col("values"))),
        F.filter("endpoint", lambda p: _in_scope(p, F.col("ids")) & _in_scope(p, F.col("values"))),
    )
    return found.select("row", "strong", F.array_sort(F.concat("strong", linked)).alias("spans"))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The input rows, with a placeholder in place of every span in ``text``; n_chars, if there, counts anew."""
    text = F.col("row")["text"]
    kept = F.aggregate(
        "spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        lambda a, s: F.when(s["end"] <= a["at"], a).otherwise(F.struct(
            s["end"].alias("at"),
            F.when(s["start"] < a["at"], a["text"]).otherwise(
                F.concat(a["text"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit(REPLACEMENT))).alias("text"))),
        lambda a: F.concat(a["text"], F.substring(text, a["at"] + 1, F.length(text))))
    redacted = find_secrets(docs).withColumn("kept", F.when(F.size("spans") > 0, kept).otherwise(text))
    columns = {c: F.col("row")[c] for c in docs.columns} | {"text": F.col("kept")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.size("spans") > 0, F.length("kept")).otherwise(columns["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return redacted.select(*[column.alias(name) for name, column in columns.items()])
