"""Secrets in texts: clear patterns, and credentials put together from weak parts.

Clear patterns count by themselves.  A long random-looking string, a login name
or a server address doesn't; such weak parts are reported only where they
complete each other.  All parts are joined by the interval around them: a secret
links to identifiers and endpoints of the same document with no more than a scope
of so many characters between them.  Joins run on document and stretch of text, so
a document with many parts is dealt out over tasks; a long part is in every stretch
that it covers.

Everything here is DataFrame expressions.  Null texts are empty and hold no
spans.  Repeated rows get equal results.  Spans count code points from 0, with
the end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestpanel.llm.storage import settled

SCOPE = 200

#: Clear patterns: kind, expression, the group whose length counts, and the least length.
CLEAR = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]

#: Weak parts in the same form: names of accounts, random-looking strings of mixed characters, and addresses.
WEAK = [
    ("identifier", r"""(?i)\b(access_?key(?:_?id)?|client_?id|user(?:name)?|login|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9._@+-]+)""", 2, 3),
    ("key", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])[A-Za-z0-9+/_-]{20,}={0,2}", 0, 20),
    ("endpoint", r"""(?i)\b(?:https?|s3|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>|]+""", 0, 10),
]

#: What each kind is to a credential.
ROLES = {"assign": "secret", "hex": "secret", "key": "secret", "access": "identifier", "identifier": "identifier", "endpoint": "endpoint"}
_KINDS = [kind for kind, *_ in [*CLEAR, *WEAK]]
_SPAN = "array<struct<start:int,place:int,end:int>>"


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Matches of a pattern, leftmost first, as (start, place of the kind, end)."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    between = F.transform(F.split(text, pattern, -1), F.length)
    steps = F.arrays_zip(between.alias("gap"), F.transform(whole, F.length).alias("width"), F.transform(counted, F.length).alias("counted"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,place:int,end:int,counted:int>>").alias("found"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        found = F.struct(begin.alias("start"), F.lit(_KINDS.index(kind)).alias("place"), (begin + x["width"]).alias("end"), x["counted"].alias("counted"))
        return F.struct((begin + F.coalesce(x["width"], F.lit(0))).alias("at"), F.concat(state["found"], F.array(found)).alias("found"))

    found = F.filter(F.aggregate(steps, start, step)["found"], lambda x: x["counted"] >= least)
    slim = F.transform(found, lambda x: F.struct(x["start"], x["place"], x["end"]))
    return F.when(text.rlike(pattern), slim.cast(_SPAN)).otherwise(F.array().cast(_SPAN))


def _listed(spans: Column) -> Column:
    """kind:start:end of each span by start, then kind, comma-joined."""
    names = F.array(*map(F.lit, _KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda x: F.concat_ws(":", F.get(names, x["place"]), x["start"], x["end"])), ",")


def _key(doc_id: Column, text: Column) -> Column:
    """Tells documents apart, even those that share an id."""
    return F.concat_ws(":", doc_id, F.xxhash64(text))


def found_parts(docs: DataFrame) -> DataFrame:
    """key, doc_id, clear spans and weak spans of each document."""
    text = F.coalesce("text", F.lit(""))
    clear, weak = (F.concat(*(_spans(text, *x) for x in group)) for group in (CLEAR, WEAK))
    return docs.select(_key(F.col("doc_id"), text).alias("key"), "doc_id", clear.alias("clear"), weak.alias("weak"))


def linked_spans(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """For each key with any: the weak spans that complete a credential, not those inside a clear span."""
    apart = F.filter("weak", lambda w: ~F.exists("clear", lambda c: (c["start"] < w["end"]) & (w["start"] < c["end"])))
    roles = F.array(*(F.lit(ROLES[kind]) for kind in _KINDS))
    some = parts.where(F.size("weak") > 0).select("key", F.explode(F.concat("clear", apart)).alias("part")).distinct()
    some = some.select("key", "part", F.get(roles, F.col("part.place")).alias("role"), F.floor(F.col("part.start") / scope).alias("first"), F.floor(F.col("part.end") / scope).alias("last"))
    secrets = some.where("role = 'secret'").select("key", F.col("part").alias("secret"), F.col("first").alias("secret_first"), F.explode(F.sequence("first", "last")).alias("stretch"))
    around = F.sequence(F.col("first") - 1, F.col("last") + 1)
    others = some.where("role <> 'secret'").select("key", F.col("part").alias("other"), (F.col("first") - 1).alias("other_first"), F.explode(around).alias("stretch"))
    near = F.greatest("secret.start", "other.start") - F.least("secret.end", "other.end") <= scope
    once = F.col("stretch") == F.greatest("secret_first", "other_first")  # the first stretch that both are in
    pairs = secrets.join(others, ["key", "stretch"]).where(near & once)
    weak_place = len(CLEAR)
    both = pairs.select("key", F.explode(F.array("secret", "other")).alias("part")).where(F.col("part.place") >= weak_place)
    return both.groupBy("key").agg(F.collect_set("part").alias("linked"))


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["place"] == _KINDS.index(kind))).cast("long")


def secret_spans(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """One row per document: counts of the clear kinds, a checksum of their spans, and all spans."""
    parts = settled(found_parts(docs))
    joined = parts.join(linked_spans(parts, scope), "key", "left")
    linked = F.coalesce("linked", F.array().cast(_SPAN))
    counts = [_count("clear", kind).alias(f"n_{kind}") for kind, *_ in CLEAR]
    return joined.select("doc_id", *counts, F.sha2(_listed(F.col("clear")), 256).alias("base_sha256"), _listed(F.concat("clear", linked)).alias("spans"), F.size(linked).cast("long").alias("n_linked"))


def redacted(docs: DataFrame, mark: str = "[secret]", scope: int = SCOPE) -> DataFrame:
    """The documents, with every span of their texts replaced by a mark; null texts stay null."""
    parts = settled(found_parts(docs))
    spans = parts.join(linked_spans(parts, scope), "key", "left").select("key", F.concat("clear", F.coalesce("linked", F.array().cast(_SPAN))).alias("spans"))
    spans = spans.where(F.size("spans") > 0).dropDuplicates(["key"]).select(F.col("key").alias("found_key"), F.array_sort("spans").alias("found_spans"))

    def cut(state: Column, x: Column) -> Column:
        fresh = x["start"] >= state["at"]
        kept = F.when(fresh, F.concat(F.substring(F.col("doc.text"), state["at"] + 1, x["start"] - state["at"]), F.lit(mark))).otherwise("")
        return F.struct(F.greatest(state["at"], x["end"]).alias("at"), F.concat(state["out"], kept).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    def rest(state: Column) -> Column:
        return F.concat(state["out"], F.substring(F.col("doc.text"), state["at"] + 1, F.length("doc.text")))

    text = F.when(F.col("found_spans").isNull(), F.col("doc.text")).otherwise(F.aggregate("found_spans", start, cut, rest))
    keyed = docs.select(F.struct("*").alias("doc"), _key(F.col("doc_id"), F.coalesce("text", F.lit(""))).alias("found_key"))
    columns = [text.alias(x) if x == "text" else F.col("doc")[x].alias(x) for x in docs.columns]
    return keyed.join(spans, "found_key", "left").select(*columns)
