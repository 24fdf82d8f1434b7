"""Find credentials in texts and tell live-looking ones from widely copied examples.

Values are found by pattern, then counted over the whole corpus: one that
stands in documents of many owners is an example that people copy; one that
keeps to its owner looks live. Only hashes of values leave the first pass.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.session import checkpoint_root, ship_package

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
KEYWORDS = ("password", "passwd", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# Unlabelled strings: reported only if they look random and keep to one owner.
OPAQUE = re.compile(r"[A-Za-z0-9+/_-]{20,}")
KINDS = ("assign", "access", "hex", "opaque")

COMMON_OWNERS = 3   # owners from which on a value is a copied example
LEAST_BITS = 3.5    # entropy per character of an opaque value


def _looks_random(value: str) -> bool:
    if not (any(c.isdigit() for c in value) and any(c.isalpha() for c in value)):
        return False
    counts = Counter(value).values()
    return -sum(n / len(value) * math.log2(n / len(value)) for n in counts) >= LEAST_BITS


def find_secrets(text: str | None) -> list[tuple[str, int, int, int, int]]:
    """(kind, start, end, value start, value end) by start, then kind; ends are exclusive code points."""
    if not text:
        return []
    found = []
    low = text.lower()
    if any(word in low for word in KEYWORDS):
        found += [("assign", *m.span(), *m.span(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span(), *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span(), *m.span()) for m in HEX.finditer(text)]
    known = [(s[1], s[2]) for s in found]
    found += [("opaque", *m.span(), *m.span()) for m in OPAQUE.finditer(text)
              if _looks_random(m[0]) and not any(a < m.end() and m.start() < b for a, b in known)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


_SPAN = "struct<kind:string,start:long,end:long,value_start:long,value_end:long,value:binary>"


def secret_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 owner_column: str = "source", repository_column: str | None = None,
                 common_owners: int = COMMON_OWNERS) -> DataFrame:
    """One row per input row: the id and ``secrets``, an array of found spans by place.

    A span has kind, start, end, value_start, value_end (code points, ends
    exclusive), owners and repositories (how many hold the same value), and
    live: it occurs with fewer than ``common_owners`` owners. Opaque values
    are listed only while live. Without a repository column each document is
    its own repository. A null text has no secrets; a null owner counts as one
    owner; repeated rows each get their spans. Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    kind = docs.schema[id_column].dataType.simpleString()
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       F.xxhash64(owner_column).alias("owner"),
                       F.xxhash64(repository_column or id_column).alias("repository"))

    def scan(batches):
        fields = ("kind", "start", "end", "value_start", "value_end", "value")
        shape = pa.list_(pa.struct([("kind", pa.string()), *((f, pa.int64()) for f in fields[1:5]),
                                    ("value", pa.binary())]))
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py()
                rows.append([dict(zip(fields, (*s, hashlib.blake2b(text[s[3]:s[4]].encode(), digest_size=16).digest())))
                             for s in find_secrets(text)])
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("owner"), batch.column("repository"),
                                              pa.array(rows, shape)], ["id", "owner", "repository", "found"])

    found = docs.mapInArrow(scan, f"id {kind}, owner long, repository long, found array<{_SPAN}>").withColumn(
        "row", F.monotonically_increasing_id()).checkpoint()
    spans = found.select("row", "owner", "repository", F.explode("found").alias("span"))
    spread = (spans.select("span.value", "owner", "repository").distinct()
              .groupBy("value", "owner").agg(F.count("*").alias("repositories"))
              .groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))
    judged = (spans.select("row", "span", F.col("span.value").alias("value")).join(spread, "value")
              .withColumn("live", F.col("owners") < common_owners)
              .where("live or span.kind <> 'opaque'"))
    order = F.expr(f"array_position(array{KINDS}, span.kind)")
    secrets = judged.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
        F.col("span.start").alias("start"), order.alias("rank"), *[F.col(f"span.{c}").alias(c) for c in
                                                                 ("kind", "end", "value_start", "value_end")],
        "owners", "repositories", "live"))).alias("secrets"))
    return found.join(secrets, "row", "left").select(
        F.col("id").alias(id_column), F.expr("coalesce(secrets, array())").alias("secrets"))


def mask_live_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      owner_column: str = "source", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every live-looking value replaced by ``mask``; copied examples stay.

    Ids name documents here: rows that share an id should share their text.
    A null id or text passes unchanged.
    """
    spans = secret_spans(docs, id_column, text_column, owner_column)
    live = (spans.select(F.col(id_column).alias("masked_id"), F.expr("filter(secrets, s -> s.live)").alias("masked_spans"))
            .where("size(masked_spans) > 0").dropDuplicates(["masked_id"]))
    # Text is taken over up to each value; one that overlaps the value before only extends what is left out.
    whole = F.col(text_column)
    places = F.array_sort(F.transform("masked_spans", lambda s: F.struct(s["value_start"], s["value_end"])))
    text = F.aggregate(
        places, F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("upto")),
        lambda a, s: F.struct(
            F.when(s["value_start"] < a["upto"], a["text"]).otherwise(F.concat(
                a["text"], F.substring(whole, (a["upto"] + 1).cast("int"), (s["value_start"] - a["upto"]).cast("int")),
                F.lit(mask))).alias("text"),
            F.greatest(a["upto"], s["value_end"]).alias("upto")),
        lambda a: F.concat(a["text"], F.substring(whole, (a["upto"] + 1).cast("int"), F.lit(2**31 - 1))))
    joined = docs.join(live, docs[id_column] == live["masked_id"], "left")
    return joined.withColumn(text_column, F.when(F.col("masked_id").isNull(), F.col(text_column)).otherwise(text)).select(
        *docs.columns)
