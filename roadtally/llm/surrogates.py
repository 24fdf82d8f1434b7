"""Replace personal data with made-up values of the same type and format.

A keyed hash chooses each value's surrogate, so the same person or number gets
the same one in every document, and nobody without the key can undo it. Two
values never share a surrogate and none is another real value of the corpus:
clashes are found over the whole corpus and drawn again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.session import checkpoint_root, ship_package

PATTERNS = {
    "email": re.compile(r"[\w.%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"),
    "phone": re.compile(r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\d)|(?<!\w)\+\d(?:[ .-]?\d){7,13}(?!\d)"),
    "card": re.compile(r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"),
}
# Common given names by script and gender, and family names by script; a name is a known given name, then a capitalised word.
GIVEN_NAMES = {
    ("latin", "f"): """Alice Amy Ana Andrea Angela Anna Anne Barbara Camille Carmen Caroline Charlotte Chiara Christina Clara
        Claire Elena Elizabeth Emily Emma Eva Fatima Giulia Hannah Helen Ingrid Isabel Jane Jennifer Jessica Joan Julia Karen Kate
        Katharina Laura Linda Lisa Lucia Margaret Maria Marie Mary Michelle Monica Nancy Nina Olivia Patricia Paula Rachel Sandra
        Sara Sarah Sofia Sophie Susan Teresa Ursula Victoria""".split(),
    ("latin", "m"): """Adam Ahmed Alexander Andrew Anthony Antonio Benjamin Brian Carlos Charles Christian Christopher Daniel David
        Edward Eric Felix Francisco Frank Franz Gary George Giovanni Hans Henry Hugo Jack Jacques James Jason Jean Jeffrey John
        Jonathan Jose Joseph Juan Kevin Klaus Lars Lucas Luis Marco Mark Martin Matthew Michael Miguel Mohamed Nicholas Oliver Pablo
        Patrick Paul Pedro Peter Philip Pierre Richard Robert Samuel Simon Stefan Stephen Steven Thomas Timothy Walter William""".split(),
    ("cyrillic", "f"): "Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    ("cyrillic", "m"): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Павел Сергей".split(),
}
FAMILY_NAMES = {
    "latin": "Bauer Costa Dubois Fischer Garcia Keller Lambert Moreau Navarro Weber".split(),
    "cyrillic": "Белов Волков Козлов Орлов Соколов".split(),
}
_GIVEN = {name: key for key, names in GIVEN_NAMES.items() for name in names}
PATTERNS["name"] = re.compile(rf"\b(?:{'|'.join(_GIVEN)}) [^\W\d_a-zа-я][^\W\d_]+\b")

# Rows of clashing values by document that may be sent to every executor.
BROADCAST_ROWS = 50_000


def find_personal_data(text: str | None) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all findings, in order and without overlap; the earlier kind in the table wins."""
    found: list[tuple[int, int, str]] = []
    for kind, pattern in PATTERNS.items():
        if text and (kind != "email" or "@" in text):
            found += [(*m.span(), kind) for m in pattern.finditer(text)]
    rank = {kind: at for at, kind in enumerate(PATTERNS)}
    kept: list[tuple[int, int, str]] = []
    for span in sorted(found, key=lambda s: (s[0], rank[s[2]], -s[1])):
        if not kept or span[0] >= kept[-1][1]:
            kept.append(span)
    return kept


def _numbers(key: bytes, *parts: object) -> Iterator[int]:
    """An endless row of numbers from 0 to 65535 that only the key's holder can repeat."""
    block = 0
    while True:
        digest = hashlib.blake2b(repr((*parts, block)).encode(), key=key).digest()
        yield from (int.from_bytes(digest[i:i + 2], "big") for i in range(0, 64, 2))
        block += 1


def _luhn(digits: str) -> int:
    return sum(sum(divmod(int(d) * (1 + at % 2), 10)) for at, d in enumerate(reversed(digits))) % 10


def identity(kind: str, value: str) -> str:
    """What two ways to write the same value have in common: a number's digits, of a phone number the last ten."""
    digits = "".join(filter(str.isdigit, value))
    return digits[-10:] if kind == "phone" else digits if kind == "card" else value


def short_forms(people: dict[str, str]) -> dict[str, str]:
    """Surrogates of the given and of the family names of ``people`` alone; who comes first has a name they share."""
    forms: dict[str, str] = {}
    for name, made in people.items():
        for old, new in zip(name.split(" ", 1), made.split(" ", 1)):
            forms.setdefault(old, new)
    return forms


def surrogate(kind: str, value: str, key: bytes, attempt: int = 0) -> str:
    """A made-up value of the same kind: letters stay letters of their case and script, digits stay digits.

    Names keep gender and script, addresses their last domain part, IP numbers
    stay below 256, and a card number with a right check digit gets one again.
    Later attempts make names and addresses longer, so there is always one left.
    """
    draw = _numbers(key, kind, identity(kind, value), attempt)
    if kind == "name":
        script, gender = _GIVEN[value.split(" ")[0]]
        given, family = GIVEN_NAMES[script, gender], FAMILY_NAMES[script]
        # Later attempts add a second family name: there are more people than listed names.
        more = ["-" + family[next(draw) % len(family)] for _ in range(attempt)]
        return f"{given[next(draw) % len(given)]} {family[next(draw) % len(family)]}{''.join(more)}"
    if kind == "ip":
        return ".".join(str(1 + next(draw) % 254) for _ in range(4))
    if kind == "phone":  # from the right, so a country code changes nothing about the rest
        return "".join(str(1 + next(draw) % 9) if c.isdigit() else c for c in reversed(value))[::-1]
    body, last = value, ""
    if kind == "email":
        body, dot, last = value.rpartition(".")
        last = dot + last
        body = "x" * attempt + body
    out = []
    for c in body:
        if c.isdigit():
            out.append(str(1 + next(draw) % 9 if c != "0" and not out else next(draw) % 10))
        elif c.isalpha():
            first, size = (0x430, 32) if "а" <= c.lower() <= "я" else (0x61, 26)
            letter = chr(first + next(draw) % size)
            out.append(letter.upper() if c.isupper() else letter)
        else:
            out.append(c)
    if kind == "card" and not _luhn("".join(filter(str.isdigit, value))):
        digits = "".join(filter(str.isdigit, out))[:-1]
        out[-1] = str(-_luhn(digits + "0") % 10)
    return "".join(out) + last


def replaced(text: str | None, key: bytes, attempts: dict[tuple[str, str], int]) -> tuple[str | None, int]:
    """A text with surrogates, and their number; ``attempts`` has values, by kind and identity, that were drawn again.

    Where a text has a person's full name, their given or family name alone is replaced as well.
    """
    spans = find_personal_data(text)
    if not spans:
        return text, 0
    made = [surrogate(kind, text[a:b], key, attempts.get((kind, identity(kind, text[a:b])), 0)) for a, b, kind in spans]
    forms = short_forms({text[a:b]: new for (a, b, kind), new in zip(spans, made) if kind == "name"})
    alone = re.compile(rf"\b(?:{'|'.join(map(re.escape, forms))})\b") if forms else None
    parts, past, count = [], 0, len(spans)
    for a, b, new in [*((a, b, new) for (a, b, _), new in zip(spans, made)), (len(text), len(text), "")]:
        between = text[past:a]
        if alone:
            between, more = alone.subn(lambda m: forms[m[0]], between)
            count += more
        parts += [between, new]
        past = b
    return "".join(parts), count


def replace_personal_data(docs: DataFrame, key: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with personal data in the text column replaced, and n_replaced, the number of replacements.

    ``key`` (up to 64 bytes) is secret; the same key gives the same surrogates
    in later runs, but for values that clashed. Null texts stay null with 0
    replacements. Ids name documents here; rows with a null id are treated like
    the rest, except that a clashing value in them keeps its first surrogate.
    A column named n_replaced is replaced.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    docs = docs.drop("n_replaced")
    id_kind = docs.schema[id_column].dataType.simpleString()

    def scan(batches):
        for batch in batches:
            rows = [(at, kind, identity(kind, text[a:b])) for at, text in enumerate(batch.column("text").to_pylist())
                    for a, b, kind in find_personal_data(text)]
            at, kinds, values = list(zip(*rows)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(at, pa.int64())),
                                              pa.array(kinds, pa.string()), pa.array(values, pa.string())],
                                             ["id", "kind", "value"])

    def draw(batches):
        for batch in batches:
            made = [surrogate(row["kind"], row["value"], key, row["attempt"]) for row in batch.to_pylist()]
            yield batch.append_column("surrogate", pa.array(made, pa.string()))

    uses = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        scan, f"id {id_kind}, kind string, value string").distinct().checkpoint()
    values = uses.select("kind", "value").distinct().withColumn("attempt", F.lit(0))
    while True:
        drawn = values.mapInArrow(draw, "kind string, value string, attempt int, surrogate string").checkpoint()
        first = drawn.groupBy("surrogate").agg(F.min(F.struct("attempt", "kind", "value")).alias("first"), F.count("*").alias("n"))
        real = drawn.select(F.col("value").alias("surrogate"), F.lit(True).alias("real")).distinct()
        clashes = first.join(real, "surrogate", "left").where("n > 1 or real")
        if clashes.isEmpty():
            break
        again = F.col("real").isNotNull() | (F.struct("attempt", "kind", "value") != F.col("first"))
        values = drawn.join(clashes.drop("n"), "surrogate", "left").select(
            "kind", "value", (F.col("attempt") + F.when(again, 1).otherwise(0)).alias("attempt"))
    redrawn = uses.join(drawn.where("attempt > 0"), ["kind", "value"]).where("id is not null").groupBy("id").agg(
        F.collect_list(F.struct("kind", "value", "attempt")).alias("_redrawn")).withColumnRenamed("id", "_redrawn_id").checkpoint()
    if redrawn.count() <= BROADCAST_ROWS:
        redrawn = F.broadcast(redrawn)

    def replace(batches):
        for batch in batches:
            texts, counts = [], []
            for text, other in zip(batch.column(text_column).to_pylist(), batch.column("_redrawn").to_pylist()):
                known = {(x["kind"], x["value"]): x["attempt"] for x in other or ()}
                made, count = replaced(text, key, known)
                texts.append(made)
                counts.append(count)
            at = batch.schema.get_field_index(text_column)
            batch = batch.set_column(at, text_column, pa.array(texts, pa.string())).drop_columns(["_redrawn"])
            yield batch.append_column("n_replaced", pa.array(counts, pa.int64()))

    joined = docs.join(redrawn, docs[id_column] == F.col("_redrawn_id"), "left").drop("_redrawn_id")
    return joined.mapInArrow(replace, docs.withColumn("n_replaced", F.lit(0).cast("long")).schema)
