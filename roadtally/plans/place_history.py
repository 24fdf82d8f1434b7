"""Places that the fixed city list misses, found among the names that earlier trips resolved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.plans.log_queries import unresolved_place_ends
from roadtally.sources.tables import read_table

# The share of a name's uses that must agree on its province.
AGREEMENT = 0.9


def place_words(text: Column) -> Column:
    """The words of a place text: lower-case runs of letters, combining marks and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))


def known_names(trips: DataFrame, agreement: float = AGREEMENT) -> DataFrame:
    """(name, words, province, uses) of all place names that trips resolved to one province, nearly always."""
    ends = trips.select(F.explode(F.array(*[
        F.struct(F.col(f"{end}_city").alias("city"), F.col(f"{end}_jurisdiction").alias("province"))
        for end in ("origin", "destination")])).alias("end")).where("end.province <> 'Unknown'")
    counted = ends.groupBy(place_words(F.col("end.city")).alias("words"), F.col("end.province").alias("province")).agg(
        F.count("*").alias("n")).where("size(words) > 0")
    names = counted.groupBy("words").agg(F.sum("n").alias("uses"), F.max(F.struct("n", "province")).alias("most"))
    return names.where(F.col("most.n") >= agreement * F.col("uses")).select(
        F.array_join("words", " ").alias("name"), "words", "most.province", "uses")


def find_names(places: DataFrame, names: DataFrame) -> DataFrame:
    """(place, name, province): the most used of ``names`` that each of ``places`` contains, whole words in a row.

    Each word of a place looks up how long the names are that start with it,
    and only runs of those lengths are looked up themselves. Both are joins by
    equality, so neither side has to be small.
    """
    starts = names.select(F.col("words")[0].alias("first"), F.size("words").alias("length")).distinct()
    words = places.select("place", place_words(F.col("place")).alias("words"))
    at = words.select("place", "words", F.posexplode("words").alias("at", "first"))
    runs = at.join(starts, "first").where("at + length <= size(words)").select(
        "place", F.expr("array_join(slice(words, at + 1, length), ' ')").alias("name")).distinct()
    # Most uses first, then the name in order.
    return runs.join(names.select("name", "province", "uses"), "name").groupBy("place").agg(
        F.min_by(F.struct("name", "province"), F.struct(-F.col("uses"), "name")).alias("best")).select("place", "best.*")


def places_from_history(spark: SparkSession, folder: str) -> DataFrame:
    """Pending log places without a province, resolved by the names of the fleet's earlier trips."""
    places = unresolved_place_ends(read_table(spark, folder, "log_rows")).select("place").distinct()
    return find_names(places, known_names(read_table(spark, folder, "trips")))
