"""Checks and reports over the purchases table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def issues_array(checks: list[tuple[str, Column]]) -> Column:
    """array<string> of the names whose condition is true, in list order."""
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                    lambda x: x.isNotNull())


def purchase_issues(purchases: DataFrame) -> DataFrame:
    """Purchases the audit cannot use, each with the reasons in a fixed order:
    no date, no province, no positive quantity, no positive amount."""
    checks = [
        ("no_date", F.col("PurchaseDate").isNull()),
        ("no_jurisdiction", F.col("Jurisdiction").isNull() | (F.col("Jurisdiction") == "")),
        ("no_quantity", F.coalesce(F.col("Quantity") <= 0, F.lit(True))),
        ("no_amount", F.coalesce(F.col("TotalAmount") <= 0, F.lit(True))),
    ]
    flagged = purchases.withColumn("issues", issues_array(checks))
    return flagged.filter(F.size("issues") > 0)


def usable_fuel(purchases: DataFrame) -> DataFrame:
    """Purchases with a date and a province."""
    return purchases.filter(F.col("PurchaseDate").isNotNull() & F.col("Jurisdiction").isNotNull())


def readable_amounts(purchases: DataFrame) -> DataFrame:
    """Dated purchases with a province and positive quantity and amount."""
    return usable_fuel(purchases).filter((F.col("Quantity") > 0) & (F.col("TotalAmount") > 0))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact duplicate rows once. Maps cannot be grouped on, so they are
    compared as sorted entry lists and rebuilt afterwards."""
    maps = [f.name for f in df.schema.fields if f.dataType.typeName() == "map"]
    if not maps:
        return df.distinct()
    cols = df.columns
    keyed = df.select(*[F.array_sort(F.map_entries(F.col(c))).alias(c) if c in maps else F.col(c)
                        for c in cols]).distinct()
    return keyed.select(*[F.map_from_entries(F.col(c)).alias(c) if c in maps else F.col(c)
                          for c in cols])


def duplicate_receipts(purchases: DataFrame) -> DataFrame:
    """Purchases submitted more than once: the same vehicle, date, province,
    quantity and amount under at least two (document, position) pairs.

    Counted in two plain aggregations (per copy, then per purchase) so a
    purchase repeated many times is combined map-side like any other.
    """
    key = ["vehicle_id", "PurchaseDate", "Jurisdiction", "Quantity", "TotalAmount"]
    copies = (readable_amounts(purchases).select(*key, "source_key", "receipt_index")
              .groupBy(*key, "source_key").agg(F.count_distinct("receipt_index").alias("_c")))
    per_purchase = copies.groupBy(*key).agg(F.sum("_c").cast("long").alias("copies"),
                                            F.count(F.lit(1)).cast("long").alias("documents"))
    return per_purchase.filter(F.col("copies") >= 2)


def fuel_unit_prices(purchases: DataFrame) -> DataFrame:
    """Average price per litre by province and month of purchase."""
    rows = readable_amounts(distinct_rows(purchases))
    month = F.substring(F.col("PurchaseDate"), 1, 7)
    out = rows.groupBy("Jurisdiction", month.alias("month")).agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("Quantity").alias("liters"),
        F.sum("TotalAmount").alias("amount"))
    return out.withColumn("price_per_liter", F.try_divide(F.col("amount"), F.col("liters")))


def quarantine(issues: DataFrame, rows: DataFrame, keys: list[str], path: str) -> DataFrame:
    """Append the rows with issues to the quarantine folder ``path`` and
    return the rows without issues, which continue to ingest."""
    issues.write.mode("append").parquet(path)
    flagged = issues.select(*keys).distinct()
    cond = F.lit(True)
    for k in keys:
        cond = cond & rows[k].eqNullSafe(flagged[k])
    return rows.join(flagged, cond, "left_anti")
