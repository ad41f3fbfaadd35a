"""What lies around many centres at once: exact counts and medians within a radius."""

from __future__ import annotations

from math import degrees

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.geo import EARTH_RADIUS_MILES, haversine_miles

#: Width of a map cell in degrees; it divides 360.
CELL = 1.5


def within(centres: DataFrame, places: DataFrame, miles: float) -> DataFrame:
    """``centre_lat, centre_lon, latitude, longitude`` of every centre and place at most ``miles`` apart.

    Each place lies in one map cell, and each centre looks into the cells that its circle can
    touch, so distances are taken between neighbours only.
    """
    reach = degrees(miles / EARTH_RADIUS_MILES)
    lat, lon = F.col("centre_lat"), F.col("centre_lon")
    # A circle spans more degrees of longitude near a pole, and all of them if it holds one.
    widest = F.sin(F.radians(F.lit(reach))) / F.cos(F.radians(lat))
    aside = F.when((F.abs(lat) + reach < 90) & (widest < 1), F.degrees(F.asin(widest))).otherwise(180.0)
    rows = F.sequence(F.floor((lat - reach) / CELL), F.floor((lat + reach) / CELL))
    columns = F.array_distinct(F.transform(F.sequence(F.floor((lon - aside) / CELL), F.floor((lon + aside) / CELL)),
                                           lambda c: F.pmod(c, F.lit(int(360 / CELL)))))
    looking = (centres.select(F.col("latitude").alias("centre_lat"), F.col("longitude").alias("centre_lon")).distinct()
               .withColumn("row", F.explode(rows)).withColumn("column", F.explode(columns)))
    lying = places.select("latitude", "longitude").dropna().distinct().withColumns({
        "row": F.floor(F.col("latitude") / CELL), "column": F.pmod(F.floor(F.col("longitude") / CELL), F.lit(int(360 / CELL)))})
    return looking.join(lying, ["row", "column"]).where(
        haversine_miles(lat, lon, F.col("latitude"), F.col("longitude")) <= miles).drop("row", "column")


def medians_within(centres: DataFrame, rows: DataFrame, widths: dict[str, float], miles: float) -> DataFrame:
    """Each centre with ``n``, the rows at most ``miles`` away, and the exact median of some columns.

    ``rows`` with a place each are counted by place first, because many share one. Values are
    counted by bins of the ``widths`` given, which tells the bins that hold a centre's middle
    values; only the values in these are then brought to the centre. Nulls are skipped.
    """
    near = within(centres, rows, miles).checkpoint()
    place, centre = ["latitude", "longitude"], ["centre_lat", "centre_lon"]
    counts = near.join(rows.groupBy(*place).agg(F.count("*").alias("n")), place).groupBy(*centre).agg(F.sum("n").alias("n"))
    values = (rows.select(*place, F.inline(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value"),
                                                              F.floor(F.col(c) / w).alias("bin")) for c, w in widths.items()])))
              .where("value is not null").groupBy(*place, "name", "bin", "value").agg(F.count("*").alias("n")))
    group = Window.partitionBy(*centre, "name")
    bins = (near.join(values.groupBy(*place, "name", "bin").agg(F.sum("n").alias("n")), place)
            .groupBy(*centre, "name", "bin").agg(F.sum("n").alias("n")))
    upto = F.sum("n").over(group.orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("n").over(group)
    middle = (bins.select(*centre, "name", "bin", (upto - F.col("n")).alias("before"), upto.alias("upto"),
                          F.floor((total - 1) / 2).alias("low"), F.ceil((total - 1) / 2).alias("high"))
              .where("before <= high and upto > low"))
    inside = (near.join(middle, centre).join(values, [*place, "name", "bin"])
              .groupBy(*centre, "name", "bin", "before", "low", "high", "value").agg(F.sum("n").alias("n")))
    last = F.col("before") + F.sum("n").over(Window.partitionBy(*centre, "name", "bin").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))

    def at(rank: str):
        return F.max(F.when((F.col("last") > F.col(rank)) & (F.col("last") - F.col("n") <= F.col(rank)), F.col("value")))

    halves = inside.withColumn("last", last).groupBy(*centre, "name").agg(((at("low") + at("high")) / 2).alias("median"))
    medians = halves.groupBy(*centre).agg(*[F.max(F.when(F.col("name") == c, F.col("median"))).alias(f"median_{c}") for c in widths])
    found = counts.join(medians, centre, "left").withColumnsRenamed({"centre_lat": "latitude", "centre_lon": "longitude"})
    return centres.join(found, place, "left").withColumn("n", F.coalesce("n", F.lit(0)))
