"""Map markers gathered into cells that are small where posts are dense."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.sources import tables

CELL_POSTS, CELL_LEVELS = 20, 16


def _strip(value: Column, least: float, width: float, strips: int) -> Column:
    """Number of the strip that holds a coordinate; one on a border belongs to the higher strip.

    The strips' borders are exact doubles, so comparing with them mends what the division rounds.
    """
    def border(number: Column) -> Column:
        return number * F.lit(width / strips) + F.lit(least)

    near = F.floor((value - F.lit(least)) / F.lit(width / strips))
    exact = near - (value < border(near)).cast("long") + (value >= border(near + 1)).cast("long")
    return F.least(exact, F.lit(strips - 1))


def map_cells_rows(posts: DataFrame, most: int = CELL_POSTS, levels: int = CELL_LEVELS) -> DataFrame:
    """Cells of at most ``most`` posts: level, south, west, posts and their mean lat and lng.

    The world is cut into four, and so is each part with more posts, down to level ``levels``.  Posts are
    first summed per cell of the last level, so a crowded place is one row from then on.
    """
    finest = 2**levels
    geo = posts.select("geo.lat", "geo.lng").where("lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180")
    sums = [F.sum("lat").alias("lat"), F.sum("lng").alias("lng")]
    places = geo.groupBy(_strip(F.col("lat"), -90.0, 180.0, finest).alias("y"), _strip(F.col("lng"), -180.0, 360.0, finest).alias("x")).agg(F.count("*").alias("posts"), *sums)

    shift = [F.expr(f"shiftright({c}, {levels} - level)").alias(c) for c in ("y", "x")]
    cells = places.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels)))).select("level", *shift, "posts", "lat", "lng")
    cells = cells.groupBy("level", "y", "x").agg(F.sum("posts").alias("posts"), *sums)

    # A cell shows if it need not be cut but the one around it, which is the sum of its four parts, was.
    around = ["level", F.shiftright("y", 1).alias("around_y"), F.shiftright("x", 1).alias("around_x")]
    parts = cells.groupBy(*around).agg(F.sum("posts").alias("together"), F.collect_list(F.struct("y", "x", "posts", "lat", "lng")).alias("parts"))
    cut = parts.where((F.col("together") > most) | (F.col("level") == 0))
    shown = cut.select("level", F.inline("parts")).where((F.col("posts") <= most) | (F.col("level") == levels))
    size = F.pow(F.lit(0.5), F.col("level"))
    return shown.select(
        "level", (F.col("y") * size * 180 - 90).alias("south"), (F.col("x") * size * 360 - 180).alias("west"), "posts",
        (F.col("lat") / F.col("posts")).alias("lat"), (F.col("lng") / F.col("posts")).alias("lng"),
    )


def map_cells(spark: SparkSession, folder: str) -> DataFrame:
    return map_cells_rows(tables.read_posts(spark, folder))
