"""Dated profile versions of every account, from the profiles that posts carry.

The stored table holds sightings: which profile an account showed at which time.  Later and late posts only add
sightings, and repeated ones change nothing, so parts may be loaded in any order.  Versions are read from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse import session as ps
from postpulse.functions import time as tm
from postpulse.sources import tables

PROFILE = ["verified", "followers_count", "profile_image_url"]
BLOCK_US = 3_600_000_000  # an account's sightings are put in order within an hour at a time


def _latest(sightings: DataFrame) -> DataFrame:
    """One sighting per account and time: that of the highest partition and offset, the poster's before the retweeted one's."""
    return sightings.groupBy("screen_name", "event_time").agg(F.max("seen").alias("seen"))


def add_sightings(posts: DataFrame, path: str) -> None:
    """Add the profiles of posters and retweeted authors to the table at ``path``."""
    users = posts.select("event_time", "kafka_partition", "kafka_offset", F.posexplode(F.array("user", "retweeted.user")).alias("at", "u"))
    seen = F.struct("kafka_partition", "kafka_offset", (-F.col("at")).alias("own"), *(F.col(f"u.{c}") for c in PROFILE))
    sightings = users.where("u.screen_name IS NOT NULL").select("u.screen_name", "event_time", seen.alias("seen"))
    _latest(sightings).write.mode("append").parquet(path)


def read_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Each version of each profile with the time from which, and until which, it held."""
    block = tm.floor_to(tm.epoch_us("event_time"), BLOCK_US)
    seen = _latest(spark.read.parquet(path)).select("screen_name", "event_time", block.alias("block"), F.struct(*(f"seen.{c}" for c in PROFILE)).alias("profile"))
    inside = Window.partitionBy("screen_name", "block").orderBy("event_time")
    blocks = Window.partitionBy("screen_name").orderBy("block")
    last = seen.groupBy("screen_name", "block").agg(F.max(F.struct("event_time", "profile")).alias("last"))
    carried = last.select("screen_name", "block", F.lag("last.profile").over(blocks).alias("carried"))
    before = F.coalesce(F.lag("profile").over(inside), F.col("carried"))
    changed = seen.join(carried, ["screen_name", "block"]).withColumn("before", before).where(~F.col("profile").eqNullSafe(F.col("before")))
    until = F.lead("event_time").over(Window.partitionBy("screen_name").orderBy("event_time"))
    return changed.select("screen_name", F.col("event_time").alias("valid_from"), until.alias("valid_to"), "profile.*")


def account_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load the folder's posts into a fresh table of sightings and return the versions."""
    path = ps.scratch_path(spark, "accounts")
    add_sightings(tables.read_posts(spark, folder), path)
    return read_accounts(spark, path)
