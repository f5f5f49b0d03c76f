"""Leading names per window: equal to ranking all counts, with fewer rows."""

import random

import pytest
from pyspark.sql import functions as F

from postpulse.operators.leaders import leading_counts
from postpulse.operators.windows import windowed_counts
from postpulse.plans import feeds
from postpulse.sources import tables
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("size,hop", [("10 minutes", "10 seconds"), ("50 seconds", "20 seconds"), ("1 minute", "1 minute"), ("7 seconds", "1 second")])
def test_first_names_equal_those_of_all_counts(spark, size, hop):
    rng = random.Random(size)
    rows = [(rng.randint(0, 2_000_000), f"n{int(rng.paretovariate(0.7)) % 300}") for _ in range(5000)]
    names = spark.createDataFrame(rows, "ms long, name string").select(F.timestamp_millis("ms").alias("event_time"), "name")
    found, every = leading_counts(names, "name", size, hop, 4), windowed_counts(names, ["name"], size, hop)
    assert_same_rows(feeds.top_of_counts(found, "name", 4).toPandas(), feeds.top_of_counts(every, "name", 4).toPandas())


def test_rare_names_are_not_expanded(spark, sf001):
    tags = feeds.hashtag_rows(tables.read_posts(spark, sf001))
    assert 3 * leading_counts(tags, "hashtag", "10 minutes", "10 seconds", 20).count() < windowed_counts(tags, ["hashtag"], "10 minutes", "10 seconds").count()
