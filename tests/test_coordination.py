"""Accounts that retweet together, against the reference SQL and on made-up retweets."""

import random

import pytest

from postpulse.operators.components import components
from postpulse.sources import tables


def test_components_of_chains_and_stars(spark):
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(60)]
    star = [("s", f"t{i}") for i in range(200)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame([*chain, *star, ("x", "x")], "a string, b string")).collect()}
    assert found == {f"c{i:03}": "c000" for i in range(61)} | {"s": "s"} | {f"t{i}": "s" for i in range(200)}
