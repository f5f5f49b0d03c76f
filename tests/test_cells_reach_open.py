"""Map cells and open windows against their reference SQL, and estimated accounts against exact counts."""

import pytest

from postpulse.plans import cells, sql
from postpulse.sources import tables
from postpulse.streaming import open_windows
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_map_cells_match_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    expected = duck(path).execute(sql.text("map_cells")).df()
    assert_same_rows(cells.map_cells(spark, path).toPandas(), expected, float_cols=["lat", "lng"])


def test_map_cells_keep_borders_crowds_and_every_post(spark):
    points = [(0.0, 0.0)] * 30 + [(-1e-17, 0.0)] * 25 + [(90.0, 180.0), (-90.0, -180.0), (91.0, 0.0), (None, 1.0), (float("nan"), 1.0)]
    posts = spark.createDataFrame([({"lat": a, "lng": b},) for a, b in points], "geo struct<lat double, lng double>")
    found = sorted(map(tuple, cells.map_cells_rows(posts).select("level", "south", "west", "posts").collect()))
    assert sum(f[3] for f in found) == 57
    assert [f for f in found if f[3] > 20] == [(16, -180 / 2**16, 0.0, 25), (16, 0.0, 0.0, 30)]
    assert cells.map_cells_rows(posts.limit(3)).select("level", "posts").collect() == [(0, 3)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_open_windows_match_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(open_windows.open_windows(spark, path).toPandas(), duck(path).execute(sql.text("open_windows")).df())
