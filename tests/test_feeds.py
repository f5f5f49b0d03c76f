"""Batch feeds and full windowed counts against their reference SQL."""

import pytest

from postpulse.plans import feeds, sql
from tests.helpers import assert_same_rows, duck

CASES = {
    "post_rate": (feeds.post_rate, []),
    "rate_gauge": (feeds.rate_gauge, []),
    "top_hashtags": (feeds.top_hashtags, []),
    "top_users": (feeds.top_users, []),
    "top_languages": (feeds.top_languages, []),
    "windowed_hashtag_counts": (feeds.windowed_hashtag_counts, []),
    "windowed_user_counts": (feeds.windowed_user_counts, []),
    "windowed_language_counts": (feeds.windowed_language_counts, []),
    "windowed_post_counts": (feeds.windowed_post_counts, []),
    "geo_posts": (feeds.geo_posts, []),
    "trending_hashtags": (feeds.trending_hashtags, []),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    fn, float_cols = CASES[name]
    actual = fn(spark, path).toPandas()
    expected = duck(path).execute(sql.text(name)).df()
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected, float_cols=float_cols)
