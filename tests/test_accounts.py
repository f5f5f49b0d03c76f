"""Profile versions against their reference SQL, loaded at once and in parts."""

import tempfile

import pytest

from postpulse.plans import accounts, sql
from postpulse.sources import tables
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(accounts.account_history(spark, path).toPandas(), duck(path).execute(sql.text("account_history")).df())


def test_parts_in_any_order_give_the_same_versions(spark, odd):
    path = tempfile.mkdtemp(prefix="accounts-", dir="/tmp") + "/seen"
    posts = tables.read_posts(spark, odd)
    for part in (2, 0, 1, 2):
        accounts.add_sightings(posts.where(f"kafka_offset % 3 = {part}"), path)
    assert_same_rows(accounts.read_accounts(spark, path).toPandas(), duck(odd).execute(sql.text("account_history")).df())
