"""The remote scorer with an in-process transport, and JSON export of result tables."""

import json
import tempfile

from postpulse.operators import remote
from postpulse.plans import feeds
from postpulse.sources import json_tables, tables


def test_remote_scoring_decodes_replies_and_survives_failures(spark):
    # Made-up texts and replies; the transport fails for one text and answers badly for another.
    answers = {"good day": '"\\"[4]\\""', "bad day": '"\\"[0]\\""', "meh": '"\\"[2]\\""', "odd": "<html>503</html>"}

    def client(texts):
        return [answers.get(t) for t in texts]

    df = spark.createDataFrame([(1, "good day"), (2, "bad day"), (3, "meh"), (4, "odd"), (5, "lost")],
                               "id long, text string")
    scored = remote.score_remotely(df, client).collect()
    got = {r["id"]: (r["class"], r["label"]) for r in scored}
    assert got == {1: (4, "positive"), 2: (0, "negative"), 3: (2, "positive"), 4: (None, None), 5: (None, None)}
    # The transport runs on the executors; every row carries its own call's reply.
    assert {r["text"]: r["reply_body"] for r in scored} == {t: answers.get(t) for t in answers} | {"lost": None}


def test_http_client_turns_unreachable_into_no_reply():
    send = remote.http_client("http://127.0.0.1:9/score", timeout_s=0.5, workers=2)
    assert send(["x", "y"]) == [None, None]


def test_result_tables_round_trip_through_json(spark, sf001):
    rows = feeds.top_hashtags_rows(tables.read_posts(spark, sf001))
    path = tempfile.mkdtemp(prefix="json-", dir="/tmp") + "/t"
    json_tables.export_json(rows, path)
    back = json_tables.load_json(spark, path, rows.schema)
    assert back.count() == rows.count()
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
    first = json.loads(open(next(__import__("glob").iglob(path + "/*.json"))).readline())
    assert set(first) == {"window_end", "rank", "hashtag", "count"}
