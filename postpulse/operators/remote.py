"""Scoring texts with a remote model, one call per text, as the live job does.

The caller supplies the transport: a function from a list of texts to a list of
reply bodies (``None`` for a failed call).  ``http_client`` builds the usual one: a
JSON POST of ``{"data": [text]}`` per text with a timeout, run on a small thread
pool per Arrow batch.  Replies are decoded like the recorded ones
(``functions.replies``), so a failed or unusable call gives no label and never stops
the job.  The calls run on the executors, batch by batch; nothing is collected.
"""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.functions import replies as rp

Client = Callable[[list], list]


def http_client(url: str, timeout_s: float = 5.0, workers: int = 8, headers: dict | None = None) -> Client:
    """A transport posting ``{"data": [text]}`` to ``url`` for each text."""

    def call(text):
        body = json.dumps({"data": [text]}).encode("utf-8")
        req = urllib.request.Request(url, data=body, headers={"Content-Type": "application/json", **(headers or {})})
        try:
            with urllib.request.urlopen(req, timeout=timeout_s) as resp:
                return resp.read().decode("utf-8", errors="replace")
        except Exception:
            return None

    def send(texts: list) -> list:
        with ThreadPoolExecutor(max_workers=workers) as pool:
            return list(pool.map(call, texts))

    return send


def score_remotely(df: DataFrame, client: Client, text_col: str = "text") -> DataFrame:
    """Add ``reply_body``, ``class`` and ``label`` from one remote call per row."""
    out_schema = T.StructType([*df.schema.fields, T.StructField("reply_body", T.StringType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts = [None if t is None else str(t) for t in pdf[text_col].tolist()]
            bodies = client(texts) if texts else []
            yield pdf.assign(reply_body=bodies)

    called = df.mapInPandas(run, schema=out_schema)
    layered = rp.with_reply_layers(called, "reply_body")
    usable = rp.failure_reason(F.col("reply_body")).isNull()
    cls = F.when(usable, rp.reply_class())
    scored = layered.withColumn("class", cls).withColumn("label", F.when(usable, rp.class_label(F.col("class"))))
    return scored.drop(*rp.LAYERS)


def scorer(client: Client, text_col: str = "text"):
    """A scorer for the live sentiment feed: one remote call per English post."""

    def score(rows: DataFrame) -> DataFrame:
        return score_remotely(rows, client, text_col)

    return score
