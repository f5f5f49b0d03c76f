"""postpulse: live and historical analytics over a stream of social posts, on Spark.

The library turns one table or stream of posts into the figures a live dashboard
shows: posting rates and their running peak, trending hashtags, the most active
accounts and languages, an influence leaderboard built from retweets, sentiment
counts and map markers.  Every operator is a ``DataFrame -> DataFrame`` transform
that runs in batch over history and, where it has a streaming form, in Structured
Streaming with event-time windows, watermarks and checkpoints.

Subpackages:

* ``sources``   -- reading posts, the raw topic, scorer replies; JSON export/reload.
* ``functions`` -- column expressions (time panes, text, keys, scores, replies).
* ``operators`` -- windowed counts, top-N, running maxima, the retweet tally,
  sentiment scoring, sketches, data-quality checks.
* ``plans``     -- the named queries, each composed from operators.
* ``streaming`` -- dashboard messages and the continuous feed runner.
"""

__all__ = ["schema", "session"]
