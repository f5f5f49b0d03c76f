"""Command line: run a batch query, the continuous dashboard, or the raw-topic ingest.

    python -m postpulse list
    python -m postpulse run top_hashtags --tables /data/social --out /results/top_hashtags
    python -m postpulse dashboard --posts /landing/posts --tables /data/social \\
        --out /dashboard --checkpoints /checkpoints/dashboard [--labels hashtag-count,user-count]
    python -m postpulse ingest --raw /landing/raw --posts-out /data/posts \\
        --quarantine-out /data/quarantine --checkpoints /checkpoints/ingest
    python -m postpulse topic --raw /landing/avro --tables /data/social \\
        --out /dashboard --checkpoints /checkpoints/topic
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from postpulse import session
from postpulse.plans import accounts, archive, audit, cells, corrections, feeds, history, influence, ingest, network, sentiment

BATCH_QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "post_rate": feeds.post_rate,
    "rate_gauge": feeds.rate_gauge,
    "top_hashtags": feeds.top_hashtags,
    "top_users": feeds.top_users,
    "top_languages": feeds.top_languages,
    "geo_posts": feeds.geo_posts,
    "windowed_post_counts": feeds.windowed_post_counts,
    "windowed_hashtag_counts": feeds.windowed_hashtag_counts,
    "windowed_user_counts": feeds.windowed_user_counts,
    "windowed_language_counts": feeds.windowed_language_counts,
    "top_hashtags_approx": feeds.top_hashtags_approx,
    "top_users_approx": feeds.top_users_approx,
    "trending_hashtags": feeds.trending_hashtags,
    "retweet_tally": influence.retweet_tally,
    "retweet_tally_originals_only": influence.retweet_tally_originals_only,
    "influence_scores": influence.influence_scores,
    "influential_users": influence.influential_users,
    "influential_users_originals_only": influence.influential_users_originals_only,
    "influence_by_screen_name": influence.influence_by_screen_name,
    "influence_leaderboard_total": influence.influence_leaderboard_total,
    "hashtag_totals": history.hashtag_totals,
    "user_activity_summary": history.user_activity_summary,
    "peak_rate_windows": history.peak_rate_windows,
    "retweet_cascades": history.retweet_cascades,
    "duplicate_deliveries": history.duplicate_deliveries,
    "profile_changes": history.profile_changes,
    "language_by_hour": history.language_by_hour,
    "hashtag_sentiment": network.hashtag_sentiment,
    "related_hashtags": network.related_hashtags,
    "retweet_influence_rank": network.retweet_influence_rank,
    "invalid_posts_quarantine": audit.invalid_posts_quarantine,
    "record_key_audit": audit.record_key_audit,
    "late_rows_dropped": audit.late_rows_dropped,
    "scorer_reply_classes": sentiment.scorer_reply_classes,
    "scorer_reply_failures": sentiment.scorer_reply_failures,
    "sentiment_counts": sentiment.sentiment_counts,
    "lexicon_sentiment_scores": sentiment.lexicon_sentiment_scores,
    "sentiment_counts_lexicon": sentiment.sentiment_counts_lexicon,
    "sentiment_model_train": sentiment.sentiment_model_train,
    "sentiment_counts_learned": sentiment.sentiment_counts_learned,
    "posts_history": archive.posts_history,
    "account_history": accounts.account_history,
    "hashtag_corrections": corrections.hashtag_corrections,
    "map_cells": cells.map_cells,
    "wire_quarantine": ingest.wire_quarantine,
    "posts_json_roundtrip": ingest.posts_json_roundtrip,
}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="postpulse", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch queries")
    run = sub.add_parser("run", help="run one batch query and write its result")
    run.add_argument("query", choices=sorted(BATCH_QUERIES))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", required=True, help="output folder")
    run.add_argument("--format", default="parquet")
    run.add_argument("--mode", default="errorifexists")
    dash = sub.add_parser("dashboard", help="run the dashboard feeds continuously")
    dash.add_argument("--posts", required=True, help="folder receiving posts files")
    dash.add_argument("--tables", help="folder holding sentiment_replies.parquet for the sentiment feed")
    dash.add_argument("--replies", help="folder receiving the scorer's reply files, which the sentiment feed waits for")
    dash.add_argument("--word-list", action="store_true", help="label posts by the sentiment_lexicon of --tables instead of replies")
    dash.add_argument("--out", required=True)
    dash.add_argument("--checkpoints", required=True)
    dash.add_argument("--labels", help="comma-separated feed labels (default: all)")
    dash.add_argument("--trigger-seconds", type=float, default=1.0)
    dash.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    ing = sub.add_parser("ingest", help="land the raw topic as posts, with a quarantine")
    ing.add_argument("--raw", required=True, help="folder receiving raw record files")
    ing.add_argument("--posts-out", required=True)
    ing.add_argument("--quarantine-out", required=True)
    ing.add_argument("--checkpoints", required=True)
    ing.add_argument("--trigger-seconds", type=float, default=10.0)
    ing.add_argument("--available-now", action="store_true")
    topic = sub.add_parser("topic", help="decode the raw Avro topic and publish all feeds")
    topic.add_argument("--raw", required=True, help="folder receiving raw Avro record files")
    topic.add_argument("--tables", required=True, help="folder holding status_schemas and sentiment_lexicon")
    topic.add_argument("--out", required=True)
    topic.add_argument("--checkpoints", required=True)
    topic.add_argument("--trigger-seconds", type=float, default=1.0)
    topic.add_argument("--available-now", action="store_true")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(BATCH_QUERIES)))
        return 0
    spark = session.configure(spark or SparkSession.builder.appName("postpulse").getOrCreate())
    if args.command == "run":
        BATCH_QUERIES[args.query](spark, args.tables).write.mode(args.mode).format(args.format).save(args.out)
        return 0
    from postpulse.operators.sentiment import lexicon_scorer
    from postpulse.sources import avro, stream, tables
    from postpulse.streaming import runner
    from postpulse.streaming.topic import start_topic

    trigger = {"availableNow": True} if args.available_now else {"processingTime": f"{args.trigger_seconds} seconds"}
    if args.command == "dashboard":
        replies = scorer = None
        if args.word_list and not args.tables:
            raise SystemExit("--word-list needs --tables with sentiment_lexicon.parquet")
        if args.word_list:
            scorer = lexicon_scorer(tables.read_sentiment_lexicon(spark, args.tables))
        elif args.replies:
            replies = stream.read_table_stream(spark, args.replies, "sentiment_replies", file_glob="*.parquet")
        elif args.tables:
            replies = tables.read_sentiment_replies(spark, args.tables)
        labels = args.labels.split(",") if args.labels else None
        if replies is None and scorer is None and (labels is None or "sentiment-analysis" in labels):
            raise SystemExit("the sentiment feed needs --replies, or --tables with sentiment_replies.parquet")
        posts = stream.read_posts_stream(spark, args.posts, file_glob="*.parquet")
        runner.await_all(runner.start_dashboard(posts, args.out, args.checkpoints, labels, replies, trigger, scorer=scorer))
        return 0
    if args.command == "topic":
        schemas = tables.read_table(spark, args.tables, "status_schemas")
        start_topic(
            stream.read_table_stream(spark, args.raw, "status_avro", file_glob="*.parquet"),
            lambda records: avro.decode_records(records, schemas), args.out, args.checkpoints,
            args.available_now, args.trigger_seconds,
            scorer=lexicon_scorer(tables.read_sentiment_lexicon(spark, args.tables)),
        ).await_termination()
        return 0
    raw = stream.read_status_wire_stream(spark, args.raw, file_glob="*.parquet")
    job = ingest.run_ingest(raw, args.posts_out, args.quarantine_out, args.checkpoints,
                            available_now=args.available_now,
                            processing_time=f"{args.trigger_seconds} seconds")
    job.await_termination()
    return 0
