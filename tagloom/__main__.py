"""Command line: ``python -m tagloom <command> ...``.

Commands
  ingest    --lines PATH --target DIR
            parse the lines once into the canonical tweets table and the
            quarantine side table under DIR
  publish   --lines PATH --target DIR [--days FIRST LAST] [--table NAME ...]
            ingest the lines once and replace the six tables under DIR, or
            only the named ones
  increment --state DIR --lines PATH --day DAY [--correct]
            add one new day to the published tables, or replace a day that
            was delivered wrongly
  lookup    WHAT --state DIR [--key KEY] [--day DAY] [--k K]
            answer a read query from a published state; WHAT is one of
            user, user-hashtags, languages, hashtag-users, hashtag-count,
            top, daily-top
  export    --state DIR --out DIR
            write the six tables of a state as key-value cells
  job       NAME --data DIR --out DIR
            run any job of ``tagloom.jobs`` on a folder of input tables and
            write its result as Parquet

PATH may be a Parquet table of lines or a glob of raw ``tweet_DD_MM_YYYY.nljson``
files. Spark settings come from ``spark-submit`` as usual; ``--cluster`` (before
the command) adds the sizing profile for a large cluster.
"""

from __future__ import annotations

import argparse
import sys

from tagloom import jobs
from tagloom.functions.days import as_date
from tagloom.operators import lookups
from tagloom.operators.ingest import ingest_tweets
from tagloom.plans import cells, publish, store
from tagloom.schemas import PUBLISHED
from tagloom.session import build_session
from tagloom.sources.lines import day_range, read_daily_files, read_line_table, require_days, select_days


def _lines(spark, path: str):
    if path.endswith(".nljson") or "*" in path:
        return read_daily_files(spark, path)
    return read_line_table(spark, path)


# Read queries answered from the published tables.
_LOOKUPS = {
    "user": lambda t, a: lookups.lookup_user(t["user_activity"], a.key),
    "user-hashtags": lambda t, a: lookups.lookup_user_hashtags(t["user_hashtag_segments"], a.key),
    "languages": lambda t, a: lookups.language_ranking(t["language_activity"]).orderBy("rank"),
    "hashtag-users": lambda t, a: lookups.lookup_hashtag_users(t["hashtag_user_segments"], a.key),
    "hashtag-count": lambda t, a: lookups.lookup_hashtag_count(t["hashtag_users"], a.key),
    "top": lambda t, a: lookups.lookup_top(t["top_hashtags"], a.k),
    "daily-top": lambda t, a: lookups.lookup_daily_top(t["daily_top_hashtags"], a.day, a.k),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tagloom")
    parser.add_argument("--cluster", action="store_true", help="apply the large-cluster session profile")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("ingest")
    p.add_argument("--lines", required=True)
    p.add_argument("--target", required=True)
    p = sub.add_parser("publish")
    p.add_argument("--lines", required=True)
    p.add_argument("--target", required=True)
    p.add_argument("--days", nargs=2, metavar=("FIRST", "LAST"))
    p.add_argument("--table", action="append", choices=sorted(PUBLISHED))
    p = sub.add_parser("increment")
    p.add_argument("--state", required=True)
    p.add_argument("--lines", required=True)
    p.add_argument("--day", required=True)
    p.add_argument("--correct", action="store_true")
    p = sub.add_parser("lookup")
    p.add_argument("what", choices=sorted(_LOOKUPS))
    p.add_argument("--state", required=True)
    p.add_argument("--key")
    p.add_argument("--day")
    p.add_argument("--k", type=int, default=10)
    p = sub.add_parser("export")
    p.add_argument("--state", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("job")
    p.add_argument("name")
    p.add_argument("--data", required=True)
    p.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session(cluster=args.cluster)
    if args.command == "ingest":
        publish.ingest_to_tables(spark, _lines(spark, args.lines), args.target)
        for name in ("tweets", "quarantine"):
            print(name, store.read_table(spark, args.target, name).count())
    elif args.command == "publish":
        lines = _lines(spark, args.lines)
        if args.days:
            days = day_range(as_date(args.days[0]), as_date(args.days[1]))
            require_days(lines, days)
            lines = select_days(lines, days)
        if args.table:
            publish.publish_tables(spark, ingest_tweets(lines), args.target, args.table)
        else:
            publish.publish_all(spark, lines, args.target).show(truncate=False)
    elif args.command == "increment":
        day = as_date(args.day)
        lines = _lines(spark, args.lines)
        require_days(lines, [day])
        lines = select_days(lines, [day])
        if args.correct:
            publish.republish_day(spark, args.state, day, lines).show(truncate=False)
        else:
            publish.incremental_publish_day(spark, args.state, lines).show(truncate=False)
    elif args.command == "lookup":
        tables = store.read_tables(spark, args.state, [*PUBLISHED, *(stored for stored, _, _ in store.LISTS.values())])
        _LOOKUPS[args.what](tables, args).show(n=max(args.k, 20), truncate=False)
    elif args.command == "export":
        cells.export_cells(publish.read_published(spark, args.state)).write.mode("errorifexists").parquet(args.out)
    elif args.command == "job":
        if not hasattr(jobs, args.name) or args.name.startswith("_"):
            parser.error(f"unknown job {args.name}")
        getattr(jobs, args.name)(spark, args.data).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
