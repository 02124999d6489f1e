"""Command line for the batch jobs, for ``spark-submit`` or ``python -m skyfare``.

On a cluster, ship the package (``zip -r skyfare.zip skyfare``) and submit
this file: ``spark-submit --py-files skyfare.zip skyfare/__main__.py deals ...``.

Examples::

    python -m skyfare deals --tables /data/tables --as-of 2026-10-01 --out /data/deals
    python -m skyfare backfill --tables /data/tables --first 2026-06-01 --last 2026-10-28 --out /data/deal_history
    python -m skyfare load --tables /data/tables --facts /data/facts --rejects /data/rejects
    python -m skyfare serve --tables /data/tables --as-of 2026-10-01 --root /data/run
    python -m skyfare run --tables /data/tables --as-of 2026-10-01 --root /data/run --url 'https://fares.example.org/search?' --headers key.json
    python -m skyfare lines --text /data/logs
    python -m skyfare sample --csv /data/ratings.csv --fraction 0.1 --out /data/sample
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
from pathlib import Path


def main(argv=None) -> None:
    """Parse the command and run one batch job."""
    parser = argparse.ArgumentParser(prog="skyfare")
    sub = parser.add_subparsers(dest="command", required=True)
    deals = sub.add_parser("deals", help="replace the deals table for one run date")
    deals.add_argument("--tables", required=True)
    deals.add_argument("--as-of", required=True, type=dt.date.fromisoformat)
    deals.add_argument("--out", required=True)
    backfill = sub.add_parser("backfill", help="write the deals of every day in a span, by deal date")
    backfill.add_argument("--tables", required=True)
    backfill.add_argument("--first", required=True, type=dt.date.fromisoformat)
    backfill.add_argument("--last", required=True, type=dt.date.fromisoformat)
    backfill.add_argument("--out", required=True)
    load = sub.add_parser("load", help="load current landed answers into facts and rejects")
    load.add_argument("--tables", required=True)
    load.add_argument("--facts", required=True)
    load.add_argument("--rejects", required=True)
    load.add_argument("--loaded-at", type=dt.datetime.fromisoformat, default=None)
    serve = sub.add_parser("serve", help="score, then write payloads, staged payloads and the outbox")
    serve.add_argument("--tables", required=True)
    serve.add_argument("--as-of", required=True, type=dt.date.fromisoformat)
    serve.add_argument("--root", required=True)
    run = sub.add_parser("run", help="collect, load, score and serve one run date; resumes after a stop")
    run.add_argument("--tables", required=True)
    run.add_argument("--as-of", required=True, type=dt.date.fromisoformat)
    run.add_argument("--root", required=True)
    run.add_argument("--url", required=True, help="address of the fare service, up to its first parameter")
    run.add_argument("--headers", help="JSON file of request headers, such as the service's key")
    run.add_argument("--rate", type=float, default=1.0, help="requests a second, over all tasks")
    run.add_argument("--tasks", type=int, default=1)
    lines = sub.add_parser("lines", help="count lines, and those with an a and with a b, in text files")
    lines.add_argument("--text", required=True)
    sample = sub.add_parser("sample", help="write a seeded sample of a header CSV, each row with a random id")
    sample.add_argument("--csv", required=True)
    sample.add_argument("--fraction", type=float, default=0.1)
    sample.add_argument("--seed", type=int, default=123)
    sample.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    from skyfare import sinks
    from skyfare.operators import deals as deal_ops
    from skyfare.operators import fetching
    from skyfare.plans import collect, fares, landing, tables
    from skyfare.session import build_session
    from skyfare.tables import read_table

    spark = build_session(app_name=f"skyfare-{args.command}")
    if args.command == "deals":
        sinks.replace_table(deal_ops.generate_deals(fares.history(spark, args.tables), args.as_of), args.out)
    elif args.command == "backfill":
        landing.backfill_deals_job(fares.history(spark, args.tables), args.first, args.last, args.out)
    elif args.command == "load":
        loaded_at = args.loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        landing.load_quote_facts_job(spark, fares.landed(spark, args.tables), args.facts, args.rejects, loaded_at)
    elif args.command == "serve":
        collect.score_and_serve(spark, fares.history(spark, args.tables),
                                read_table(spark, args.tables, "subscribed_users"), args.as_of,
                                collect.RunPaths(args.root))
    elif args.command == "run":
        headers = json.loads(Path(args.headers).read_text(encoding="utf-8")) if args.headers else None
        seed, legacy, subscribers = (read_table(spark, args.tables, t) for t in ("route_seed", "quote_fact", "subscribed_users"))
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        collect.daily_fare_run(spark, seed, legacy, subscribers, args.as_of, fetching.http_transport(headers=headers),
                               collect.RunPaths(args.root), now, args.rate, args.tasks, args.url)
    elif args.command == "lines":
        tables.line_profile(spark, args.text).show(truncate=False)
    elif args.command == "sample":
        sinks.replace_table(tables.sample_and_tag(spark, args.csv, args.fraction, args.seed, show=False), args.out)


if __name__ == "__main__":
    main()
