"""Command line: run the daily refresh, start the live counter, or run one job.

    python -m mindlake refresh --root <landed tables> --lake <lake folder>
    python -m mindlake live --root <landed tables> --out <totals folder> --checkpoint <folder>
    python -m mindlake job <module.function> --root <landed tables> --out <folder> [--format parquet]

``job`` names a ``name(spark, root)`` function of ``mindlake.plans``, for
example ``statistics.statistics_by_geography``, and writes its result.
"""

from __future__ import annotations

import argparse
import importlib

from mindlake.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="mindlake")
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)

    refresh = sub.add_parser("refresh", help="landing, trusted and exploitation layers in order")
    refresh.add_argument("--root", required=True)
    refresh.add_argument("--lake", required=True)

    live = sub.add_parser("live", help="run the live mention counter until stopped")
    live.add_argument("--root", required=True)
    live.add_argument("--out", required=True)
    live.add_argument("--checkpoint", required=True)

    job = sub.add_parser("job", help="run one job and write its result")
    job.add_argument("name", help="module.function under mindlake.plans")
    job.add_argument("--root", required=True)
    job.add_argument("--out", required=True)
    job.add_argument("--format", default="parquet")

    args = parser.parse_args(argv)
    spark = build_session(args.master)

    if args.command == "refresh":
        from mindlake.plans.refresh import refresh as run_refresh

        for layer, stage, rows in run_refresh(spark, args.root, args.lake):
            print(f"{layer}\t{stage}\t{rows}")
    elif args.command == "live":
        from mindlake.plans.live import start_live_mention_counts

        start_live_mention_counts(spark, args.root, args.out, args.checkpoint).awaitTermination()
    else:
        module_name, func_name = args.name.rsplit(".", 1)
        func = getattr(importlib.import_module(f"mindlake.plans.{module_name}"), func_name)
        func(spark, args.root).write.mode("overwrite").format(args.format).save(args.out)


if __name__ == "__main__":
    main()
