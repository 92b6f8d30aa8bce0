"""Command line: run one job over a data folder and write its result.

    python -m growthlens.cli <job> --data DIR --out DIR [--master local[8]]

`<job>` is a saver from `growthlens.plans.outputs.SAVERS` (tables, JSON records and report
files), or any job of `growthlens.plans` (written as Parquet under --out/<job>).
"""

from __future__ import annotations

import argparse

from growthlens.plans import campaigns, catalog, documents, generation, outputs, streams, uploads
from growthlens.session import build_session
from growthlens.sources.sinks import write_table


def _job(name: str):
    for module in (campaigns, catalog, documents, generation, streams, uploads):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("--data", required=True, help="folder holding the feed tables")
    parser.add_argument("--out", required=True, help="folder to write results to")
    parser.add_argument("--master", default=None, help="Spark master; default: the session's own")
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder, when spark.checkpoint.dir is unset")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master) if args.master else build_session()
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    if args.job in outputs.SAVERS:
        outputs.SAVERS[args.job](spark, args.data, args.out)
    else:
        write_table(_job(args.job)(spark, args.data), f"{args.out.rstrip('/')}/{args.job}")


if __name__ == "__main__":
    main()
