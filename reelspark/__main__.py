"""Command line: ``python -m reelspark [--checkpoint-dir DIR] [--store DIR] <job> <tables_dir> [<output_dir>]``.

Runs one job from :mod:`reelspark.jobs` and shows its first rows, or writes
the result as Parquet when an output folder is given.  Jobs that store
outputs need a shared checkpoint folder: pass ``--checkpoint-dir`` or set
``spark.checkpoint.dir`` (for example with ``spark-submit --conf``).  With
``--store`` a job keeps its outputs in that folder, where its next run, and
other jobs on the same catalogue, find them again.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from reelspark import jobs
from reelspark.session import build_session


def job_names() -> list[str]:
    return sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
                  and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__)


def main(argv: list[str]) -> int:
    parser = argparse.ArgumentParser(prog="reelspark", description=__doc__.splitlines()[0])
    parser.add_argument("--checkpoint-dir", help="shared folder for stored outputs and checkpoints")
    parser.add_argument("--store", help="folder in which the job keeps its outputs for later runs")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir")
    parser.add_argument("output_dir", nargs="?")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    if args.store and "store" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps no store")
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else None
    spark = build_session(conf=conf)
    result = job(spark, args.tables_dir, **({"store": args.store.rstrip("/")} if args.store else {}))
    if args.output_dir:
        result.write.mode("overwrite").parquet(args.output_dir)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
