"""Run a named job over a landing folder.

    python -m strata JOB RAW_FOLDER [--out PATH] [--show N] [--master URL]

``--out`` writes the result as Parquet (overwriting PATH); otherwise the first
``--show`` rows are printed.  Jobs that write tables need ``spark.checkpoint.dir``
(set it with ``--conf spark.checkpoint.dir=...``).
"""

from __future__ import annotations

import argparse

from strata.jobs import JOBS
from strata.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="strata")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("raw_folder")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--conf", action="append", default=[], help="key=value Spark setting")
    args = parser.parse_args(argv)
    extra = dict(kv.split("=", 1) for kv in args.conf)
    spark = build_session(f"strata-{args.job}", master=args.master, extra=extra)
    df = JOBS[args.job](spark, args.raw_folder)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
