"""Run one job from the command line and write its result as Parquet.

    python -m vigil hourly_panel /data/icu /data/derived/panel [--master local[8]]

The input folder holds one Parquet file per raw extract. Job names are the
functions of :mod:`vigil.jobs`, :mod:`vigil.models.train` and
:mod:`vigil.models.recurrent`.
"""

from __future__ import annotations

import argparse

from vigil import jobs
from vigil.models import recurrent, train
from vigil.session import build_session


def _find(name: str):
    for module in (jobs, train, recurrent):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="vigil", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--master", default=None)
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    _find(args.job)(spark, args.input).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
