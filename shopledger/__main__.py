"""Run one named report from the command line.

    python -m shopledger list
    python -m shopledger <report> <data_dir> [--show N] [--out PATH] [--format parquet|csv]

Without ``--out`` the first N rows are printed; with it the whole result is
written (a folder of parts, as Spark writes it).  Spark settings come from
the usual places (``spark-submit --conf``, ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import sys

from shopledger.plans.registry import REPORTS
from shopledger.session import build_session, shuffle_partitions_for
from shopledger.sources.files import total_bytes


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shopledger")
    parser.add_argument("report", help="report name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the whole result here instead of printing")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    args = parser.parse_args(argv)
    if args.report == "list":
        print("\n".join(sorted(REPORTS)))
        return 0
    if args.report not in REPORTS or not args.data_dir:
        parser.error("give a known report name and a data folder (see 'list')")
    spark = build_session()
    spark.conf.set("spark.sql.shuffle.partitions", shuffle_partitions_for(total_bytes(args.data_dir)))
    result = REPORTS[args.report](spark, args.data_dir)
    if args.out:
        if args.format == "csv":
            from shopledger.sources.csv import write_csv
            write_csv(result, args.out)
        else:
            result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
