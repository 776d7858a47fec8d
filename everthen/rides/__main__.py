"""Run one of the ride-hailing jobs and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from everthen.rides.catalog import discover_jobs
from everthen.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs = discover_jobs()
    parser = argparse.ArgumentParser(
        prog="python -m everthen.rides",
        description=__doc__,
        epilog="jobs:\n"
        + "\n".join(f"  {name}\n      {job.purpose}" for name, job in jobs.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="the folder with the service's Parquet tables")
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    jobs[args.job].run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
