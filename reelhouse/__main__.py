"""Command line: run the main catalogue jobs on a folder of landed tables.

    python -m reelhouse build-warehouse  --folder /data/landed [--database catalog]
    python -m reelhouse ingest-files     --folder /data/landed [--database raw]
    python -m reelhouse refresh          --folder /data/landed [--database catalog_refresh]
    python -m reelhouse apply-changes    --folder /data/landed [--database catalog_incremental]
    python -m reelhouse quality-report   --folder /data/landed

The folder holds ``title_rows.parquet``, ``title_changes.parquet`` and
``catalog_files.parquet``.  Results are printed; tables go to the session
catalog.  The exit status is 1 when a data check or the contract fails.
"""

from __future__ import annotations

import argparse
import sys

from reelhouse.plans import ingest, quality, runners, warehouse
from reelhouse.plans.incremental import incremental_warehouse_refresh
from reelhouse.session import build_session
from reelhouse.sources.run_log import record_run


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelhouse", description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=["build-warehouse", "ingest-files", "refresh", "apply-changes",
                                            "quality-report"])
    parser.add_argument("--folder", required=True, help="folder of landed Parquet tables")
    parser.add_argument("--database", default=None, help="catalog database for stored tables")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "build-warehouse":
        out = warehouse.build_warehouse(spark, runners.title_rows(spark, args.folder), args.database or "catalog")
        failed = warehouse.run_failed(out)
    elif args.command == "ingest-files":
        out = ingest.ingest_catalog_files(spark, runners.catalog_files(spark, args.folder), args.database or "raw")
        failed = not out.where("NOT accepted").isEmpty()
    elif args.command == "refresh":
        out = warehouse.refresh_catalog(spark, runners.catalog_files(spark, args.folder),
                                        args.database or "catalog_refresh")
        failed = warehouse.run_failed(out) or out.isEmpty()
    elif args.command == "apply-changes":
        out = incremental_warehouse_refresh(spark, runners.title_rows(spark, args.folder),
                                            runners.title_changes(spark, args.folder),
                                            args.database or "catalog_incremental")
        failed = False
    else:
        out = quality.quality_report(runners.star_from_folder(spark, args.folder, materialize=True))
        failed = not out.where("n_failures > 0").isEmpty()
    record_run(spark, args.command, not failed)
    out.show(100, truncate=False)
    return 1 if failed else 0


if __name__ == "__main__":
    sys.exit(main())
