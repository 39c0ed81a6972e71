"""Run one job over a folder of input tables: ``python -m crosswalk <job> <input folder> [options]``.

Jobs are the ``run_<job>`` functions of the plan modules, for example
``payloads_to_master`` (raw payloads to stored tables and one master record)
or ``master_records`` (the master record of every fingerprint). Tables the job
stores go under ``--output`` (default: the session's warehouse folder); the
result is also written there as ``<job>_result`` unless ``--show`` is given.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from crosswalk.plans import batches, calibration, catalog, embedding, entities, ingest, lookups, matching, ownership, pipeline, profiles, refresh

MODULES = (pipeline, matching, ingest, profiles, embedding, batches, entities, lookups, calibration, ownership, refresh, catalog)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            if name.startswith("run_"):
                found.setdefault(name[len("run_"):], getattr(module, name))
    return found


def main(argv: list[str] | None = None) -> int:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="python -m crosswalk", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("input", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="folder for stored tables (sets spark.crosswalk.outputDir)")
    parser.add_argument("--checkpoint", help="shared checkpoint folder (sets spark.checkpoint.dir)")
    parser.add_argument("--master", help="Spark master URL when not set by spark-submit")
    parser.add_argument("--pattern", help="LIKE pattern of the alias to look up, in lower case")
    parser.add_argument("--k", type=int, help="how many nearest records to consider")
    parser.add_argument("--max-distance", type=float, help="largest cosine distance of a match")
    parser.add_argument("--show", type=int, metavar="N", help="print N result rows instead of storing the result")
    args = parser.parse_args(argv)
    options = {k: v for k in ("pattern", "k", "max_distance") if (v := getattr(args, k)) is not None}
    if unknown := options.keys() - inspect.signature(registry[args.job]).parameters.keys():
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")

    from crosswalk.session import build_session
    from crosswalk.sources.tables import OUTPUT_DIR_SETTING, replace_table

    extra = {}
    if args.output:
        extra[OUTPUT_DIR_SETTING] = args.output
    if args.checkpoint:
        extra["spark.checkpoint.dir"] = args.checkpoint
    spark = build_session(f"crosswalk-{args.job}", master=args.master, extra=extra)
    result = registry[args.job](spark, args.input, **options)
    if args.show:
        result.show(args.show, truncate=80)
    else:
        stored = replace_table(result, f"{args.job}_result")
        print(f"{args.job}: {stored.count()} rows stored as {args.job}_result")
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
