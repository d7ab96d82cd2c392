"""Command line: ``python -m stratus <job> --root ROOT [--out OUT]``.

On a cluster: ``spark-submit --py-files stratus.zip stratus/__main__.py <job> --root ROOT --out OUT``.

Streaming jobs: ``python -m stratus stream <job> --landing DIR --out DIR --checkpoint DIR
[--continuous]``; the forecast stream also needs ``--root`` for its readings snapshot.

Straight from text files: ``python -m stratus text climate_report --temperature FILES
--precipitation FILES --region FILES --out DIR`` and ``python -m stratus text kernel_forecast
--temperature FILES --stations FILES --out DIR``.

Runs one named job over the tables under ROOT.  Query jobs write their
result to OUT (Parquet by default, ``--format text`` for ``;``-separated
text) or, without OUT, print the first rows.  Writing jobs need OUT.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from stratus.jobs import JOBS, WRITERS, run_writer
from stratus.plans import kernel
from stratus.session import configure


STREAMS = ("load_incremental", "daily_extremes", "load_volume", "ingest_lines", "forecast_requests", "warm_counts")


def stream_main(argv: list[str]) -> int:
    from stratus.sources import tables
    from stratus.streaming import jobs

    parser = argparse.ArgumentParser(prog="stratus stream", description=__doc__)
    parser.add_argument("job", choices=STREAMS)
    parser.add_argument("--landing", required=True, action="append",
                        help="landing folder; for load_volume give feed=folder, once per feed")
    parser.add_argument("--out", required=True, help="table folder the stream commits to")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder of the stream")
    parser.add_argument("--root", help="folder of the readings snapshot (forecast_requests)")
    parser.add_argument("--files-per-batch", type=int, default=None)
    parser.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
    args = parser.parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"stratus-stream-{args.job}").getOrCreate())
    common = dict(files_per_batch=args.files_per_batch, available_now=not args.continuous)
    landing = args.landing[0]
    if args.job == "load_incremental":
        q = jobs.load_incremental(spark, landing, args.out, args.checkpoint, **common)
    elif args.job == "daily_extremes":
        q = jobs.daily_extremes_stream(spark, landing, args.out, args.checkpoint, **common)
    elif args.job == "load_volume":
        feeds = dict(item.split("=", 1) for item in args.landing)
        q = jobs.load_volume_stream(spark, feeds, args.out, args.checkpoint, **common)
    elif args.job == "ingest_lines":
        q = jobs.ingest_lines_stream(spark, landing, args.out, args.checkpoint, **common)
    elif args.job == "forecast_requests":
        if not args.root:
            parser.error("forecast_requests needs --root")
        q = jobs.forecast_requests_stream(
            spark, landing, tables.temperature(spark, args.root), tables.stations(spark, args.root),
            args.out, args.checkpoint, snapshot=f"{args.checkpoint.rstrip('/')}/snapshot", **common,
        )
    else:
        q = jobs.warm_counts_watermark_stream(spark, landing, args.out, args.checkpoint, **common)
    if args.continuous:
        q.awaitTermination()
    return 0


def add_forecast_options(place) -> None:
    place.add_argument("--latitude", type=float, default=kernel.DEFAULT_LATITUDE)
    place.add_argument("--longitude", type=float, default=kernel.DEFAULT_LONGITUDE)
    place.add_argument("--date", default=kernel.DEFAULT_DATE, help="day to forecast, YYYY-MM-DD")
    place.add_argument("--hours", type=int, nargs="+", default=kernel.DEFAULT_HOURS)
    place.add_argument("--bandwidths", type=float, nargs=3, default=kernel.DEFAULT_BANDWIDTHS, metavar=("KM", "DAYS", "HOURS"))
    place.add_argument("--true-distance", action="store_true", help="measure distances without exchanging latitude and longitude")


def forecast_settings(args: argparse.Namespace) -> dict:
    """Arguments of ``kernel.forecast`` from the command line."""
    spec = kernel.ForecastSpec(*args.bandwidths, swap_axes=not args.true_distance)
    return {"latitude": args.latitude, "longitude": args.longitude, "date": args.date, "hours": args.hours, "spec": spec}


def text_main(argv: list[str]) -> int:
    from stratus.plans import text_jobs

    parser = argparse.ArgumentParser(prog="stratus text", description=__doc__)
    jobs = parser.add_subparsers(dest="job", required=True)
    report = jobs.add_parser("climate_report")
    report.add_argument("--precipitation", required=True, help="precipitation reading files")
    report.add_argument("--region", required=True, help="station list files of the region")
    report.add_argument("--run-id", help="name of the run; a rerun with the same name writes what is missing")
    report.add_argument("--overwrite", action="store_true", help="replace the results of another run")
    place = jobs.add_parser("kernel_forecast")
    place.add_argument("--stations", required=True, help="station list files")
    add_forecast_options(place)
    for job in (report, place):
        job.add_argument("--temperature", required=True, help="temperature reading files")
        job.add_argument("--out", required=True, help="output folder")
    args = parser.parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"stratus-text-{args.job}").getOrCreate())
    if args.job == "climate_report":
        text_jobs.text_climate_report(spark, args.temperature, args.precipitation, args.region, args.out, args.run_id, args.overwrite)
    else:
        text_jobs.text_kernel_forecast(spark, args.temperature, args.stations, args.out, **forecast_settings(args))
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] == "stream":
        return stream_main(argv[1:])
    if argv and argv[0] == "text":
        return text_main(argv[1:])
    parser = argparse.ArgumentParser(prog="stratus", description=__doc__)
    parser.add_argument("job", choices=sorted([*JOBS, *WRITERS]))
    parser.add_argument("--root", required=True, help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--format", choices=["parquet", "text"], default="parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --out is given")
    report = parser.add_argument_group("climate_report")
    report.add_argument("--run-id", help="name of the report run; a rerun with the same name writes what is missing")
    report.add_argument("--overwrite", action="store_true", help="replace the results of another run")
    add_forecast_options(parser.add_argument_group("kernel_forecast_text"))
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"stratus-{args.job}").getOrCreate())
    if args.job in WRITERS:
        if not args.out:
            parser.error(f"{args.job} needs --out")
        run_writer(
            spark, args.job, args.root, args.out,
            report={"run_id": args.run_id, "overwrite": args.overwrite},
            forecast=forecast_settings(args),
        )
        return 0
    df = JOBS[args.job](spark, args.root)
    if args.out is None:
        df.show(args.show, truncate=False)
    elif args.format == "text":
        from stratus.plans.climate import REPORT_ORDER
        from stratus.sources.text import write_text

        write_text(REPORT_ORDER.get(args.job, lambda d: d)(df), args.out)
    else:
        df.write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
