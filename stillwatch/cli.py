"""Detect motion in camera frames with Spark."""

import argparse
import logging
import time
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from stillwatch import workflows
from stillwatch.operators.sequence import LAST_FRAME_NO
from stillwatch.plans import discover_jobs
from stillwatch.runtime import build_session, running, temporary_tables
from stillwatch.settings import DEFAULT_SETTINGS, DetectionSettings
from stillwatch.sources.tables import write_parquet, write_table
from stillwatch.sources.watch import POLL_INTERVAL
from stillwatch.streaming.detection import DEFAULT_STRIPES, MotionStream, SourceKind

_SETTING_TYPES = {"width": int, "height": int, "blur_size": int, "min_area": float}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that ``argv`` names."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("stillwatch").setLevel(logging.INFO)
    args.command(args)


def _live(args: argparse.Namespace) -> None:
    """Publish raw camera output to a new spool and stream it through detection."""
    captures = _create_session(args).read.parquet(args.captures)
    with temporary_tables(captures.sparkSession):
        workflows.publish_and_detect(
            captures, args.folder, _settings(args), args.last_frame
        )


def _watch(args: argparse.Namespace) -> None:
    """Judge every frame that arrives in a folder."""
    spark = _create_session(args)
    stream = MotionStream.watching(
        spark,
        args.kind,
        args.folder,
        args.results,
        settings=_settings(args),
        stripes=args.stripes,
    )
    with running(spark, partial(stream.start, args.checkpoint)) as catch_up:
        catch_up()
        while not args.once:
            time.sleep(POLL_INTERVAL.total_seconds())
            catch_up()


def _replay(args: argparse.Namespace) -> None:
    """Judge a recorded spool, and write each frame's mask and boxed picture."""
    spark = _create_session(args)
    with temporary_tables(spark):
        judged = workflows.detect_in_spool(spark, args.folder, _settings(args))
        write_table(judged, args.output).select("camera_id", "message").show(
            truncate=False
        )


def _run(args: argparse.Namespace) -> None:
    """Run a ready-made job over a folder of tables."""
    spark = _create_session(args)
    with temporary_tables(spark):
        result = discover_jobs()[args.job](spark, args.tables)
        if args.output:
            write_parquet(result, args.output)
        else:
            result.show()


def _jobs(_: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:30}{job.__doc__.splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stillwatch", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if not the one that Spark is set up with"
    )
    commands = parser.add_subparsers(required=True)

    def add(command: Callable, with_settings: bool = False) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__.lstrip("_"), help=command.__doc__
        )
        options.set_defaults(command=command)
        if with_settings:
            for name, kind in _SETTING_TYPES.items():
                flag = f"--{name.replace('_', '-')}"
                default = getattr(DEFAULT_SETTINGS, name)
                options.add_argument(
                    flag, type=kind, default=default, help="default: %(default)s"
                )
        return options

    live = add(_live, with_settings=True)
    live.add_argument("captures", help="Parquet table of raw captures")
    live.add_argument("folder", help="new folder for the spool, checkpoint and results")
    live.add_argument(
        "--last-frame", type=int, default=LAST_FRAME_NO, help="default: %(default)s"
    )

    watch = add(_watch, with_settings=True)
    watch.add_argument("folder", help="folder to watch")
    watch.add_argument("checkpoint", help="folder for progress and backgrounds")
    watch.add_argument(
        "--kind", type=SourceKind, choices=list(SourceKind), default="files"
    )
    watch.add_argument("--results", help="folder to append result records to")
    watch.add_argument(
        "--stripes", type=int, default=DEFAULT_STRIPES, help="tasks per camera"
    )
    watch.add_argument("--once", action="store_true", help="stop when no input is left")

    replay = add(_replay, with_settings=True)
    replay.add_argument("folder", help="spool to read")
    replay.add_argument("output", help="new folder for the table")

    run = add(_run)
    run.add_argument(
        "job", choices=list(discover_jobs()), metavar="job", help="see the jobs command"
    )
    run.add_argument("tables", help="folder that holds <table>.parquet")
    run.add_argument("--output", help="new folder for the report; printed if left out")

    add(_jobs)
    return parser


def _create_session(args: argparse.Namespace) -> SparkSession:
    return build_session(args.master)


def _settings(args: argparse.Namespace) -> DetectionSettings:
    return DetectionSettings(**{name: getattr(args, name) for name in _SETTING_TYPES})
