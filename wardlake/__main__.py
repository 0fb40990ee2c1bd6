"""Command line: run the stages from a landing folder into a lake, audit it, or run one job."""

import argparse
import datetime
import logging
from collections.abc import Callable, Mapping, Sequence

from wardlake.catalog import all_jobs, publishes_output
from wardlake.operators.schema import union_by_name
from wardlake.plans.manifests import audit_zone
from wardlake.plans.stages import STAGES, PipelineRun, stages_between
from wardlake.session import build_session
from wardlake.storage.lake import ZONES, Lake


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser(
        "stages", help="show the stages in order, with what each one writes"
    )
    subparsers.add_parser("jobs", help="show the single jobs, with what each one does")

    run_parser = subparsers.add_parser("run", help="run all stages, or a range of them")
    run_parser.add_argument("lake", help="the root folder of the lake")
    run_parser.add_argument(
        "--landing", help="the folder of delivered files; needed for ingestion"
    )
    run_parser.add_argument("--first", default=STAGES[0], metavar="STAGE")
    run_parser.add_argument("--last", default=STAGES[-1], metavar="STAGE")
    run_parser.add_argument(
        "--as-of",
        type=datetime.date.fromisoformat,
        default=datetime.datetime.now(datetime.UTC).date(),
        help="the day on which ages are taken (default: today)",
    )
    run_parser.add_argument(
        "--rebuild", action="store_true", help="redo dates without new files too"
    )
    run_parser.add_argument(
        "--file-reports", action="store_true", help="report on each source file too"
    )

    audit_parser = subparsers.add_parser(
        "audit", help="check every stored file against the manifests"
    )
    audit_parser.add_argument("lake", help="the root folder of the lake")

    job_parser = subparsers.add_parser("job", help="run one job over delivered tables")
    job_parser.add_argument(
        "name", choices=sorted(all_jobs()), metavar="name", help="see `jobs`"
    )
    job_parser.add_argument(
        "data_dir", help="the folder that holds the delivered tables"
    )
    job_parser.add_argument(
        "--lake", help="the lake to publish to, for a job that stores its output"
    )
    job_parser.add_argument(
        "--output", help="a new folder for the result; otherwise its start is shown"
    )

    for subparser in (run_parser, audit_parser, job_parser):
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
    return parser


def _print_descriptions(functions: Mapping[str, Callable]) -> None:
    width = max(map(len, functions)) + 2
    for name, function in functions.items():
        print(f"{name:<{width}}{function.__doc__.splitlines()[0]}")


def _run_stages(parser: argparse.ArgumentParser, args: argparse.Namespace) -> None:
    try:
        stages = stages_between(args.first, args.last)
    except ValueError as error:
        parser.error(str(error))
    if "ingestion" in stages and not args.landing:
        parser.error("ingestion needs --landing")
    lake = Lake.at(build_session(args.master), args.lake)
    run = PipelineRun(lake, args.landing, args.as_of, args.rebuild, args.file_reports)
    run.execute(args.first, args.last)


def _audit(args: argparse.Namespace) -> None:
    lake = Lake.at(build_session(args.master), args.lake)
    findings = lake.report("audit").replace(
        union_by_name(audit_zone(lake, zone) for zone in ZONES)
    )
    if count := findings.count():
        findings.show(truncate=False)
        raise SystemExit(
            f"{count} files disagree with the manifests; all are in reports/audit"
        )


def _run_job(parser: argparse.ArgumentParser, args: argparse.Namespace) -> None:
    job = all_jobs()[args.name]
    if publishes_output(job) != bool(args.lake):
        parser.error(f"{args.name} {'takes no' if args.lake else 'needs'} --lake")
    lake_kwargs = {"lake_dir": args.lake} if args.lake else {}
    result = job(build_session(args.master), args.data_dir, **lake_kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in `argv`, which defaults to `sys.argv[1:]`."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wardlake").setLevel(logging.INFO)
    match args.command:
        case "stages":
            _print_descriptions(
                {stage: getattr(PipelineRun, stage) for stage in STAGES}
            )
        case "jobs":
            _print_descriptions(all_jobs())
        case "run":
            _run_stages(parser, args)
        case "audit":
            _audit(args)
        case "job":
            _run_job(parser, args)


if __name__ == "__main__":
    main()
