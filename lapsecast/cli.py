"""Command-line interface for running jobs from a shell or through ``spark-submit``."""

import argparse
import importlib
import logging
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lapsecast.plans import (
    assembly,
    audit,
    census,
    history,
    importance,
    ingest,
    leakage,
    outreach,
    runs,
)
from lapsecast.session import build_session
from lapsecast.sources.geojson import TractFiles
from lapsecast.sources.outputs import write_output
from lapsecast.sources.workspace import temporary_tables


def _run_experiment(
    spark: SparkSession,
    config: str,
    if_changed: bool = False,
    max_fits: int | None = None,
) -> DataFrame:
    """Execute a configured modelling run, or resume an interrupted one."""
    try:
        run = (runs.refresh_run if if_changed else runs.execute_run)(
            spark, config, max_fits=max_fits
        )
    except runs.FitLimitReached as exc:
        raise SystemExit(str(exc)) from None
    return run.table("best_models")


def _run_job(
    spark: SparkSession, job: str, data_dir: str, output_dir: str
) -> DataFrame:
    """Run a job from lapsecast.plans by name, e.g. panel.site_lifespans, and write its result."""
    module_name, _, job_name = job.rpartition(".")
    job_func = getattr(
        importlib.import_module(f"lapsecast.plans.{module_name}"), job_name
    )
    output_kwargs = (
        {"output_dir": output_dir} if "output_dir" in job_func.__annotations__ else {}
    )
    return write_output(
        job_func(spark, data_dir, **output_kwargs), f"{output_dir}/{job_name}_result"
    )


def _parse_tract_files(argument: str) -> TractFiles:
    """Parse ``PATH``, or ``VINTAGE:PROPERTY[,PROPERTY...]=PATH`` for files with custom property names."""
    match = re.fullmatch(r"([0-9]{4}):([\w,]+)=(.+)", argument)
    return (
        TractFiles(match[3], match[2].split(","), int(match[1]))
        if match
        else TractFiles(argument)
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand passes its arguments to a handler as keyword arguments."""
    parser = argparse.ArgumentParser(prog="lapsecast", description=__doc__)
    parser.add_argument(
        "--master",
        help="a Spark master such as local[8]; leave it out under spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *positional_args: str
    ) -> argparse.ArgumentParser:
        summary = handler.__doc__.splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(function=handler)
        for argument in positional_args:
            subparser.add_argument(argument)
        return subparser

    licenses = add_command(
        "ingest-licenses", ingest.ingest_licenses, "csv_path", "output_dir"
    )
    licenses.add_argument(
        "--portal-header",
        action="store_true",
        help="the files have the open-data portal's header",
    )
    licenses.add_argument(
        "--single-line",
        action="store_true",
        help="no value spans lines, which saves a pass",
    )
    tracts = add_command("ingest-tracts", ingest.ingest_tract_shapes)
    tracts.add_argument(
        "geojson_path",
        nargs="+",
        type=_parse_tract_files,
        help="PATH, or like 2010:GEOID=PATH",
    )
    tracts.add_argument("output_dir")
    download = add_command("place-download", ingest.place_download, "csv_path")
    for vintage in ("tracts_2000", "tracts_2010"):
        download.add_argument(
            vintage, type=_parse_tract_files, help="PATH, or like 2010:GEOID=PATH"
        )
    download.add_argument("output_dir")
    download.add_argument(
        "--portal-header",
        action="store_true",
        help="the file has the open-data portal's header",
    )
    add_command("ingest-census", census.unify_census_files, "census_dir", "output_dir")
    add_command("assemble", assembly.assemble, "data_dir", "output_dir")
    run = add_command("run", _run_experiment, "config")
    run.add_argument(
        "--if-changed",
        action="store_true",
        help="reuse the published run if nothing has changed",
    )
    run.add_argument(
        "--max-fits",
        type=int,
        help="stop after this many fits; the next start carries on",
    )
    add_command("explain", importance.explain_run, "run").add_argument("--output-dir")
    add_command("batch", runs.batch_evaluations).add_argument("configs", nargs="+")
    predict = add_command(
        "predict", outreach.predict_at_risk_businesses, "data_dir", "output_dir"
    )
    predict.add_argument("--year", type=int)
    clusters = add_command(
        "clusters", outreach.predicted_failure_clusters, "data_dir", "output_dir"
    )
    clusters.add_argument("--top-tracts", type=int)
    deliver = add_command("deliver", outreach.deliver, "joined", "model", "output_dir")
    deliver.add_argument("--year", type=int)
    for subparser in (predict, clusters):
        subparser.add_argument(
            "--joined-path", help="a joined table that is assembled already"
        )
        subparser.add_argument(
            "--model-path",
            help="a stored model, or a run's <name>-LATEST folder; nothing is fitted",
        )
    for subparser in (predict, clusters, deliver):
        subparser.add_argument("--config")
        subparser.add_argument("--percent", type=float)
        subparser.add_argument(
            "--model-name", help="which model of the run or configuration"
        )
        subparser.add_argument("--split-index", type=int)
    leakage_parser = add_command(
        "leakage", leakage.leak_free_model_run, "data_dir", "output_dir"
    )
    leakage_parser.add_argument("--config")
    leakage_parser.add_argument("--variants", nargs="+", choices=leakage.VARIANTS)
    add_command(
        "audit", audit.audit_saved_model, "model_path", "features_path"
    ).add_argument("--output-dir")
    add_command(
        "combine", history.combine_evaluations, "evaluations_path", "name_pattern"
    ).add_argument("--output-dir")
    add_command("job", _run_job, "job", "data_dir", "output_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lapsecast").setLevel(logging.INFO)
    handler = args.pop("function")
    spark = build_session(args.pop("master"))
    with temporary_tables(spark):
        handler(spark, **args).show(10, truncate=50)
