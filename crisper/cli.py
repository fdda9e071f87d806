"""Command-line interface: `python -m crisper JOB FOLDER [options]`.

Each public function in the job modules that takes a session and an input folder becomes a
subcommand, and its remaining parameters become that subcommand's options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from crisper.audits import (
    categories,
    coverage,
    drift,
    headers,
    inventory_faults,
    profile,
    raw_inputs,
    repairs,
)
from crisper.models import (
    demand_forecast,
    demand_index,
    pricing,
    promo_response,
    smoothing,
    spoilage,
    stockout,
    weekly_rhythm,
)
from crisper.operators.quality import DataQualityError
from crisper.plans import (
    daily,
    foreign_folder,
    handover,
    incremental,
    lake,
    preprocess,
    star_schema,
    upserts,
)
from crisper.replenishment import joint_plan, orders, shelf, transfers
from crisper.reports import (
    dashboard,
    demand,
    estimates,
    recall,
    risk,
    sales,
    stored_dashboard,
)
from crisper.session import build_session
from crisper.sources import files
from crisper.sources.store import SAVE_MODES
from crisper.streaming import (
    chunks,
    ingest,
    live_figures,
    live_tables,
    monitors,
    scoring,
)
from crisper.streaming.runner import TriggerConfig

log = logging.getLogger(__name__)

JOB_MODULES = (
    *(
        preprocess,
        lake,
        star_schema,
        foreign_folder,
        handover,
        daily,
        incremental,
        upserts,
    ),
    *(chunks, ingest, live_tables, live_figures, monitors, scoring),
    *(dashboard, stored_dashboard, risk, recall, sales, demand, estimates),
    *(
        raw_inputs,
        profile,
        drift,
        categories,
        inventory_faults,
        coverage,
        headers,
        repairs,
    ),
    *(orders, shelf, transfers, joint_plan),
    *(demand_forecast, smoothing, demand_index, stockout, weekly_rhythm),
    *(spoilage, pricing, promo_response),
)
FOLDER_HELP = {
    "data_dir": "the folder of raw tables",
    "processed_dir": "the processed folder",
    "store_dir": "the store",
}

EXIT_FAILED_CHECK = 1
EXIT_MISSING_INPUT = 2


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the job functions defined in `modules`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if not name.startswith("_")
        and inspect.getmodule(function) is module
        and _is_job(function)
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> int:
    """Run one job and return the exit code: 1 for a failed strict check, 2 for missing input."""
    jobs = discover_jobs(modules)
    options = vars(_build_parser(jobs).parse_args(argv))
    name = options.pop("job")
    folder = options.pop("folder")
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("crisper").setLevel(logging.INFO)

    spark = build_session(f"crisper {name}")
    try:
        if not files.exists(spark, folder):
            raise FileNotFoundError(f"there is no folder {folder}")
        result = jobs[name](spark, folder, **options)
    except FileNotFoundError as error:
        log.error("%s", error)
        return EXIT_MISSING_INPUT
    except DataQualityError as error:
        log.error("%s", error)
        return EXIT_FAILED_CHECK
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)
    return 0


def _is_job(function: object) -> bool:
    if not inspect.isfunction(function):
        return False
    leading_params = list(inspect.signature(function).parameters)[:2]
    return any(
        leading_params == ["spark", folder_param] for folder_param in FOLDER_HELP
    )


def _build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "crisper", description="Analytics for perishable inventory."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.split("\n\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _, folder_param, *parameters = inspect.signature(job).parameters.values()
        subparser.add_argument("folder", help=FOLDER_HELP[folder_param.name])
        subparser.add_argument(
            "--output", help="a new Parquet folder for the whole result"
        )
        for parameter in parameters:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if isinstance(default, TriggerConfig):
        help_text = 'keep running, with a batch every so often, such as "1 minute"'
        parser.add_argument(
            "--every",
            dest=parameter.name,
            metavar="TIME",
            type=TriggerConfig,
            default=default,
            help=help_text,
        )
    elif parameter.name == "mode":
        parser.add_argument(flag, choices=SAVE_MODES, default=default)
    elif isinstance(default, bool):
        parser.add_argument(flag, action="store_true")
    elif "Sequence" in str(parameter.annotation):
        parser.add_argument(flag, nargs="*", default=default)
    elif default is None:
        parser.add_argument(flag, help="any path that Spark can reach")
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help=f"default: {default}"
        )
