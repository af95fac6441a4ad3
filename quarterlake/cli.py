"""Command-line interface: ``python -m quarterlake JOB DATA_DIR [options]``.

Every public function in the packages' ``jobs`` and ``steps`` modules is exposed as a subcommand, with its
keyword parameters as options.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from quarterlake.analytics import jobs as analytics
from quarterlake.ingest import jobs as ingest
from quarterlake.ingest import steps as ingest_steps
from quarterlake.ingest.landing import LandingArea
from quarterlake.ingest.remote import CAPTURED, LIVE
from quarterlake.models import jobs as models
from quarterlake.plans import jobs as plans
from quarterlake.plans import steps as plan_steps
from quarterlake.quality import jobs as quality
from quarterlake.revisions import jobs as revisions
from quarterlake.session import build_session
from quarterlake.sources.http import Politeness
from quarterlake.sources.warehouse import Schemas, Warehouse
from quarterlake.streaming import jobs as streaming

JOB_MODULES = (
    ingest,
    plans,
    quality,
    revisions,
    analytics,
    models,
    streaming,
    ingest_steps,
    plan_steps,
)

_OPTION_BY_ANNOTATION: dict[str, dict[str, Any]] = {
    "int": {"type": int},
    "float": {"type": float},
    "str": {},
    "bool": {"action": "store_true"},
    "Sequence[str]": {"nargs": "+"},
    "Mapping[str, Rules]": {"type": json.loads, "metavar": "JSON"},
    "Source | str": {"choices": [CAPTURED, LIVE]},
    "Politeness": {
        "type": lambda text: Politeness(**json.loads(text)),
        "metavar": "JSON",
    },
    "LandingArea": {
        "metavar": "ROOT",
        "help": "folder of the landing area (default: a scratch one)",
    },
    "Warehouse": {
        "metavar": "ROOT",
        "help": "folder of the stored tables (default: a scratch one)",
    },
}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="quarterlake", description="Run a job on the tables in a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="folder of the delivered tables")
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet (default: show the first rows)",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            option = _OPTION_BY_ANNOTATION.get(
                parameter.annotation.removesuffix(" | None")
            )
            if option is not None:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag,
                    **{
                        "default": parameter.default,
                        "help": "default: %(default)s",
                        **option,
                    },
                )
            if parameter.name == "warehouse":
                subparser.add_argument(
                    "--schema-prefix",
                    help="name the schemas PREFIX_bronze, PREFIX_silver, ...",
                )
                subparser.add_argument(
                    "--buckets", type=int, help="bucket the large tables by series"
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job and show its result or write it as Parquet."""
    jobs = discover_jobs(modules)
    options = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("quarterlake").setLevel(logging.INFO)

    spark = build_session()
    job = jobs[options.pop("job")]
    output_path = options.pop("output")
    schema_prefix = options.pop("schema_prefix", None)
    num_buckets = options.pop("buckets", None)
    if options.get("landing"):
        options["landing"] = LandingArea(spark, options["landing"])
    if options.get("warehouse"):
        schemas = Schemas.prefixed(schema_prefix) if schema_prefix else Schemas()
        options["warehouse"] = Warehouse(
            spark, options["warehouse"], schemas, num_buckets
        )

    result = job(spark, **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=False)
