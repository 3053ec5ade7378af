"""Run any job from the command line: ``python -m fitloom JOB --data-dir DIR [options]``."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from types import NoneType

from fitloom.catalog import get_all_jobs
from fitloom.learning.optimizers import OPTIMIZERS
from fitloom.session import build_session

_OPTION_HELP = {
    "data_dir": "the folder of the input tables",
    "out_dir": "where the job stores its tables; if none, a new folder inside spark.checkpoint.dir",
    "seed": "fixes all random draws",
    "epochs": "the most epochs to train",
    "batch_size": "samples per step, over all workers",
    "workers": "tasks that share each batch and are averaged",
    "validation_interval": "epochs between validations",
    "patience": "validations without a gain before stopping; 'none' keeps the last model",
    "optimizer": f"one of {', '.join(OPTIMIZERS)}",
    "registry": "a training job's models folder to use instead of saved_models",
    "every": "keep running and look for new files this often, such as '1 minute'",
}


def build_arg_parser(
    jobs: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter or config dataclass field."""
    parser = argparse.ArgumentParser(
        prog="fitloom", description="Prepare data, train and score models on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--master", help="a Spark master URL; leave it out under spark-submit"
        )
        subparser.add_argument(
            "--save",
            metavar="NEW_FOLDER",
            help="write the result as Parquet instead of showing it",
        )
        for parameter in _get_job_parameters(job):
            if dataclasses.is_dataclass(parameter.default):
                for field in dataclasses.fields(parameter.default):
                    default = getattr(parameter.default, field.name)
                    _add_option(
                        subparser,
                        _get_option_name(parameter, field),
                        field.type,
                        default,
                    )
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def get_job_kwargs(job: Callable, options: argparse.Namespace) -> dict:
    """Build a job's keyword arguments from the parsed options."""

    def resolve_argument(parameter: inspect.Parameter):
        if not dataclasses.is_dataclass(parameter.default):
            return getattr(options, parameter.name)
        fields = dataclasses.fields(parameter.default)
        overrides = {
            field.name: getattr(options, _get_option_name(parameter, field))
            for field in fields
        }
        return dataclasses.replace(parameter.default, **overrides)

    return {
        parameter.name: resolve_argument(parameter)
        for parameter in _get_job_parameters(job)
    }


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run the job named in ``argv``, looking it up in ``jobs`` (default: the full catalog)."""
    parser = build_arg_parser(jobs)
    options = parser.parse_args(argv)
    job = (jobs or get_all_jobs())[options.job]
    try:
        job_kwargs = get_job_kwargs(job, options)
    except ValueError as exc:
        parser.error(str(exc))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("fitloom").setLevel(logging.INFO)
    result_df = job(build_session(options.master), **job_kwargs)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show()


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(job).parameters.values()
        if parameter.name != "spark"
    ]


def _get_option_name(parameter: inspect.Parameter, field: dataclasses.Field) -> str:
    """Return a config field's option name. A ``name`` field uses the parameter name, as in ``--optimizer Adam``."""
    return parameter.name if field.name == "name" else field.name


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    value_types = typing.get_args(annotation) or (annotation,)

    def value(text: str):
        return (
            None if NoneType in value_types and text == "none" else value_types[0](text)
        )

    is_required = default is inspect.Parameter.empty
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type=value,
        nargs="+" if typing.get_origin(annotation) is Sequence else None,
        required=is_required,
        default=default,
        help=_OPTION_HELP.get(name, "")
        + ("" if is_required else " (default: %(default)s)"),
    )


if __name__ == "__main__":
    main()
