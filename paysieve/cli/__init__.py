"""Command-line interface, with one subcommand per job."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

import paysieve
from paysieve.cli.commands import COMMANDS
from paysieve.cli.options import Call, summary
from paysieve.plans.scratch import scratch_scope
from paysieve.sources.warehouse import ConflictError


def build_parser() -> ArgumentParser:
    """Build the argument parser, deriving each subcommand's name and help text from its handler function."""
    parser = ArgumentParser(prog="paysieve", description=paysieve.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for func, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            func.__name__.replace("_", "-"),
            help=summary(func),
            description=func.__doc__,
        )
        subparser.set_defaults(run=func)
        for option in options:
            subparser.add_argument(option.name, **option.settings)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand. Jobs log their counts to stderr."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(paysieve.__name__).setLevel(logging.INFO)
    try:
        with scratch_scope():
            args.run(Call(args))
    except (ValueError, FileNotFoundError) as error:
        parser.error(str(error))
    except ConflictError as error:
        parser.exit(1, f"{error}; nothing was committed, so run the command again\n")
