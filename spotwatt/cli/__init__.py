"""Run a spotwatt job.

Options that take a value can also be set by environment variable, e.g. SPOTWATT_BASE_URL for
--base-url. Database credentials are read only from SPOTWATT_DB_USER and SPOTWATT_DB_PASSWORD.
"""

import argparse
import logging
import signal
from collections.abc import Sequence

from spotwatt.cli.commands import COMMAND_SPECS
from spotwatt.cli.options import OPTIONS, UsageError, default_from_environment
from spotwatt.plans.fetch import FetchError
from spotwatt.session import build_session

log = logging.getLogger(__name__)


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. The selected subcommand's handler is stored in ``args.command``."""
    parser = argparse.ArgumentParser(prog="spotwatt", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, required, optional in COMMAND_SPECS:
        name = handler.__name__.replace("_", "-")
        help_text = handler.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=handler)
        for option in required + optional:
            kwargs = OPTIONS[option] | default_from_environment(option)
            is_required = option in required and "default" not in kwargs
            subparser.add_argument(f"--{option}", required=is_required, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse arguments and run the selected command. SIGINT or SIGTERM stops a stream cleanly."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spotwatt").setLevel(logging.INFO)
    spark = build_session()
    for stop_signal in (signal.SIGINT, signal.SIGTERM):
        signal.signal(stop_signal, signal.default_int_handler)
    try:
        args.command(spark, args)
    except UsageError as error:
        parser.error(str(error))
    except FetchError as error:
        raise SystemExit(f"{error}. All answers were saved.") from None
    except KeyboardInterrupt:
        log.info("Stopped. The same command continues from here.")
        raise SystemExit(128 + signal.SIGINT) from None
    finally:
        spark.stop()
