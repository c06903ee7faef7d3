"""Registry of all jobs, keyed by name."""

from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from lendspark.plans import (
    backtests,
    books,
    chain,
    desk,
    features,
    files,
    market,
    models,
    rates,
    scenarios,
    steps,
    streams,
    trades,
)


def _collect_public_functions(
    *modules: ModuleType,
) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if not name.startswith("_")
        and getattr(member, "__module__", None) == module.__name__
    }


# JOBS read from a data directory; CHAINED_JOBS read only the outputs of upstream jobs.
JOBS = _collect_public_functions(
    files,
    market,
    rates,
    features,
    models,
    desk,
    books,
    trades,
    scenarios,
    backtests,
    streams,
    steps,
)
CHAINED_JOBS = _collect_public_functions(chain)
