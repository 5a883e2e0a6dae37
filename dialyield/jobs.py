"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from dialyield.plans import (
    estimates,
    exhaustion,
    full_run,
    models,
    preparation,
    reports,
    staffing,
    tiering,
)
from dialyield.streaming import jobs as streams

_MODULES = (
    preparation,
    exhaustion,
    tiering,
    staffing,
    full_run,
    reports,
    estimates,
    models,
    streams,
)

# Register every public function whose first two parameters are `spark` and `source`.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
}
