"""Named queries of the form ``query(spark, data_dir)``, where ``data_dir`` stores each table as ``NAME.parquet``.

Queries that run a job write to a new output directory under ``spark.checkpoint.dir``. Queries expressible in
plain SQL have a matching ``*_SQL`` constant in DuckDB's dialect, and the tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable


def named_queries() -> dict[str, Callable]:
    """Return all query functions in this package, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
