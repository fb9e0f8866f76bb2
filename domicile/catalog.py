"""Discover the library's queries and jobs by inspecting function signatures."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from domicile import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (plans, streaming)


def queries(packages: Sequence[ModuleType] = PACKAGES) -> dict[str, Query]:
    """Return the `(spark, data_dir) -> DataFrame` functions, keyed by name."""
    return {
        function.__name__: function
        for function, signature in _iter_public_functions(packages)
        if list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    }


def discover_jobs(packages: Sequence[ModuleType] = PACKAGES) -> dict[str, Callable]:
    """Return the functions that take just `spark` and keyword-only arguments, keyed by name."""
    return {
        function.__name__: function
        for function, signature in _iter_public_functions(packages)
        if [p.name for p in signature.parameters.values() if p.kind != p.KEYWORD_ONLY]
        == ["spark"]
    }


def load_query_sql(query: Query) -> str | None:
    """Return the DuckDB SQL in `<query name>.sql` next to the query's module, or None if absent."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None


def _iter_public_functions(
    packages: Sequence[ModuleType],
) -> Iterator[tuple[Callable, inspect.Signature]]:
    for package in packages:
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module_info.name and not name.startswith("_"):
                    yield function, inspect.signature(function)
