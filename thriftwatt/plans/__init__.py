"""Query catalogue: functions that take `(spark, data_dir)` and return a DataFrame.

`data_dir` contains the tables listed in `sources.tables`. Queries that write data take an
`output_dir`, which defaults to a new folder under `spark.checkpoint.dir`; queries that replay a feed
always use a new folder. Each module has a companion `_sql` module with independent DuckDB SQL
reference queries that give the expected results for the tests.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from thriftwatt.plans import (
    files,
    incremental,
    models,
    quality,
    savings,
    sobriety,
    streams,
    weather,
)


def get_query_catalogue() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: query
        for module in (
            files,
            sobriety,
            quality,
            incremental,
            savings,
            weather,
            streams,
            models,
        )
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
