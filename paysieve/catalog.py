"""Registry of named queries. Each takes a session and the path to the tables, and leaves the tables unchanged."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from paysieve.graph import queries as graph
from paysieve.jobs import queries as jobs
from paysieve.learning import queries as learning
from paysieve.reports import queries as reports
from paysieve.sketches import queries as sketches
from paysieve.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (jobs, streaming, reports, graph, sketches, learning)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
