"""Query registry: the public functions taking `(spark, folder)` in the modules below, by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from shelfwatch.models import queries as models
from shelfwatch.plans.assortment import queries as assortment
from shelfwatch.plans.price_book import queries as price_book
from shelfwatch.plans.price_check import queries as price_check
from shelfwatch.plans.publishing import queries as publishing
from shelfwatch.reports import queries as reports
from shelfwatch.steps import categories, matching, offers, searching, shops, tables
from shelfwatch.upkeep import queries as upkeep

Query = Callable[..., DataFrame]


def _discover_queries(*modules: ModuleType) -> dict[str, Query]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }


QUERIES_BY_TOPIC = {
    "Price check": _discover_queries(price_check),
    "Assortment": _discover_queries(assortment),
    "Price book": _discover_queries(price_book),
    "All three jobs": _discover_queries(publishing),
    "Upkeep": _discover_queries(upkeep),
    "Reports": _discover_queries(reports),
    "Models": _discover_queries(models),
    "Single steps": _discover_queries(
        tables, searching, matching, offers, categories, shops
    ),
}

QUERIES = {
    name: query for topic in QUERIES_BY_TOPIC.values() for name, query in topic.items()
}
