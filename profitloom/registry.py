"""Job registry. Each public function defined in the modules below is registered by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from profitloom.customers import queries as customers
from profitloom.finance import queries as finance
from profitloom.fulfillment import queries as fulfillment
from profitloom.incremental import jobs as incremental
from profitloom.incremental import queries as repairs
from profitloom.marketing import queries as marketing
from profitloom.master import queries as master
from profitloom.models import queries as models
from profitloom.plans import etl, reporting, warehouse
from profitloom.products import queries as products
from profitloom.sources import queries as sources
from profitloom.streaming import jobs as streaming


def _discover_jobs(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


FULL_RUNS = _discover_jobs(etl, reporting, warehouse)
QUERIES = _discover_jobs(
    sources,
    master,
    repairs,
    finance,
    fulfillment,
    products,
    marketing,
    customers,
    models,
)
JOBS = FULL_RUNS | QUERIES
LOADS = _discover_jobs(incremental)
STREAMS = _discover_jobs(streaming)
