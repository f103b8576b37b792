"""Entry points that run each job and report on an input directory: ``query(spark, data_dir, settings) -> DataFrame``."""

import inspect

from quotelens.queries import color, identifiers, margins, market, sheets
from quotelens.queries.standard import STANDARD

QUERIES = {
    name: query
    for module in (color, identifiers, margins, market, sheets)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

__all__ = ["QUERIES", "STANDARD", "color", "identifiers", "margins", "market", "sheets"]
