"""Pricing of CLO tranches from dealer quotes, on Apache Spark."""

from quotelens.plans.desk import Desk
from quotelens.plans.history import History
from quotelens.session import build_session
from quotelens.settings import ColorRules, ModelRules, Settings, UniverseRules
from quotelens.sources.catalog import Catalog
from quotelens.sources.store import Store

__all__ = [
    "Catalog",
    "ColorRules",
    "Desk",
    "History",
    "ModelRules",
    "Settings",
    "Store",
    "UniverseRules",
    "build_session",
]
