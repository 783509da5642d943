"""Tillhouse: a retail star-schema warehouse with ETL pipelines and reports, built on Spark."""

from tillhouse.plans.load import LoadRefused, load_drop, load_folder
from tillhouse.session import build_session
from tillhouse.sources.warehouse import Warehouse, open_warehouse

__all__ = [
    "LoadRefused",
    "Warehouse",
    "build_session",
    "load_drop",
    "load_folder",
    "open_warehouse",
]
