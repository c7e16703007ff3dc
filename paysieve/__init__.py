"""Screening, batch rule evaluation and analytics for person-to-person payments, on Apache Spark."""

from paysieve.functions.rules import Reentry, Rules
from paysieve.operators.windows import Windowing
from paysieve.plans.scratch import scratch_scope
from paysieve.session import build_session
from paysieve.sources.tables import DataFolder
from paysieve.sources.topic import FolderTopic, KafkaTopic, open_topic
from paysieve.sources.warehouse import ConflictError, Warehouse, open_tables

__all__ = [
    "ConflictError",
    "DataFolder",
    "FolderTopic",
    "KafkaTopic",
    "Reentry",
    "Rules",
    "Warehouse",
    "Windowing",
    "build_session",
    "open_tables",
    "open_topic",
    "scratch_scope",
]
