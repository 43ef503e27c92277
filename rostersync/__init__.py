"""Synchronise directory accounts and groups with HR records using Apache Spark."""

from rostersync.settings import SyncSettings
from rostersync.sources.tables import Tables

__all__ = ["SyncSettings", "Tables"]
