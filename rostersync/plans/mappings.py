"""Jobs that validate and repair the mappings from HR ids to logins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rostersync.operators import mapping_upkeep
from rostersync.settings import EXAMPLE, KINDS, SyncSettings
from rostersync.sources.store import Run, SyncStore
from rostersync.sources.tables import Tables


def mapping_faults(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find mappings that conflict with HR, the snapshots or each other, causing missing or incorrect memberships.

    Returns one row per mapping and ``fault``: ``unknown_id``, ``login_missing``, ``wrong_case`` (the login's
    case differs in the snapshot), ``login_shared`` with another id, ``several_logins`` for one id, or
    ``repeated`` (a duplicate mapping).
    """
    return mapping_upkeep.faults(Tables.at(spark, input_dir))


def identity_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find clusters of persons connected by shared or reused logins.

    Mappings in a cluster must be corrected together. Returns one row per person, with the cluster's minimum
    person id and its person and login counts. Logins are compared case-insensitively.
    """
    return mapping_upkeep.identity_clusters(Tables.at(spark, input_dir).person_san)


def mapping_repair(
    spark: SparkSession,
    input_dir: str,
    settings: SyncSettings = EXAMPLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill and return the mappings of entries that were created but never recorded.

    Persons with the same name who could own the same account are written to ``ambiguous`` for manual review.
    """
    store = SyncStore(spark, output_dir)
    with Run(store, "mapping_repair", settings) as run:
        tables = store.with_mappings(Tables.at(spark, input_dir))
        matches = mapping_upkeep.name_matches(tables, settings)
        recovered, _ = run.keep_all(
            recovered=mapping_upkeep.recovered(matches, tables, settings),
            ambiguous=matches.where("ambiguous").drop("ambiguous"),
        )
        run.record(recovered.drop("dn").distinct(), KINDS)
    return recovered.withColumnRenamed("id", "source_id")
