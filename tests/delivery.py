"""Row-by-row reference implementation of running a sync and applying its changes, used to verify the Spark jobs."""

from __future__ import annotations

from collections import Counter, defaultdict
from pathlib import Path

from rostersync.plans import sql
from tests.support import run_sql, write_inputs

Site = dict[str, list[tuple]]

_CLASS_ORDER = {"top": 0, "person": 1, "organizationalPerson": 2}


def run_sync_once(site: Site, folder: Path) -> tuple[Site, tuple[int, ...]]:
    """Run one sync and return the updated site and the run's counts, ordered as in ``sync_until_stable``."""
    input_dir = write_inputs(folder, site)

    def query_fresh_snapshot(statement_name: str) -> list[tuple]:
        statement = f"WITH ad_users AS ({sql.load_statement('user_snapshot')}) FROM ({sql.load_statement(statement_name)})"
        return run_sql(input_dir, statement).fetchall()

    changes = run_sql(input_dir, sql.load_statement("full_sync")).fetchall()
    new_mappings = query_fresh_snapshot("planned_mappings")
    updated_site = site | {
        "dir_entries": _apply_entry_changes(site, changes),
        "group_members": _apply_membership_changes(site, changes),
    }
    for kind, source_id, login in new_mappings:
        updated_site[f"{kind}_san"] = [*updated_site[f"{kind}_san"], (login, source_id)]

    op_counts = Counter(op for _, op, *_ in changes)
    user_count = sum(kind == "person" for kind, *_ in new_mappings)
    rejected_count = len(query_fresh_snapshot("new_accounts")) - user_count
    return updated_site, (
        user_count,
        len(new_mappings) - user_count,
        op_counts["replace_attr"],
        op_counts["add_value"],
        op_counts["delete_value"],
        rejected_count,
    )


def _apply_entry_changes(site: Site, changes: list[tuple]) -> list[tuple]:
    new_entries = defaultdict(lambda: defaultdict(list))
    patches = defaultdict(dict)
    for _, op, dn, attr, value in sorted(
        changes, key=lambda change: _CLASS_ORDER.get(change[-1], 3)
    ):
        if op == "add_entry":
            new_entries[dn][attr].append(value)
        elif op == "replace_attr":
            patches[dn.lower()][attr] = [value]

    entries = []
    for dn, attrs in site["dir_entries"]:
        if patch := dn and patches.get(dn.lower()):
            attrs = {
                name: values
                for name, values in (attrs or {}).items()
                if name.lower() not in patch
            } | patch
        entries.append((dn, attrs))
    for dn, attrs in new_entries.items():
        category = "group" if "group" in attrs["objectclass"] else "person"
        entries.append(
            (
                dn,
                {
                    **attrs,
                    "distinguishedname": [dn],
                    "name": attrs["cn"],
                    "objectcategory": [category],
                },
            )
        )
    return entries


def _apply_membership_changes(site: Site, changes: list[tuple]) -> list[tuple]:
    current_pairs = {
        (group.lower(), member.lower())
        for group, member in site["group_members"]
        if member is not None
    }
    return sorted(
        current_pairs
        ^ {(dn, value) for _, _, dn, attr, value in changes if attr == "member"}
    )
