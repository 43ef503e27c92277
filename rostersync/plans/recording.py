"""Steps that record the entries a run plans to create. Each step is idempotent within a run."""

from __future__ import annotations

from rostersync.operators import accounts, conflicts
from rostersync.operators.joins import union_all
from rostersync.settings import PERSON, UNIT_KINDS
from rostersync.sources.store import Run


def record_accounts(run: Run) -> None:
    """Append the created accounts to ``person_san``."""
    run.record(conflicts.filter_created(run.read("accounts")), [PERSON])


def record_groups(run: Run) -> None:
    """Append the created groups to ``department_san`` and ``post_san``."""
    run.record(conflicts.filter_created(run.read("groups")), UNIT_KINDS)


def reserve_names(run: Run) -> None:
    """Reserve the created entries' logins and DNs so that later runs cannot use them until this run is settled."""
    outcomes = union_all(
        *(run.read(name) for name in ("accounts", "groups") if run.has(name))
    )
    run.store.handed_out.append(run.id, conflicts.filter_created(outcomes))


def log_accounts(run: Run) -> None:
    """Append the created accounts to the monthly audit log."""
    records = accounts.audit_records(run.read("accounts"), run.settings)
    run.store.audit_log.append(run.settings.month, run.id, records)
