"""Tests for reconciliation, mapping rollback and retries after a partially failed delivery."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from rostersync.plans import deliveries, groups, sync
from rostersync.sources.store import SyncStore
from tests.clinic import CLINIC_SITE, SETTINGS, group_dn, make_user_entry, user_dn
from tests.delivery import run_sync_once
from tests.support import assert_same_rows, get_file_mtimes, write_inputs

SMITH = user_dn("Smith John")
PLATO = user_dn("Plato2")
MOVED_PLATO = f"cn=Plato2,OU=Elsewhere,{SETTINGS.root}"
ANNA_DN = user_dn("Orlova Anna Olegovna").lower()


@pytest.fixture(scope="module")
def later_export(tmp_path_factory):
    """Return the clinic's export after its first sync, with simulated delivery failures and manual edits."""
    delivered, _ = run_sync_once(CLINIC_SITE, tmp_path_factory.mktemp("before"))
    entries = dict(delivered["dir_entries"])
    del entries[SMITH], entries[group_dn("postY")], entries[group_dn("deptZ")]
    entries[MOVED_PLATO] = entries.pop(PLATO) | {
        "useraccountcontrol": ["512"],
        "sn": [],
    }
    entries[group_dn("deptB")] = entries[group_dn("deptB")] | {
        "displayname": ["Accounts", "Finance"]
    }
    entries[user_dn("Plato")] = make_user_entry(
        "Plato", "Plato", userAccountControl=["514"]
    )[1]
    members = [
        *delivered["group_members"],
        (group_dn("postX"), ANNA_DN),
        (group_dn("deptA"), ANNA_DN.upper()),
    ]
    return {"dir_entries": list(entries.items()), "group_members": members}


@pytest.fixture(scope="module")
def both_exports(tmp_path_factory, later_export):
    later_tables = {f"{name}_later": rows for name, rows in later_export.items()}
    return write_inputs(tmp_path_factory.mktemp("both"), CLINIC_SITE | later_tables)


@pytest.fixture(scope="module")
def state_dir(spark, both_exports):
    store = SyncStore(spark)
    sync.full_sync(spark, both_exports, SETTINGS, store.folder)
    return store.folder


def test_undelivered_changes_reports_changes_missing_from_later_export(
    spark, both_exports, state_dir
):
    undelivered_df = deliveries.undelivered_changes(
        spark, both_exports, SETTINGS, state_dir
    )
    assert_same_rows(
        undelivered_df.where("reason = 'entry_missing'").groupBy("dn").count(),
        [(SMITH, 11), (group_dn("postY"), 7)],
    )
    expected = [
        (PLATO, "sn", "Plato", "value_missing"),
        (group_dn("deptB"), "displayname", "Finance", "old_value_kept"),
        (group_dn("postX").lower(), "member", ANNA_DN, "not_removed"),
    ]
    assert_same_rows(
        undelivered_df.where("reason <> 'entry_missing'").drop("phase", "op"), expected
    )


def test_undelivered_changes_reports_all_before_delivery_and_none_after(
    spark, state_dir, tmp_path
):
    def get_undelivered(name, site):
        later_tables = {
            f"{table}_later": site[table] for table in ("dir_entries", "group_members")
        }
        return deliveries.undelivered_changes(
            spark,
            write_inputs(tmp_path / name, CLINIC_SITE | later_tables),
            SETTINGS,
            state_dir,
        )

    changes = sync.full_sync(
        spark, write_inputs(tmp_path / "given", CLINIC_SITE), SETTINGS, state_dir
    )
    assert_same_rows(get_undelivered("none", CLINIC_SITE).drop("reason"), changes)
    assert get_undelivered(
        "all", run_sync_once(CLINIC_SITE, tmp_path / "before")[0]
    ).isEmpty()


def test_unplanned_changes_reports_manual_edits(spark, both_exports, state_dir):
    expected = [
        ("add_entry", MOVED_PLATO.lower(), None, None),
        ("add_value", user_dn("Plato").lower(), "useraccountcontrol", "514"),
        ("delete_value", user_dn("Plato").lower(), "useraccountcontrol", "512"),
        ("add_value", group_dn("deptA").lower(), "member", ANNA_DN),
    ]
    assert_same_rows(
        deliveries.unplanned_changes(spark, both_exports, SETTINGS, state_dir), expected
    )


def test_report_without_finished_run_raises_and_writes_nothing(
    spark, both_exports, output_dir
):
    with pytest.raises(ValueError, match="no finished run"):
        deliveries.undelivered_changes(spark, both_exports, SETTINGS, output_dir)
    assert not get_file_mtimes(output_dir)


def test_undelivered_entries_are_retried_and_settle_delivery_is_idempotent(
    spark, both_exports, later_export, state_dir, tmp_path
):
    retry_changes = deliveries.retry_refused_entries(
        spark, both_exports, SETTINGS, state_dir
    )
    created_entries = (
        retry_changes.where("op = 'add_entry'").select("dn", "retried").distinct()
    )
    assert_same_rows(created_entries, [(SMITH, True), (group_dn("postY"), True)])

    store = SyncStore(spark, state_dir)
    mtimes_before = get_file_mtimes(state_dir)
    assert store.unsettled_runs() == ["2020-06-15.02-full_sync"]
    assert_same_rows(
        store.logins().where("id = '4'"),
        [("person", "4", "SmithJn", "2020-06-15.02-full_sync")],
    )
    withdrawn = deliveries.settle_delivery(
        spark, write_inputs(tmp_path, later_export), SETTINGS, state_dir
    )
    assert_same_rows(
        withdrawn.drop("recorded_by"),
        [("person", "4", "SmithJn"), ("post", "Y", "postY")],
    )
    assert get_file_mtimes(state_dir) == mtimes_before


def test_run_on_stale_export_rejects_previously_assigned_logins_and_dns(
    spark, tmp_path, output_dir
):
    july_hires = {"9": "Smith John", "10": "Smith Joan", "11": "Novak Eva"}
    site = CLINIC_SITE | {
        "persons": [*CLINIC_SITE["persons"], *july_hires.items()],
        "employees": CLINIC_SITE["employees"]
        + [
            (person_id, "A", "X", date(2020, 7, 1), date(2021, 1, 1))
            for person_id in july_hires
        ],
    }
    outcomes = deliveries.reserve_pending_logins(
        spark, write_inputs(tmp_path, site), SETTINGS, output_dir
    )
    expected = {
        "3": "login_exists",
        "8": "dn_exists",
        "9": "dn_exists",
        "10": "login_exists",
        "11": "created",
    }
    assert_same_rows(
        outcomes.where("run_no = 2").select("id", "outcome"), expected.items()
    )
    expected_audit_log = [
        *(("2020_06", login) for login in ("IvanovIP2", "SmithJn", "Plato2")),
        ("2020_07", "NovakEa"),
    ]
    assert_same_rows(
        SyncStore(spark, output_dir).audit_log.read().select("log_month", "san"),
        expected_audit_log,
    )


def test_rolled_back_groups_are_recreated(spark, clinic_dir, output_dir, tmp_path):
    def run_provisioning(run_number):
        outcomes = groups.provision_groups(
            spark, clinic_dir, replace(SETTINGS, run_number=run_number), output_dir
        )
        return {row.san for row in outcomes.where("outcome = 'created'").collect()}

    assert run_provisioning(1) == {"deptC", "postY"} and run_provisioning(2) == set()
    groups.undo_group_changes(spark, clinic_dir, SETTINGS, str(tmp_path / "undo"))
    deliveries.withdraw_mappings(spark, str(tmp_path / "undo"), SETTINGS, output_dir)
    assert run_provisioning(3) == {"deptC", "postY"}


def test_initial_mappings_cannot_be_withdrawn(spark, state_dir):
    store = SyncStore(spark, state_dir)
    assert store.withdraw(
        "mistake", store.logins().where("recorded_by = 'initial'")
    ).isEmpty()
