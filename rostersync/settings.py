"""Site and run configuration, and the HR record types that are synced."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Kind:
    """An HR record type that gets a directory entry, and the table that maps its IDs to logins."""

    name: str
    hr_table: str
    mapping_table: str
    mapping_id: str


@dataclass(frozen=True)
class UnitKind(Kind):
    """A unit type (department or post). Each unit has one directory group for its employees."""

    employment_column: str
    login_prefix: str
    trims_name: bool


PERSON = Kind(
    name="person",
    hr_table="persons",
    mapping_table="person_san",
    mapping_id="person_id",
)
DEPARTMENT = UnitKind(
    name="department",
    hr_table="departments",
    mapping_table="department_san",
    mapping_id="department_id",
    employment_column="current_department_id",
    login_prefix="dept",
    trims_name=False,
)
POST = UnitKind(
    name="post",
    hr_table="posts",
    mapping_table="post_san",
    mapping_id="post_id",
    employment_column="current_post_id",
    login_prefix="post",
    trims_name=True,
)
UNIT_KINDS = (DEPARTMENT, POST)
KINDS = (PERSON, *UNIT_KINDS)


@dataclass(frozen=True)
class SyncSettings:
    """Configuration for a sync run: run date, directory layout and two feature flags.

    Attributes:
        run_date: As-of date for evaluating employments. Jobs never read the system clock, so runs
            are reproducible.
        run_number: Distinguishes runs on the same date. Reusing a date and number resumes that run.
        realm: User principal name suffix (the part after the ``@``).
        root: The DN of the domain.
        user_ou: The OU in which new accounts are created.
        group_ou: The subtree that the group snapshot covers.
        department_ou: The OU for department groups. The sync manages the membership of every group under it.
        post_ou: The OU for post groups, managed in the same way.
        archive_departments: Departments that only hold terminated employments and get no group.
        unique_names: Number duplicate names so that new accounts never collide, instead of deriving a
            suffix from a count and rejecting collisions.
        same_run_membership: Assign memberships to new users and groups in the run that creates
            them, instead of the next one.
    """

    run_date: date
    run_number: int = 1
    realm: str = "example.org"
    root: str = "DC=example,DC=org"
    user_ou: str = "OU=People,DC=example,DC=org"
    group_ou: str = "OU=Groups,DC=example,DC=org"
    department_ou: str = "OU=Departments,OU=Groups,DC=example,DC=org"
    post_ou: str = "OU=Posts,OU=Groups,DC=example,DC=org"
    archive_departments: Sequence[str] = ("000000188",)
    unique_names: bool = False
    same_run_membership: bool = False

    def __post_init__(self) -> None:
        parent_fields = {
            "user_ou": "root",
            "group_ou": "root",
            "department_ou": "group_ou",
            "post_ou": "group_ou",
        }
        for child, parent in parent_fields.items():
            if (
                not getattr(self, child)
                .lower()
                .endswith("," + getattr(self, parent).lower())
            ):
                raise ValueError(
                    f"{child} must lie under {parent}, or the snapshots would miss what a run creates"
                )

    @property
    def month(self) -> str:
        """The label of the run's month, such as ``2020_06``."""
        return self.run_date.strftime("%Y_%m")

    @property
    def run_label(self) -> str:
        """The run's date and number, such as ``2020-06-15.01``."""
        return f"{self.run_date}.{self.run_number:02d}"

    def ou_of(self, kind: UnitKind) -> str:
        """Return the OU that contains the groups for a unit type."""
        return {DEPARTMENT: self.department_ou, POST: self.post_ou}[kind]


# Default job settings: the example site and its run date.
EXAMPLE = SyncSettings(run_date=date(2020, 6, 15))
# The date on which the example site's stored snapshots were taken.
EXAMPLE_SNAPSHOT_DATE = date(2020, 3, 2)
