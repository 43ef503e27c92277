"""Generate a small test site with many edge cases and data quality issues.

All rows are synthetic. Names, IDs and DNs are sampled from small pools to force collisions,
including case variants and special characters.
"""

from __future__ import annotations

import random
import re
from datetime import date, timedelta

from rostersync.settings import EXAMPLE

ROOT = EXAMPLE.root
_NAME_PARTS = [
    *("Lee", "lee", "Ann", "A", "Mei", "Ёж", "ёж", "Ann2", "7"),
    *("𠀋𠂉", "ë", "O.", 'q"t;', "a,b", "x\\", "#h", "n b"),
]
_EDGE_CASE_NAMES = [
    *(None, "", "  ", "Line\nbreak Ann", "Cr\r\nlf Ann\r", 'Tab\tby "\r\n" Z'),
    *("Note " + "long " * 40, "Note " + "long " * 39 + "lung"),
]
_UNIT_NAMES = [
    *(None, "", " ", "Library", " library ", "Lib rary", "Бюро", "БЮРО 2"),
    *("a\nb", ":colon", "<less", 'q";', "Very " * 30),
]
_CONTAINERS = [
    EXAMPLE.user_ou,
    EXAMPLE.user_ou,
    f"OU=Branches,{ROOT}",
    f"OU=East,OU=Branches,{ROOT}",
    f"OU=Clinics\\, West,{ROOT}",
    f"OU=Slash\\\\,{ROOT}",
    f"CN=Users,{ROOT}",
    f"OU=Fake\\,OU=People,{ROOT}",
    "OU=People,DC=other,DC=org",
]
_OBJECT_CATEGORIES = [
    "group",
    "Group",
    f"CN=Group,CN=Schema,{ROOT}",
    f"CN=Group,CN=Schema,{ROOT}",
]
_ACCOUNT_CONTROL_VALUES = [
    "512",
    "512",
    "514",
    "66048",
    "0",
    "8913451",
    "",
    "abc",
    "-2",
    "512\n",
    "1" * 19,
]
_WHEN_CREATED_VALUES = [
    "20190131094500.0Z",
    "20200615",
    "20200229x",
    "20190231000000.0Z",
    "2019",
    "2019-01-31",
]
_EDGE_CASE_DATES = [
    None,
    None,
    date(1900, 1, 1),
    date(2099, 12, 31),
    date(2015, 5, 31),
    date(2020, 5, 31),
]
_UNKNOWN_PERSON_ID = "999999999"
_PERSON_IDS = [*(f"{number:09d}" for number in range(1, 221)), _UNKNOWN_PERSON_ID]
_UNIT_IDS = [*(f"{number:09d}" for number in range(176, 196)), "ab", "AB", "c,d"]


def generate_edge_case_site(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _SiteGenerator(seed)
    persons = [(person_id, generator.name()) for person_id in _PERSON_IDS[:-1]]
    generator.add_containers()
    generator.add_accounts(persons[:110] + [(_UNKNOWN_PERSON_ID, "Lee")] * 12)
    generator.add_groups()
    tables = {
        "persons": persons,
        "employees": generator.with_repeats(
            [generator.employment() for _ in range(700)]
        ),
        "departments": [
            (unit_id, generator.choice(_UNIT_NAMES)) for unit_id in _UNIT_IDS[1:]
        ],
        "posts": [
            (unit_id, generator.choice(_UNIT_NAMES)) for unit_id in _UNIT_IDS[1:]
        ],
        "eligible_posts": generator.with_repeats(
            [(unit_id,) for unit_id in _UNIT_IDS if generator.sometimes(0.7)]
        ),
        "person_san": generator.with_repeats(generator.mappings["person"]),
        "department_san": generator.with_repeats(generator.mappings["dept"]),
        "post_san": generator.with_repeats(generator.mappings["post"]),
        "ad_users": list(generator.ad_users.values()),
        "ad_groups": list(generator.ad_groups.values()),
        "dir_entries": generator.with_repeats(
            [*generator.entries.items(), (None, None)]
        ),
        "group_members": generator.with_repeats(generator.memberships()),
    }
    generator.edit_by_hand(persons[110:])
    retained_memberships = [
        pair for pair in tables["group_members"] if generator.sometimes(0.7)
    ]
    return tables | {
        "dir_entries_later": generator.with_repeats(
            [*generator.entries.items(), (None, None)]
        ),
        "group_members_later": retained_memberships
        + [pair for pair in generator.memberships() if generator.sometimes(0.3)],
    }


def _escape_cn(cn: str) -> str:
    return re.sub(r'[,+"\\<>;]|^#', lambda match: "\\" + match[0], cn)


def _build_login(name: str) -> str:
    words = [word for word in name.split(" ") if word]
    return "".join(words[:1] + [word[0] for word in words[1:3]])


class _SiteGenerator(random.Random):
    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self.entries = {}
        self.ad_users = {}
        self.ad_groups = {}
        self.mappings = {"person": [], "dept": [], "post": []}
        self.group_dns = []

    def sometimes(self, probability: float) -> bool:
        return self.random() < probability

    def recased(self, text: str, probability: float = 0.2) -> str:
        return (
            self.choice([text.lower(), text.upper()])
            if self.sometimes(probability)
            else text
        )

    def with_repeats(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 6)
        self.shuffle(rows)
        return rows

    def name(self) -> str | None:
        if self.sometimes(0.1):
            return self.choice(_EDGE_CASE_NAMES)
        words = self.choices(
            _NAME_PARTS[: self.choice([3, 5, len(_NAME_PARTS)])],
            k=self.choice([1, 1, 2, 2, 3, 3, 4]),
        )
        return (
            self.choice(["", "", " "])
            + self.choice([" ", " ", "  "]).join(words)
            + self.choice(["", "", "  "])
        )

    def day(self) -> date | None:
        if self.sometimes(0.15):
            return self.choice(_EDGE_CASE_DATES)
        max_offset_days = self.choice([2, 40, 100, 2500])
        return EXAMPLE.run_date + timedelta(
            days=self.randint(-max_offset_days, min(max_offset_days, 100))
        )

    def employment(self) -> tuple:
        person_ids = _PERSON_IDS[:4] if self.sometimes(0.25) else _PERSON_IDS
        unit_ids = _UNIT_IDS[:3] if self.sometimes(0.5) else _UNIT_IDS
        ids = [
            None if self.sometimes(0.04) else self.choice(pool)
            for pool in (person_ids, unit_ids, unit_ids)
        ]
        hire_date = self.day()
        leave_date = self.choice(
            [
                None,
                self.day(),
                hire_date,
                hire_date and hire_date + timedelta(days=self.choice([1, 20, 400])),
            ]
        )
        return *ids, hire_date, leave_date

    def add_entry(
        self, dn: str, object_classes: list[str], **values: str | None
    ) -> None:
        attrs = {
            "objectClass": [self.recased(name) for name in object_classes],
            "distinguishedName": [dn],
        }
        for name, value in values.items():
            attrs[name] = [value, "second"] if self.sometimes(0.1) else [value]
        for name, attr_values in list(attrs.items()):
            if self.sometimes(0.04):
                attrs[name] = self.choice(
                    [None, [], [None, *attr_values], [*attr_values, None]]
                )
        mixed_case_attrs = {
            self.recased(name): attr_values for name, attr_values in attrs.items()
        }
        self.entries[dn] = None if self.sometimes(0.02) else mixed_case_attrs

    def add_containers(self) -> None:
        for dn in _CONTAINERS[:6]:
            self.add_entry(dn, ["top", "organizationalUnit"], ou=dn[3:7])
        for dn in (
            EXAMPLE.user_ou,
            EXAMPLE.group_ou,
            EXAMPLE.department_ou,
            EXAMPLE.post_ou,
        ):
            self.entries[dn] = {"objectClass": ["top", "organizationalUnit"]}

    def add_accounts(self, persons: list[tuple]) -> None:
        for person_id, name in persons:
            display_name = (
                (name or "").strip(" ") if self.sometimes(0.8) else self.name() or ""
            )
            login = _build_login(display_name) + self.choice(
                ["", "", "2", "07", person_id[-3:], person_id[-3:]]
            )
            cn = display_name + self.choice(["", "", "3"])
            surname = display_name.split(" ")[0]
            dn = self.recased(f"CN={_escape_cn(cn)},{self.choice(_CONTAINERS)}")
            if self.sometimes(0.9):
                self.ad_users[dn] = (
                    cn,
                    login,
                    self.choice(["", "m@example.org"]),
                    cn,
                    display_name,
                    "",
                    surname,
                    login,
                    dn,
                )
            if self.sometimes(0.9):
                self.add_entry(
                    dn,
                    ["top", "person", "user"] + ["computer"] * self.sometimes(0.1),
                    name=cn,
                    cn=cn,
                    sAMAccountName=self.recased(login, 0.05),
                    displayName=display_name,
                    sn=surname,
                    userPrincipalName=login,
                    mail=self.choice(["", "m@example.org", None]),
                    userAccountControl=self.choice(_ACCOUNT_CONTROL_VALUES),
                    whenCreated=self.choice(_WHEN_CREATED_VALUES),
                )
            for owner_id in [person_id] * self.sometimes(0.7) + [
                self.choice(_PERSON_IDS[:110])
            ] * self.sometimes(0.15):
                self.mappings["person"].append((self.recased(login, 0.05), owner_id))

    def add_groups(self) -> None:
        unit_groups = []
        for prefix, ou in (("dept", EXAMPLE.department_ou), ("post", EXAMPLE.post_ou)):
            parent_dns = [ou] * 6 + [f"OU=Closed,{ou}", EXAMPLE.post_ou, f"CN=x\\,{ou}"]
            for unit_id in _UNIT_IDS[:12]:
                unit_groups.append((prefix + unit_id, self.choice(parent_dns)))
                for mapped_id in [unit_id] * self.sometimes(0.8) + [
                    self.choice(_UNIT_IDS[:12])
                ] * self.sometimes(0.2):
                    self.mappings[prefix].append((prefix + unit_id, mapped_id))
        parent_dns = [f"OU=Access,{EXAMPLE.group_ou}", f"OU=Lists,{ROOT}"]
        manual_groups = [
            (f"hand{number}", self.choice(parent_dns)) for number in range(25)
        ]
        for login, ou in unit_groups + unit_groups[:4] + manual_groups:
            self.add_group(login, f"CN={login},{ou}")

    def add_group(self, login: str, dn: str) -> None:
        display_name = self.choice(_UNIT_NAMES[1:])
        stored_dn = self.recased(dn)
        self.group_dns.append(dn)
        if self.sometimes(0.9):
            self.ad_groups[stored_dn] = (display_name, login, stored_dn, login)
        if self.sometimes(0.9):
            self.add_entry(
                self.recased(dn),
                ["top", "group"],
                cn=login,
                sAMAccountName=login,
                displayName=display_name,
                description=self.choice(_UNIT_NAMES),
                objectCategory=self.choice(_OBJECT_CATEGORIES),
            )

    def edit_by_hand(self, new_persons: list[tuple]) -> None:
        """Simulate manual edits: delete and update entries, change DN casing, and add entries like a sync run's."""
        for dn in list(self.entries):
            attrs = self.entries.pop(dn)
            if attrs and self.sometimes(0.3):
                attrs = {
                    name: attr_values
                    for name, attr_values in attrs.items()
                    if name.lower() != "displayname"
                }
                attrs["displayName"] = self.sample(_UNIT_NAMES, self.choice([1, 1, 6]))
            if dn.startswith("OU=") or self.sometimes(0.9):
                self.entries[self.recased(dn)] = attrs
        for name in (
            name.strip(" ") for _, name in new_persons if name and self.sometimes(0.3)
        ):
            dn = f"cn={_escape_cn(name)},{self.choice(_CONTAINERS[:3])}"
            login = _build_login(name) + self.choice(["", "2"])
            self.add_entry(
                dn, ["top", "user"], cn=name, sAMAccountName=self.recased(login)
            )
        for login in (f"dept{unit_id}" for unit_id in _UNIT_IDS[12:18]):
            self.add_entry(
                f"cn={login},{EXAMPLE.department_ou}",
                ["top", "group"],
                cn=login,
                sAMAccountName=login,
            )

    def memberships(self) -> list[tuple]:
        """Generate (group DN, member DN) pairs; some groups are exact or near duplicates of the previous group."""
        accounts, pairs, members = (
            [*self.ad_users, "CN=Guest,DC=other,DC=org", f"CN=Gone\\,{ROOT}"],
            [],
            [],
        )
        for dn in [
            *self.group_dns,
            f"cn=dept{_UNIT_IDS[15]},{EXAMPLE.department_ou}",
            "CN=alone",
        ]:
            if self.sometimes(0.7):
                members = self.sample(accounts, self.choice([0, 1, 2, 5, 9, 30]))
                members += self.sample(self.group_dns, self.choice([0, 1, 1, 2]))
            elif self.sometimes(0.5):
                members = members[1:] + [self.choice(accounts)] * self.sometimes(0.5)
            pairs += [
                (self.recased(dn), self.recased(member)) for member in members
            ] or [(dn, None)]
        return pairs
