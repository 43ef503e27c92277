"""A synthetic test site with eight people, small enough to calculate expected results by hand."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from rostersync.settings import EXAMPLE

SETTINGS = replace(EXAMPLE, archive_departments=("Z",))


def user_dn(cn: str) -> str:
    return f"cn={cn},{SETTINGS.user_ou}"


def group_dn(login: str) -> str:
    return f"cn={login},{SETTINGS.post_ou if login.startswith('post') else SETTINGS.department_ou}"


def make_user_entry(cn: str, login: str, **extra_attrs: list[str]) -> tuple[str, dict]:
    attrs = {
        "name": cn,
        "cn": cn,
        "displayName": cn,
        "sAMAccountName": login,
        "distinguishedName": user_dn(cn),
    }
    return user_dn(cn), {
        "objectClass": ["top", "user"],
        **{name: [value] for name, value in attrs.items()},
        **extra_attrs,
    }


def group(login: str, display_name: str) -> tuple[str, dict]:
    attrs = {
        "cn": login,
        "sAMAccountName": login,
        "displayName": display_name,
        "distinguishedName": group_dn(login),
    }
    class_attrs = {"objectClass": ["top", "group"], "objectCategory": ["group"]}
    return group_dn(login), class_attrs | {
        name: [value] for name, value in attrs.items()
    }


_ACCOUNTS = {
    "Ivanov Ivan Petrovich": "IvanovIP",
    "Orlova Anna Olegovna": "OrlovaAO",
    "Plato": "Plato",
}
_GROUPS = {
    "deptA": "generalsurgery",
    "deptB": "Accounts",
    "manual": "manual",
    "postX": "Lecturer",
}
_OUS = (SETTINGS.user_ou, SETTINGS.group_ou, SETTINGS.department_ou, SETTINGS.post_ou)

CLINIC_SITE = {
    "persons": [
        ("1", "Ivanov Ivan Petrovich"),
        ("2", "Ivanov Igor Pavlovich"),
        ("3", "Ivanov Ilya Pavlovich"),
        ("4", "Smith John"),
        ("5", "Orlova Anna Olegovna"),
        ("6", "Plato"),
        ("7", "Lee Ann Mei"),
        ("8", "Orlova Anna Olegovna"),
    ],
    "employees": [
        ("1", "A", "X", date(2010, 1, 1), None),
        ("1", "A", "Y", date(2015, 1, 1), None),
        ("2", "A", "X", date(2020, 6, 15), date(2021, 1, 1)),
        ("3", "A", "X", date(2019, 1, 1), None),
        ("4", "C", "X", date(2030, 1, 1), None),
        ("5", "B", "X", date(2010, 1, 1), date(2020, 6, 14)),
        ("6", "A", "X", date(2019, 1, 1), date(2020, 6, 15)),
        ("7", "A", "Y", date(2019, 1, 1), None),
        ("8", "A", "X", date(2019, 1, 1), None),
    ],
    "departments": [
        ("A", "General Surgery"),
        ("B", "Finance"),
        ("C", " Library "),
        ("Z", "Archive"),
    ],
    "posts": [("X", "Professor"), ("Y", " Porter ")],
    "eligible_posts": [("X",)],
    "person_san": [("IvanovIP", "1"), ("OrlovaAO", "5")],
    "department_san": [("deptA", "A"), ("deptB", "B")],
    "post_san": [("postX", "X")],
    "ad_users": [
        (cn, login, "", cn, cn, "", "", "", user_dn(cn))
        for cn, login in _ACCOUNTS.items()
    ],
    "ad_groups": [
        (display_name, login, group_dn(login), login)
        for login, display_name in _GROUPS.items()
    ],
    "dir_entries": [
        *((dn, {"objectClass": ["top", "organizationalUnit"]}) for dn in _OUS),
        *(
            make_user_entry(cn, login, userAccountControl=["512"])
            for cn, login in _ACCOUNTS.items()
        ),
        *(group(login, display_name) for login, display_name in _GROUPS.items()),
    ],
    "group_members": [
        (group_dn("deptA"), None),
        (group_dn("deptB"), user_dn("Orlova Anna Olegovna")),
        (group_dn("manual"), user_dn("Plato")),
        (group_dn("postX"), user_dn("Ivanov Ivan Petrovich")),
        (group_dn("postX"), user_dn("Orlova Anna Olegovna")),
    ],
}
