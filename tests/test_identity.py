"""Identity groups against a union-find over the same links."""

import os

from innkeep.operators.identity import guest_identity_resolution
from innkeep.sources.tables import load_tables


def _union_find(rows):
    parent = {g: g for g, _, _ in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for g, passport, email in rows:
        keys = []
        if passport is not None and "".join(passport.split()).upper():
            keys.append("p" + "".join(passport.split()).upper())
        if email is not None and email.strip().lower():
            keys.append("e" + email.strip().lower())
        for k in keys:
            if k in owner:
                a, b = find(owner[k]), find(g)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[k] = g
    groups = {}
    for g, _, _ in rows:
        groups.setdefault(find(g), []).append(g)
    return {g: (min(m), len(m)) for m in groups.values() for g in m}


def test_chained_links_form_one_person(spark):
    # Made-up passports and emails for the test.
    rows = [
        (1, None, None, "1234 567890", None, "A@x.org"),
        (2, None, None, "1234567890", None, None),
        (3, None, None, None, None, " a@x.org "),
        (4, None, None, "P1", None, "b@y.org"),
        (5, None, None, "p1", None, "B@Y.ORG"),
        (6, None, None, "", None, ""),
        (7, None, None, None, None, None),
        (8, None, None, " ", None, "c@z"),
    ]
    guests = spark.createDataFrame(rows, "guest_id bigint, first_name string, last_name string, "
                                         "passport_number string, phone string, email string")
    got = {r.guest_id: (r.person_id, r.group_size) for r in guest_identity_resolution(guests).collect()}
    assert got == _union_find([(r[0], r[3], r[5]) for r in rows])
    assert got[3] == (1, 3) and got[5] == (4, 2) and got[6] == (6, 1)


def test_matches_union_find_on_data(spark, data_dir):
    guests = load_tables(spark, os.path.join(data_dir, "sf0.01")).guests
    got = {r.guest_id: (r.person_id, r.group_size) for r in guest_identity_resolution(guests).collect()}
    rows = [(r.guest_id, r.passport_number, r.email) for r in guests.collect()]
    assert got == _union_find(rows)


def test_long_descending_chain_is_one_person(spark):
    # Made-up passports and emails: each guest shares one identifier with the next.
    n = 200
    rows = [(n - i, None, None, f"P{i // 2}", None, f"e{(i + 1) // 2}@x") for i in range(n)]
    guests = spark.createDataFrame(rows, "guest_id bigint, first_name string, last_name string, "
                                         "passport_number string, phone string, email string")
    got = guest_identity_resolution(guests).collect()
    assert len(got) == n and {(r.person_id, r.group_size) for r in got} == {(1, n)}
