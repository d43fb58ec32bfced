"""Guest identity resolution: group guest records that belong to one person.

Records are linked through shared normalised passports and emails, and a
person is a connected group of links. Each identifier that several guests
share ties them to the smallest of their ids (star edges, never all pairs), so
one shared by a third of all guests costs one aggregate. Identifiers of a
single guest link nothing and leave before the components are sought.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.plans.components import connected_components


def guest_identifiers(guests: DataFrame) -> DataFrame:
    """``(guest_id, ident)`` edges from normalised passports and emails; empty values link nothing."""
    passport = F.upper(F.regexp_replace("passport_number", r"\s+", ""))
    email = F.lower(F.trim("email"))
    edges = guests.select(
        "guest_id",
        F.explode(F.array(F.concat(F.lit("p:"), passport), F.concat(F.lit("e:"), email))).alias("ident"),
    )
    return edges.where(F.col("ident").isNotNull() & ~F.col("ident").isin("p:", "e:")).distinct()


def guest_identity_resolution(guests: DataFrame) -> DataFrame:
    """One row per guest: ``guest_id``, ``person_id`` (smallest id in its group), ``group_size``."""
    identifiers = guest_identifiers(guests)
    shared = identifiers.groupBy("ident").agg(
        F.min("guest_id").alias("first_guest"), F.count(F.lit(1)).alias("holders")).where("holders > 1")
    persons = connected_components(identifiers.join(shared, "ident"), "guest_id", "first_guest")
    labels = guests.select("guest_id").join(persons, F.col("guest_id") == F.col("node"), "left").select(
        "guest_id", F.coalesce("component", "guest_id").alias("person_id"))
    sizes = labels.distinct().groupBy("person_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "person_id").select("guest_id", "person_id", "group_size")


GUEST_IDENTITY_RESOLUTION_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT guest_id, ident FROM (
    SELECT guest_id, 'p:' || upper(regexp_replace(passport_number, '\\s+', '', 'g')) AS ident FROM guests
    UNION ALL SELECT guest_id, 'e:' || lower(trim(email)) FROM guests) WHERE ident IS NOT NULL AND ident NOT IN ('p:', 'e:')),
reach(a, b) AS (
  SELECT guest_id, guest_id FROM guests
  UNION
  SELECT r.a, e2.guest_id FROM reach r JOIN e e1 ON e1.guest_id = r.b JOIN e e2 ON e2.ident = e1.ident),
g AS (SELECT a, min(b) AS person_id, count(DISTINCT b) AS n FROM reach GROUP BY a)
SELECT a AS guest_id, person_id, n::BIGINT AS group_size FROM g
"""
