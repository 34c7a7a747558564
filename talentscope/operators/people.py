"""Which applications come from the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import trim_whitespace
from ..functions.validation import email_address
from ..session import cut_lineage
from .common import distinct_applications
from .graphs import connected_groups


def resolve_applicants(applications: DataFrame, key: str = "application_id") -> DataFrame:
    """``key, applicant_id, applications``: the smallest id among all
    applications of the same person, and how many there are.

    The same valid e-mail address links two applications, and so do the same
    name and mobile number together. Each application is linked to the smallest
    id that shares its address or name and number, so links never outnumber
    applications twofold, however often a value occurs.
    """
    name = F.lower(trim_whitespace("full_name"))
    known = (name != "") & (F.col("mobile") != "")
    apps = cut_lineage(distinct_applications(applications, ["emails", "full_name", "mobile"], key)
                       .select(key, F.array_compact(F.array(
                           F.struct(F.lit("email").alias("kind"), email_address("emails").alias("value"),
                                    F.lit("").alias("number")),
                           F.when(known, F.struct(F.lit("name").alias("kind"), name.alias("value"),
                                                  F.col("mobile").alias("number"))))).alias("traits")))
    traits = apps.select(key, F.inline("traits")).where(F.col("value").isNotNull())
    firsts = cut_lineage(traits.groupBy("kind", "value", "number").agg(F.min(key).alias("first"),
                                                                      F.count("*").alias("n"))
                         .where(F.col("n") > 1).drop("n"))
    links = traits.join(firsts, ["kind", "value", "number"]).select(key, "first")
    people = connected_groups(links, key, "first").withColumnRenamed("node", key)
    placed = cut_lineage(apps.select(key).join(people, key, "left").select(
        key, F.coalesce("group", key).alias("applicant_id")))
    sizes = placed.groupBy("applicant_id").agg(F.count("*").alias("applications"))
    return placed.join(sizes, "applicant_id").select(key, "applicant_id", "applications")
