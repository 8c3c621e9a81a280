"""Identity resolution: group devices linked by logins into persons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import empty_to_null, non_empty
from footfall.operators.events import context_field
from footfall.operators.graphs import connected_components
from footfall.operators.skew import salted_join
from footfall.storage.scratch import materialize, temporary_tables


def resolve_identities(envelopes: DataFrame) -> DataFrame:
    """Map each visitor to a ``person_id``, the smallest linked visitor id, with linked id counts.

    Each of a user's devices is linked to the user's smallest visitor id rather than pairwise.
    """
    ids = envelopes.select(
        context_field("visitor_id"),
        empty_to_null(context_field("user_id")).alias("user_id"),
    )
    with temporary_tables(envelopes.sparkSession) as save_temp:
        id_pairs = save_temp(ids.filter(non_empty("visitor_id")).distinct())
        logins = id_pairs.filter(F.col("user_id").isNotNull())
        anchor = F.min("visitor_id").alias("anchor")
        device_count = F.count("*").alias("devices")
        anchors = save_temp(logins.groupBy("user_id").agg(anchor, device_count))
        anchored_logins = salted_join(
            logins, anchors, ["user_id"], "devices", ["visitor_id"]
        )
        edges = anchored_logins.select("visitor_id", "anchor").toDF("a", "b")
        components = connected_components(edges).withColumnRenamed("node", "visitor_id")
        members = id_pairs.join(components, "visitor_id", "left").withColumn(
            "component", F.coalesce("component", "visitor_id")
        )
        persons = members.groupBy("component").agg(
            F.min("visitor_id").alias("person_id"),
            F.count_distinct("visitor_id").alias("visitors"),
            F.count_distinct("user_id").alias("users"),
        )
        visitors = members.select("visitor_id", "component").distinct()
        resolved = salted_join(
            visitors, save_temp(persons), ["component"], "visitors", ["visitor_id"]
        )
        return materialize(resolved.drop("component"), "persons")
