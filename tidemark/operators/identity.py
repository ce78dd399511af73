"""Joining the ids that different systems have for the same thing.

Records name ids, and attributes such as a web domain. Ids of one record belong together,
and so do ids whose records share an attribute, over any number of steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.graph import connected_components
from tidemark.session import stored


def identities(records: DataFrame) -> DataFrame:
    """``id, identity_id, identity_size`` for every id of ``records``.

    ``records`` has ``ids`` and ``attributes``, both arrays of texts that may hold NULLs; a
    record without ids links nothing. An identity is called after its smallest id.

    Every record is a star: its first id is linked with its other ids and its attributes, so
    an attribute that many records share costs one link for each id, never one for each pair.
    """
    named = records.select(F.array_compact("ids").alias("ids"), F.array_compact("attributes").alias("attributes")).filter(F.size("ids") > 0)
    # A letter in front tells ids from attributes with the same text.
    ends = F.concat(F.transform("ids", lambda x: F.concat(F.lit("i"), x)), F.transform("attributes", lambda x: F.concat(F.lit("a"), x)))
    links = stored(named.select(ends.alias("_ends")).select(F.col("_ends")[0].alias("a"), F.explode("_ends").alias("b")).distinct())
    # Numbers are written before they are used: numbering again could give others.
    nodes = stored(links.select(F.col("b").alias("name")).distinct().withColumn("id", F.monotonically_increasing_id()))
    edges = links.join(nodes.toDF("a", "src"), "a").join(nodes.toDF("b", "dst"), "b").select("src", "dst")
    groups = connected_components(edges, nodes.select("id")).select("id", "component_id")
    members = stored(groups.join(nodes.filter(F.startswith("name", F.lit("i"))), "id").select("component_id", F.substring("name", 2, 2**31 - 1).alias("id")))
    named_groups = members.groupBy("component_id").agg(F.min("id").alias("identity_id"), F.count(F.lit(1)).alias("identity_size"))
    return members.join(named_groups, "component_id").select("id", "identity_id", "identity_size")
