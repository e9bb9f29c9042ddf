"""Businesses connected through shared phone numbers or websites.

Lines and contact values form a bipartite graph: an edge joins a listing id
to each phone or site it carries.  Connected components are found by
minimum-label propagation over that graph, alternating two grouped
aggregations (label of a contact value = smallest label of its ids; label
of an id = smallest label of its values), followed in each round by a
pointer jump (an id takes the label of the id its label names), which cuts
the number of rounds on long chains from their length to about its log.  No pair of ids is ever emitted:
a switchboard shared by a million lines is one value with a million edges,
aggregated map-side.  Each round's labels are written below the checkpoint
root, so lineage stays short and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_blank, remove_ws, strip_ws
from ..sources.tables import materialize


def contact_edges(keyed: DataFrame) -> DataFrame:
    """Distinct (id, value) edges: phones without whitespace, sites trimmed
    and lower-cased, each tagged with its kind so a phone never equals a site."""
    phones = [F.when(~is_blank(c), F.concat(F.lit("p:"), remove_ws(c))) for c in ["tel1", "tel2", "tel3", "tel4"]]
    sites = [F.when(~is_blank(c), F.concat(F.lit("w:"), F.lower(strip_ws(c)))) for c in ["web1", "web2", "web3", "web4"]]
    return (
        keyed.select("id", F.explode(F.array_compact(F.array(*phones, *sites))).alias("value"))
        .distinct()
    )


def linking_edges(edges: DataFrame) -> DataFrame:
    """The same links with the smallest id of each contact value in its place.

    Values of a single id link nothing and are left out, and the phones and
    sites of one business mostly become one edge."""
    hubs = edges.groupBy("value").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return edges.join(hubs, "value").select("id", F.col("hub").alias("value")).distinct()


def connected_clusters(keyed: DataFrame) -> DataFrame:
    """``id, cluster, size``: the smallest id of each id's component and the
    component's number of ids.  Ids without edges are clusters of one."""
    ids = keyed.select("id").distinct()
    edges = materialize(linking_edges(materialize(contact_edges(keyed), "contact-edges")), "cluster-edges")
    labels = materialize(ids.select("id", F.col("id").alias("label")), "cluster-labels")
    while True:
        value_labels = edges.join(labels, "id").groupBy("value").agg(F.min("label").alias("vlabel"))
        offered = edges.join(value_labels, "value").groupBy("id").agg(F.min("vlabel").alias("offer"))
        propagated = labels.join(offered, "id", "left").select(
            "id", "label", F.least("label", F.coalesce("offer", "label")).alias("_new")
        )
        # Pointer jump: the label of the id named by the new label.
        jump = labels.select(F.col("id").alias("_new"), F.col("label").alias("_jump"))
        updated = propagated.join(jump, "_new", "left").select(
            "id",
            F.least("_new", F.coalesce("_jump", "_new")).alias("label"),
            (F.least("_new", F.coalesce("_jump", "_new")) < F.col("label")).alias("_changed"),
        )
        updated = materialize(updated, "cluster-labels")
        labels = updated.select("id", "label")
        if updated.where("_changed").limit(1).count() == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("id", F.col("label").alias("cluster"), "size")
