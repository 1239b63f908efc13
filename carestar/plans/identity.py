"""Linking patient ids that are likely the same person.

Ids are linked through shared match keys: (first name, last name, birth
date) or (last name, birth date, postal code). Instead of forming every pair
of ids that share a key (quadratic in a popular key), ids and keys form a
bipartite graph and connected components are found by iterative minimum-label
propagation: each key takes the smallest label of its ids, each id the
smallest label of its keys, until nothing changes. Every step is a grouped
minimum (partially aggregated before the shuffle), and each round's labels
are checkpointed to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from carestar.functions.text import strip_any_space
from carestar.session import ensure_checkpoint_dir


def match_keys(silver_patients: DataFrame) -> DataFrame:
    """Distinct (patient_id, key) edges; a key is NULL-free by construction."""
    first = F.lower(strip_any_space("first_name"))
    last = F.lower(strip_any_space("last_name"))
    zip_ = F.trim(F.col("zip"))
    dob = F.col("dob").cast("string")
    by_name = F.when(first.isNotNull() & last.isNotNull() & dob.isNotNull(),
                     F.to_json(F.struct(F.lit("name").alias("k"), first.alias("f"),
                                        last.alias("l"), dob.alias("d"))))
    by_zip = F.when(last.isNotNull() & dob.isNotNull() & zip_.isNotNull(),
                    F.to_json(F.struct(F.lit("zip").alias("k"), last.alias("l"),
                                       dob.alias("d"), zip_.alias("z"))))
    return (silver_patients.select("patient_id", F.explode(F.array(by_name, by_zip)).alias("key"))
            .where(F.col("key").isNotNull()).distinct())


def connected_components(edges: DataFrame, node: str, group: str,
                         rounds: list[int] | None = None) -> DataFrame:
    """(node, label) where label is the smallest node of its component, for
    every node that appears in ``edges``.

    Each round, every group takes the smallest label of its nodes and every
    node the smallest label of its groups; then every node jumps to its
    label's label (labels are nodes), which shortens long chains so the
    number of rounds grows with the logarithm of a component's diameter.
    Labels only ever decrease, so the loop ends. ``rounds``, when given,
    receives the number of rounds run.
    """
    ensure_checkpoint_dir(edges)
    edges = edges.checkpoint(eager=True)  # every round reads them twice
    labels = edges.select(node).distinct().withColumn("label", F.col(node))
    labels = labels.checkpoint(eager=True)
    n = 0
    while True:
        n += 1
        group_labels = (edges.join(labels, node).groupBy(group)
                        .agg(F.min("label").alias("_gl")))
        proposed = (edges.join(group_labels, group).groupBy(node)
                    .agg(F.min("_gl").alias("_nl")))
        stepped = (labels.join(proposed, node, "left")
                   .select(node, "label", F.least("label", F.coalesce("_nl", "label")).alias("_new")))
        parents = stepped.select(F.col(node).alias("_p"), F.col("_new").alias("_pl"))
        updated = (stepped.join(parents, stepped["_new"] == parents["_p"], "left")
                   .select(node, F.least("_new", F.coalesce("_pl", "_new")).alias("_next"), "label")
                   .select(node, F.col("_next").alias("label"),
                           (F.col("_next") < F.col("label")).alias("_moved")))
        updated = updated.checkpoint(eager=True)
        if updated.where("_moved").limit(1).count() == 0:
            if rounds is not None:
                rounds.append(n)
            return updated.select(node, "label")
        labels = updated.select(node, "label")


def patient_identity_clusters(silver_patients: DataFrame) -> DataFrame:
    """patient_id, cluster_id (smallest id of the cluster) and cluster_size,
    for clusters of two or more ids."""
    edges = match_keys(silver_patients)
    # A key that only one id has links nothing.
    shared = (edges.groupBy("key").agg(F.min("patient_id").alias("_a"), F.max("patient_id").alias("_b"))
              .where(F.col("_a") != F.col("_b")).select("key"))
    comps = connected_components(edges.join(shared, "key", "left_semi"), "patient_id", "key")
    sizes = comps.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comps.join(sizes, "label").where(F.col("cluster_size") >= 2)
            .select("patient_id", F.col("label").alias("cluster_id"), "cluster_size"))


def person_map(silver_patients: DataFrame) -> DataFrame:
    """The person_id of every patient_id: the smallest id of its cluster, or the id itself."""
    clusters = patient_identity_clusters(silver_patients).select("patient_id", "cluster_id")
    return (silver_patients.select("patient_id").distinct().join(clusters, "patient_id", "left")
            .select("patient_id", F.coalesce("cluster_id", "patient_id").alias("person_id")))


def golden_patients(silver_patients: DataFrame, persons: DataFrame, silver_encounters: DataFrame) -> DataFrame:
    """One best record per person of ``persons`` (see ``person_map``), with the stays of all their ids.

    Each column takes the value that landed last, ignoring NULL; of values
    that landed together the smallest wins.
    """
    def newest(column: str):
        stamped = F.struct((-F.unix_micros("received_at")).alias("age"), F.col(column).alias("value"))
        return F.min(F.when(F.col(column).isNotNull(), stamped))["value"].alias(column)

    best = (silver_patients.join(persons, "patient_id").groupBy("person_id")
            .agg(*[newest(c) for c in ("first_name", "last_name", "gender", "dob", "zip")]))
    ids = persons.groupBy("person_id").agg(F.count(F.lit(1)).alias("patient_ids"))
    # One row per stay and id first, so that re-billed stays are not joined again.
    stays = (silver_encounters.groupBy("patient_id", "encounter_id")
             .agg(F.min("admit_date").alias("_first"), F.max("admit_date").alias("_last"))
             .join(persons, "patient_id").groupBy("person_id")
             .agg(F.count_distinct("encounter_id").alias("_stays"), F.min("_first").alias("first_admit"),
                  F.max("_last").alias("last_admit")))
    return (ids.join(best, "person_id").join(stays, "person_id", "left")
            .select("person_id", "patient_ids", "first_name", "last_name", "gender", "dob", "zip",
                    F.coalesce("_stays", F.lit(0)).cast("long").alias("encounters"), "first_admit", "last_admit"))
