"""Patient identity resolution: id crosswalks, fuzzy matching and identity clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.datasets import LINKED_DATASETS, PATIENTS, Dataset
from wardlake.operators.components import connected_components
from wardlake.operators.joins import join_lookup
from wardlake.operators.near_matches import find_one_edit_pairs
from wardlake.operators.schema import union_by_name
from wardlake.plans.patients import (
    select_most_complete_registrations,
    patient_ids,
    read_merged_patients,
    with_person_key,
)
from wardlake.session import map_concurrently
from wardlake.sources.records import (
    Records,
    read_deduplicated,
    read_standardized,
    union_datasets,
)
from wardlake.storage.lake import Lake
from wardlake.storage.scratch import materialize


def build_crosswalk(registrations: DataFrame) -> DataFrame:
    """Map each registered patient id to its `surviving_id` after merging.

    An id that survives for any person maps to itself. Any other id maps to the smallest surviving
    id among the people it was merged into.
    """
    registrations = materialize(registrations)
    survivors = select_most_complete_registrations(registrations).selectExpr(
        "person_key", "best.patient_id AS kept_id"
    )
    keyed_registrations = with_person_key(
        registrations.filter("patient_id IS NOT NULL")
    )
    return (
        join_lookup(
            keyed_registrations.select("person_key", "patient_id"),
            survivors,
            ["person_key"],
        )
        .groupBy("patient_id")
        .agg(
            F.expr("count_if(kept_id = patient_id) = 0 AS merged_away"),
            F.expr("min(kept_id) AS successor"),
            F.expr("count(*) AS registrations"),
        )
        .selectExpr(
            "patient_id",
            "IF(merged_away, successor, patient_id) AS surviving_id",
            "merged_away",
            "registrations",
        )
    )


def recover_records(lake: Lake, records: Records, crosswalk: DataFrame) -> DataFrame:
    """Publish records orphaned by a merge with their `surviving_id`, and return recovery counts.

    `records` may contain duplicates: only the few rows affected by a merge are deduplicated.
    """
    id_mapping = materialize(
        crosswalk.filter("merged_away AND surviving_id IS NOT NULL")
        .selectExpr(
            "explode(array(patient_id, surviving_id)) AS patient_id", "surviving_id"
        )
        .distinct()
    )

    def recover_dataset(dataset: Dataset) -> DataFrame:
        matched = join_lookup(records[dataset], id_mapping, ["patient_id"]).filter(
            "surviving_id IS NOT NULL"
        )
        matched = materialize(matched.distinct())
        recovered = matched.filter("patient_id != surviving_id")
        lake.table(f"refined/{dataset.name}_recovered").replace(recovered)
        return matched

    counts_by_id = (
        union_datasets(
            map_concurrently(lake.spark, records, recover_dataset),
            "surviving_id",
            "patient_id",
        )
        .groupBy("dataset", "surviving_id", "patient_id")
        .count()
    )
    return (
        counts_by_id.groupBy("dataset", "surviving_id")
        .agg(
            F.expr("sum(IF(patient_id != surviving_id, count, 0)) AS recovered_rows"),
            F.expr("count_if(patient_id != surviving_id) AS source_ids"),
            F.expr("sum(IF(patient_id = surviving_id, count, 0)) AS own_rows"),
        )
        .filter("recovered_rows > 0")
    )


def find_name_typos(patients: DataFrame) -> DataFrame:
    """Find id pairs with the same birth date, one matching name, and the other one edit apart."""
    blocking_keys = ["date_of_birth", "slip_in", "equal_name"]
    names = materialize(
        patients.dropna(
            subset=["patient_id", "first_name", "last_name", "date_of_birth"]
        )
        .selectExpr(
            "patient_id",
            "date_of_birth",
            """stack(2,
                'first_name', lower(last_name), lower(first_name),
                'last_name', lower(first_name), lower(last_name)
            ) AS (slip_in, equal_name, name)""",
        )
        .distinct()
    )
    matches = find_one_edit_pairs(names, blocking_keys, "name")
    for side in ("one", "other"):
        ids_by_name = names.withColumnsRenamed(
            {"name": side, "patient_id": f"{side}_id"}
        )
        matches = matches.join(ids_by_name, [*blocking_keys, side])
    return (
        matches.filter("one_id != other_id")
        .selectExpr(
            "least(one_id, other_id) AS patient_id_a",
            "greatest(one_id, other_id) AS patient_id_b",
            "date_of_birth",
        )
        .distinct()
    )


def cluster_identities(registrations: DataFrame) -> DataFrame:
    """Cluster transitively linked ids, and return each with its cluster's smallest id and size.

    Ids are linked if they share a match key: a person key, or a birth date and an email address.
    Each id is linked to the smallest id with the same key rather than pairwise, so a placeholder
    value shared by thousands of rows produces only one edge per row.
    """
    email_key_expr = "concat(STRING(date_of_birth), ' ', lower(contact_email))"
    match_keys = materialize(
        with_person_key(registrations.filter("patient_id IS NOT NULL"))
        .selectExpr(
            "patient_id", f"explode(array(person_key, {email_key_expr})) AS trait"
        )
        .filter("trait IS NOT NULL")
        .distinct()
    )
    hubs = match_keys.groupBy("trait").agg(
        F.expr("min(patient_id) AS hub"), F.expr("count(*) AS ids")
    )
    edges = join_lookup(match_keys, hubs.filter("ids > 1"), ["trait"]).filter(
        "patient_id != hub"
    )
    components = connected_components(edges.select("patient_id", "hub")).toDF(
        "patient_id", "cluster_id"
    )
    cluster_sizes = components.groupBy("cluster_id").agg(
        F.expr("count(*) + 1 AS cluster_size")
    )
    cluster_roots = cluster_sizes.withColumnRenamed("cluster_id", "patient_id")
    return (
        patient_ids(match_keys)
        .join(
            union_by_name(
                [join_lookup(components, cluster_sizes, ["cluster_id"]), cluster_roots]
            ),
            "patient_id",
            "left",
        )
        .withColumn("cluster_id", F.coalesce("cluster_id", "patient_id"))
        .fillna(1, ["cluster_size"])
    )


def patient_id_crosswalk(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the crosswalk from every registered patient id to its surviving id."""
    crosswalk = build_crosswalk(read_deduplicated(spark, data_dir, PATIENTS))
    return (
        Lake.at(spark, lake_dir)
        .table("refined/patient_id_crosswalk")
        .replace(crosswalk)
    )


def recover_merged_orphans(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Relink records orphaned by a patient merge, and count them per surviving patient."""
    crosswalk = build_crosswalk(read_deduplicated(spark, data_dir, PATIENTS))
    records = {
        dataset: read_standardized(spark, data_dir, dataset)
        for dataset in LINKED_DATASETS
    }
    return recover_records(Lake.at(spark, lake_dir), records, crosswalk)


def fuzzy_patient_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate patients missed due to a one-character name typo, without merging."""
    return find_name_typos(read_merged_patients(spark, data_dir))


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the ids that belong to the same person across surname and email address changes."""
    return cluster_identities(read_standardized(spark, data_dir, PATIENTS))


JOBS = (
    patient_id_crosswalk,
    recover_merged_orphans,
    fuzzy_patient_matches,
    patient_identity_clusters,
)
