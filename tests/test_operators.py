import datetime
import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    force_large_input_paths,
    assert_same_rows,
    collect_rows,
    settings,
    collect_sorted_tuples,
)
from wardlake.datasets import PATIENTS, VARIANTS
from wardlake.operators.cleaning import clean_values, conform_to_schema
from wardlake.operators.components import connected_components
from wardlake.operators.frequencies import (
    FrequencyMetric,
    most_frequent,
    count_where,
    compute_frequencies,
)
from wardlake.operators.joins import join_lookup, join_aggregates, semi_join, anti_join
from wardlake.operators.near_matches import find_one_edit_pairs
from wardlake.operators.quantiles import exact_quantiles
from wardlake.operators.repeats import select_with_fingerprint, deduplicate_with_counts
from wardlake.operators.sampling import sample_per_group
from wardlake.operators.schema import standardize_columns
from wardlake.operators.summaries import describe, histogram
from wardlake.operators.trimming import trim_outliers
from wardlake.sources.records import read_deduplicated
from wardlake.storage.scratch import materialize

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def frame(spark):
    """Return a factory for materialized DataFrames, which have size statistics like real input."""
    return lambda rows, schema: materialize(spark.createDataFrame(list(rows), schema))


def test_cleaning_is_idempotent(spark, awkward_dir):
    cleaned = read_deduplicated(spark, awkward_dir, VARIANTS)
    assert_same_rows(clean_values(cleaned).distinct(), collect_rows(cleaned))


def test_nested_columns_are_flattened_at_any_depth(spark):
    nested = spark.sql(
        "SELECT STRUCT(STRUCT(1 AS `Zip-Code`) AS Home) AS ` A.b`, 'p' AS Patient"
    )
    assert collect_rows(standardize_columns(nested)) == [
        {"a_b_home_zip_code": 1, "patient_id": "p"}
    ]


def test_column_name_collision_raises(spark):
    with pytest.raises(ValueError, match="patient_id"):
        standardize_columns(spark.sql("SELECT 1 AS patient, 2 AS `Patient ID`"))


def test_aliases_are_resolved_row_by_row(frame):
    lineage = ("f", datetime.datetime(2025, 1, 2))
    raw_df = frame(
        [("Ek", "Oak", "01/02/1980", *lineage), ("NA", "Oak", "junk", *lineage)],
        "last_name string, surname string, dob string, "
        "source_file string, received_at timestamp_ntz",
    )
    patients = conform_to_schema(clean_values(raw_df), PATIENTS).select(
        "last_name", "date_of_birth", "sex"
    )
    assert collect_sorted_tuples(patients) == [
        ("Ek", datetime.date(1980, 1, 2), None),
        ("Oak", None, None),
    ]


def test_quantiles_match_numpy(spark, frame, any_size):
    rng = random.Random(1)
    groups = {
        "spread": [rng.gauss(0, 1e3) for _ in range(3001)],
        "one hot value": [5.0] * 900 + [rng.uniform(0, 10) for _ in range(1100)],
        "pair": [1.0, 2.0],
        None: [3.0],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    probabilities = {"low": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "high": 1.0}
    expected = [
        {"g": name, "value_count": len(values)}
        | {column: float(np.quantile(values, p)) for column, p in probabilities.items()}
        for name, values in groups.items()
    ]
    df = frame([*rows, ("pair", None), ("no values", None)], "g string, v double")
    with settings(spark, NO_COALESCING):
        assert_same_rows(exact_quantiles(df, "v", ["g"], probabilities), expected)


def test_describe_returns_null_stats_for_group_without_values(frame, any_size):
    df = frame(
        [("a", 1), ("a", 1), ("a", 4), ("a", None), ("b", None)], "g string, v int"
    )
    median = {"median": 0.5}
    assert collect_sorted_tuples(describe(df, "v", ["g"], median)) == [
        ("a", 3, 2.0, 1.0, 4.0, 1.0),
        ("b", 0, None, None, None, None),
    ]
    assert collect_sorted_tuples(describe(df, "v", [], median)) == [
        (3, 2.0, 1.0, 4.0, 1.0)
    ]
    assert collect_sorted_tuples(describe(df.limit(0), "v", [], median)) == [
        (0, None, None, None, None)
    ]


def test_join_lookup_returns_each_input_row_once(frame, any_size):
    keys = (
        ["hot"] * 300 + [None] * 100 + ["cold", "unmatched"] + ["hot, unmatched"] * 50
    )
    labels = {"hot": 1, None: 2, "cold": 3, "unused": 4}
    df = frame(enumerate(keys), "n int, key string")
    joined = join_lookup(df, frame(labels.items(), "key string, label int"), ["key"])
    assert collect_sorted_tuples(joined) == [
        (n, key, labels.get(key)) for n, key in enumerate(keys)
    ]


def test_semi_and_anti_joins_are_complementary(frame, any_size):
    keys = (
        ["hot"] * 300 + [None] * 100 + ["cold", "unmatched"] + ["hot, unmatched"] * 50
    )
    df = frame(enumerate(keys), "n int, key string")
    lookup_df = frame([("hot",), ("cold",), ("unused",)], "key string")
    matched_rows = [(n, key) for n, key in enumerate(keys) if key in ("hot", "cold")]
    assert collect_sorted_tuples(semi_join(df, lookup_df)) == matched_rows
    assert collect_sorted_tuples(anti_join(df, lookup_df)) == sorted(
        set(enumerate(keys)) - set(matched_rows)
    )


def test_join_aggregates_does_not_match_null_keys(frame, any_size):
    keys = ["hot"] * 300 + [None] * 100 + ["cold"]
    df = frame(enumerate(keys), "n int, key string")
    aggregates = [
        df.groupBy("key").count(),
        df.filter("n < 350").groupBy("key").max("n"),
    ]
    expected_by_key = {"hot": (300, 299), None: (None, None), "cold": (1, None)}
    joined = join_aggregates(df, aggregates, ["key"]).drop("key")
    assert collect_sorted_tuples(joined) == [
        (n, *expected_by_key[key]) for n, key in enumerate(keys)
    ]


@pytest.mark.parametrize("kept", [["a"], ["a", "b", "c"], ["a", "b", "c", "x", "y"]])
def test_fingerprint_deduplication_matches_full_row_deduplication(frame, kept):
    strings = [None, "", "p", "q", "pq"]
    numbers = [None, 0.0, -0.0, 1.0]
    rows = [*itertools.product(strings, strings, strings, numbers, numbers)] * 2
    df = frame(rows, "a string, b string, c string, x double, y double")
    expected = Counter(
        (*row[: len(kept)], count) for row, count in Counter(rows).items()
    )
    assert (
        Counter(
            collect_sorted_tuples(
                deduplicate_with_counts(select_with_fingerprint(df, kept))
            )
        )
        == expected
    )


def test_skewed_key_is_distributed_across_partitions(spark, frame):
    df = frame(((n, "hot") for n in range(1000)), "n int, key string")
    with force_large_input_paths(spark), settings(spark, NO_COALESCING):
        joined = join_lookup(df, frame([("hot", 1)], "key string, label int"), ["key"])
        partition_sizes = Counter(
            row[0] for row in joined.select(F.spark_partition_id()).collect()
        )
    assert sum(partition_sizes.values()) == 1000
    assert max(partition_sizes.values()) < 300


def test_computes_frequencies_per_group(frame):
    df = frame(
        [("f", c) for c in [*"bacc", None]] + [("g", None)], "g string, c string"
    )
    metrics = {
        "top": FrequencyMetric("c", top=2),
        "with_a": count_where(F.col("c") == "a"),
    }
    assert collect_sorted_tuples(compute_frequencies(df, metrics, ["g"])) == [
        ("f", "top", "a", 1),
        ("f", "top", "c", 2),
        ("f", "with_a", "all", 1),
        ("g", "with_a", "all", 0),
    ]


def test_most_frequent_ignores_nulls(frame):
    df = frame([(1, None), (1, None), (1, "b"), (1, "B"), (2, None)], "g int, v string")
    result = most_frequent(df, "v", ["g"], {"rows": F.lit(True)})
    assert collect_sorted_tuples(result) == [(1, 4, "B", 1), (2, 1, None, 0)]


def test_histogram_assigns_boundary_values_to_upper_bin(frame):
    df = frame([(round(n * 0.1, 1),) for n in range(21)], "v double")
    assert [row[-1] for row in collect_sorted_tuples(histogram(df, "v"))] == [
        1
    ] * 19 + [2]


def test_histogram_widens_range_for_constant_column(frame):
    bins = collect_sorted_tuples(
        histogram(frame([(3.0,), (3.0,)], "v double"), "v", bins=2)
    )
    assert bins == [(1, 2.5, 3.0, 0), (2, 3.0, 3.5, 2)]


def test_trim_outliers_iterates_until_convergence(frame, any_size):
    groups = {"peeled": [*range(10), 15, 17, 1000], "calm": [1, 2, 3], "single": [4]}
    expected = []
    for name, values in groups.items():
        inliers = values
        for iteration in itertools.count():
            q1, q3 = np.quantile(inliers, [0.25, 0.75])
            low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
            if low <= min(inliers) and max(inliers) <= high:
                expected.append(
                    (
                        name,
                        iteration,
                        len(inliers),
                        len(values) - len(inliers),
                        low,
                        high,
                    )
                )
                break
            inliers = [value for value in inliers if low <= value <= high]
    df = frame(
        [(g, v) for g, values in groups.items() for v in values], "g string, v int"
    )
    assert max(row[1] for row in expected) > 1
    assert collect_sorted_tuples(trim_outliers(df, "v", ["g"])) == sorted(expected)


def test_connected_components_of_chain_star_and_cycle(frame):
    chain = random.Random(2).sample(range(200), 200)
    star = [(1500, leaf) for leaf in range(1000, 1300)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (3000, 3000)]
    edges = frame([*zip(chain, chain[1:]), *star, *cycle], "a int, b int")
    nodes_by_root = {
        0: range(1, 200),
        1000: [*range(1001, 1300), 1500],
        2000: [2001, 2002],
    }
    expected = sorted(
        (node, root) for root, nodes in nodes_by_root.items() for node in nodes
    )
    assert collect_sorted_tuples(connected_components(edges)) == expected


def test_connected_components_on_large_input_code_paths(spark, frame):
    edges = frame(
        [(99, neighbor) for neighbor in range(1, 40)] + [(39, 0)], "a int, b int"
    )
    with force_large_input_paths(spark):
        assert collect_sorted_tuples(connected_components(edges)) == [
            (n, 0) for n in [*range(1, 40), 99]
        ]


def one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer)))


def test_one_edit_pairs_match_brute_force(frame):
    words = [
        "".join(word)
        for n in range(1, 5)
        for word in itertools.product("aé😀", repeat=n)
    ]
    words += ["x" * 500 + "y", "x" * 501, "x" * 499]
    df = frame(
        [(1, word) for word in words * 2] + [(2, "ab")], "block int, word string"
    )
    pairs = itertools.combinations(sorted(words), 2)
    expected = [(1, *pair) for pair in pairs if one_edit_apart(*pair)]
    assert collect_sorted_tuples(find_one_edit_pairs(df, ["block"], "word")) == expected


def test_samples_have_exact_size_and_are_independent_of_partitioning(frame, any_size):
    df = frame([("big", n) for n in range(5000)] + [("small", 1)], "g string, n int")
    sample = collect_sorted_tuples(sample_per_group(df, ["g"], ["n"], 100))
    assert Counter(row[:2] for row in set(sample)) == {
        ("big", 5000): 100,
        ("small", 1): 1,
    }
    assert (
        collect_sorted_tuples(sample_per_group(df.repartition(3), ["g"], ["n"], 100))
        == sample
    )
    assert (
        collect_sorted_tuples(sample_per_group(df, ["g"], ["n"], 100, seed=1)) != sample
    )
