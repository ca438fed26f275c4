"""Compare the generic operators with Python reference implementations on random data with one hot key."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, product

import numpy as np
import pytest
from pyspark.sql.functions import array, col, desc, explode, floor, lit, pmod, xxhash64

from shoptrail.analytics.orders import get_co_purchased_products
from shoptrail.operators import graphs, itemsets, overlaps
from shoptrail.operators.gaps import split_at_gaps
from shoptrail.operators.graphs import (
    absorption_probabilities,
    connected_components,
    page_rank,
)
from shoptrail.operators.itemsets import frequent_itemsets
from shoptrail.operators.joins import lookup_join, tiled_join
from shoptrail.operators.ordered import (
    running_total,
    with_latest_event,
    with_neighbours,
)
from shoptrail.operators.ranking import number_rows, rank_by_count
from shoptrail.operators.sequences import frequent_patterns, steps_reached
from tests.support import (
    make_action,
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    work_done,
)


@pytest.fixture
def rng():
    return random.Random(11)


def random_skewed_key(rng):
    return 0 if rng.random() < 0.4 else rng.randrange(1, 25)


def bucket_by_ten(column):
    return floor(col(column) / 10)


def group_by_key(rows):
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(tuple(values))
    return groups


@pytest.mark.parametrize(("before", "after"), [(0, 1), (2, 0), (1, 1), (2, 3)])
def test_with_neighbours_handles_bucket_boundaries_and_duplicates(
    spark, rng, before, after
):
    row_counts = {
        (random_skewed_key(rng), rng.randrange(200), rng.randrange(3)): rng.choice(
            [1, 1, 1, 2, 9]
        )
        for _ in range(400)
    }
    expected = Counter(
        {
            (None, 5, 1, *[None] * (before + after)): 3,
            (0, None, 1, *[None] * (before + after)): 2,
        }
    )
    for key, rows in group_by_key(Counter(row_counts).elements()).items():
        rows.sort()
        values = dict(enumerate(value for _, value in rows))
        offsets = [*range(-1, -before - 1, -1), *range(1, after + 1)]
        expected.update(
            (key, *row, *[values.get(index + offset) for offset in offsets])
            for index, row in enumerate(rows)
        )
    rows = [(*row, weight) for row, weight in row_counts.items()] + [
        (None, 5, 1, 3),
        (0, None, 1, 2),
    ]

    df = make_df(spark, rows, "key int, time int, value int, weight bigint")
    result_df = with_neighbours(
        df, ["key"], ["time", "value"], bucket_by_ten("time"), ["value"], before, after
    )

    group_cols = [name for name in result_df.columns if name != "weight"]
    assert_same_rows(
        result_df.groupBy(*group_cols).sum("weight"),
        [(*row, n) for row, n in expected.items()],
    )


def test_running_total_accumulates_across_buckets(spark, rng):
    values = {
        (random_skewed_key(rng), rng.randrange(-100, 100)): rng.randint(-5, 5)
        for _ in range(300)
    }
    rows = sorted((*key_and_time, value) for key_and_time, value in values.items())
    expected = [
        (key, *row, total)
        for key, group in group_by_key(rows).items()
        for row, total in zip(group, accumulate(value for _, value in group))
    ]
    df = make_df(spark, rows, "key int, time int, value int")
    assert_same_rows(
        running_total(
            df, ["key"], ["time"], bucket_by_ten("time"), col("value"), "total"
        ),
        expected,
    )


@pytest.mark.parametrize("inclusive", [True, False])
def test_with_latest_event_searches_all_earlier_buckets(spark, rng, inclusive):
    events = {(random_skewed_key(rng), rng.randrange(150)) for _ in range(80)}
    rows = [(random_skewed_key(rng), rng.randrange(150)) for _ in range(300)] + sorted(
        events
    )[:20]
    expected = [
        (
            key,
            time,
            max(
                (
                    event_time
                    for event_key, event_time in events
                    if event_key == key and event_time < time + inclusive
                ),
                default=None,
            ),
        )
        for key, time in rows
    ]
    input_dfs = [make_df(spark, data, "key int, time int") for data in (rows, events)]
    result_df = with_latest_event(
        *input_dfs, ["key"], "time", bucket_by_ten("time"), inclusive
    )
    assert_same_rows(result_df.select("key", "time", "event.time"), expected)


def test_split_at_gaps_merges_intervals_within_gap_threshold(spark, rng):
    starts = [(random_skewed_key(rng), rng.randrange(-500, 1500)) for _ in range(400)]
    intervals = [
        (key, start, start + rng.choice([0, 0, 0, 35]), rng.choice([None, "a", "b"]), 2)
        for key, start in starts
    ]
    expected = []
    for key, group in group_by_key(intervals).items():
        sessions = []
        for start, end, member, weight in sorted(
            group, key=lambda interval: interval[0]
        ):
            if not sessions or start - sessions[-1][1] > 10:
                sessions.append([start, end, Counter()])
            sessions[-1][1] = max(sessions[-1][1], end)
            sessions[-1][2][member] += weight
        for session_number, (start, end, weights) in enumerate(sessions, start=1):
            expected += [
                (key, session_number, start, end, *entry) for entry in weights.items()
            ]
    df = make_df(
        spark, intervals, "key int, first int, last int, member string, weight int"
    )
    assert_same_rows(split_at_gaps(df, "key", "member", gap=10), expected)


def test_rank_by_count_handles_ties_and_null_group_keys(spark):
    counts_df = make_df(
        spark,
        [(None, 5), (None, 5), (None, 2), ("a", 1), ("a", 3)],
        "area string, n int",
    )
    expected = [
        (None, 5, 1, 12),
        (None, 5, 1, 12),
        (None, 2, 3, 12),
        ("a", 3, 1, 4),
        ("a", 1, 2, 4),
    ]
    assert_same_rows(rank_by_count(counts_df, "n", ["area"]), expected)


def test_rows_are_numbered_across_partitions(spark):
    no_coalesce_spark = spark.newSession()
    no_coalesce_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = number_rows(no_coalesce_spark.range(500), [desc("id")], "place")
    assert_same_rows(numbered_df, [(value, 500 - value) for value in range(500)])


def test_tiled_join_emits_each_matching_pair_once(spark, rng):
    keys = [random_skewed_key(rng) for _ in range(120)]
    df = make_df(
        spark,
        [(key, row_id, keys.count(key)) for row_id, key in enumerate(keys)],
        "key int, a int, size int",
    )
    result_df = tiled_join(
        df, df.withColumnRenamed("a", "b"), "key", "size", split_by="a", tile_rows=4
    )
    expected = [
        (keys[a], a, b)
        for a, b in product(range(len(keys)), repeat=2)
        if keys[a] == keys[b]
    ]
    assert_same_rows(result_df, expected)


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        lookup_join(
            make_df(spark, [(1,)], "key int"),
            make_df(spark, [(1,)], "key bigint"),
            "key",
        )


def find_connected_components(edges):
    components = []
    for edge in edges:
        overlapping = [component for component in components if component & set(edge)]
        components = [
            component for component in components if component not in overlapping
        ] + [set(edge).union(*overlapping)]
    return [
        (node, min(component))
        for component in components
        if len(component) > 1
        for node in component
    ]


def test_connected_components_handles_long_paths(spark, rng):
    path = rng.sample(range(1000, 2000), 150)
    edges = [
        *zip(path, path[1:]),
        *[(node, node + 1) for node in range(500, 560)],
        (900, 900),
    ]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    assert_same_rows(
        connected_components(make_df(spark, edges, "source int, target int")),
        find_connected_components(edges),
    )


@pytest.mark.parametrize("dead_ends", [True, False])
def test_page_rank_matches_power_iteration(spark, rng, monkeypatch, dead_ends):
    monkeypatch.setattr(graphs, "_EDGES_PER_TILE", 2)
    weights = {
        (rng.randrange(20), rng.randrange(5, 25)): rng.randint(1, 9) for _ in range(70)
    }
    if not dead_ends:
        weights |= {(node, 0): 1 for node in range(25)}
    nodes = sorted({node for edge in weights for node in edge})
    matrix = np.array(
        [[weights.get((source, target), 0.0) for target in nodes] for source in nodes]
    )
    matrix[matrix.sum(axis=1) == 0] = 1
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(7):
        scores = 0.15 / len(nodes) + 0.85 * scores @ (
            matrix / matrix.sum(axis=1, keepdims=True)
        )
    edges_df = make_df(
        spark,
        [(*edge, weight) for edge, weight in weights.items()],
        "source int, target int, weight int",
    )
    assert_same_rows(page_rank(edges_df, iterations=7), zip(nodes, scores.tolist()))


def test_absorption_probabilities_match_closed_form_solution(spark):
    states_df = make_df(
        spark, [(1, 0.0), (2, 0.5), (3, 0.0), (4, 2.0**-30)], "node int, direct double"
    )
    transitions = [
        (1, 2, 0.1),
        (2, 1, 0.1),
        (1, 3, 0.5),
        (3, 3, 0.1),
        (4, 4, 1 - 2.0**-30),
    ]
    transitions_df = make_df(spark, transitions, "source int, target int, share double")
    probabilities = dict(absorption_probabilities(states_df, transitions_df).collect())
    assert probabilities == pytest.approx(
        {1: 0.05 / 0.99, 2: 0.5 / 0.99, 3: 0, 4: 1}, abs=1e-11
    )
    assert probabilities[3] == 0


@pytest.mark.parametrize("size", [120, 2_000])
def test_absorption_probabilities_match_linear_solver(spark, rng, size):
    transition_matrix = np.zeros((size, size))
    direct_probabilities = np.array([rng.choice([0, 0, 0.05]) for _ in range(size)])
    for source in range(size):
        transition_matrix[source, rng.sample(range(size), 3)] = [0.4, 0.2, 0.1]
    states_df = make_df(
        spark, enumerate(direct_probabilities), "node int, direct double"
    )
    transitions = [
        (*edge, transition_matrix[edge]) for edge in zip(*transition_matrix.nonzero())
    ]
    transitions_df = make_df(spark, transitions, "source int, target int, share double")
    actual = [
        probability
        for _, probability in collect_sorted_rows(
            absorption_probabilities(states_df, transitions_df)
        )
    ]
    assert actual == pytest.approx(
        np.linalg.solve(np.eye(size) - transition_matrix, direct_probabilities),
        abs=1e-11,
    )


@pytest.mark.parametrize("giant_above", [1_000, 20])
def test_frequent_itemsets_fully_counts_large_and_duplicate_baskets(
    spark, rng, monkeypatch, giant_above
):
    monkeypatch.setattr(itemsets, "_GIANT_ITEMS", giant_above)
    baskets = Counter(
        tuple(sorted(rng.sample(range(12), rng.randint(1, 6)))) for _ in range(80)
    )
    baskets.update(
        [tuple(range(70)), tuple(range(0, 90, 2)), tuple(range(0, 90, 3))]
        + [(80, 81, 82, 83)] * 3
    )
    baskets_df = make_df(
        spark,
        [(list(items), weight) for items, weight in baskets.items()],
        "items array<int>, weight int",
    )
    for size, itemsets_df in enumerate(
        frequent_itemsets(baskets_df, min_count=3, max_size=3), start=1
    ):
        counts = Counter(
            subset
            for items in baskets.elements()
            for subset in combinations(items, size)
        )
        assert_same_rows(
            itemsets_df,
            [(list(subset), count) for subset, count in counts.items() if count >= 3],
        )


def count_matched_steps(events, pattern):
    last_match_time = -1
    for step, expected_item in enumerate(pattern):
        last_match_time = min(
            (
                time
                for time, item in events
                if item == expected_item and time > last_match_time
            ),
            default=None,
        )
        if last_match_time is None:
            return step
    return len(pattern)


@pytest.fixture
def events(rng):
    return [
        (random_skewed_key(rng), rng.randrange(40), rng.choice([1, 1, 2, 2, 3, 4]))
        for _ in range(400)
    ] + [(99, 1, 9)]


def test_steps_reached_requires_strictly_increasing_timestamps(spark, events):
    pattern = [1, 2, 1, 1, 3]
    result_df = steps_reached(
        make_df(spark, events, "sequence int, time int, item int"),
        pattern,
        bucket_by_ten("time"),
    )
    expected = [
        (key, count_matched_steps(group, pattern))
        for key, group in group_by_key(events).items()
        if key != 99
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("shorten_above", [0, 10, 1_000])
def test_sequence_compaction_preserves_frequent_patterns(spark, events, shorten_above):
    sequences = group_by_key(events).values()
    patterns = [
        list(pattern)
        for length in range(1, 5)
        for pattern in product([1, 2, 3, 4, 9], repeat=length)
    ]
    counts = [
        sum(
            count_matched_steps(sequence, pattern) == len(pattern)
            for sequence in sequences
        )
        for pattern in patterns
    ]
    expected = [
        (p, n, n / len(sequences))
        for p, n in zip(patterns, counts)
        if n * 10 >= len(sequences)
    ]
    events_df = make_df(spark, events, "sequence int, time int, item int")
    assert_same_rows(frequent_patterns(events_df, 0.1, shorten_above), expected)


def make_membership_df(spark, sets):
    rows = [
        (set_id, element)
        for set_id, elements in enumerate(sets)
        for element in elements
    ]
    return make_df(spark, rows, "owner int, element int")


@pytest.mark.parametrize(("minimum", "min_size"), [(0.5, 5), (0.3, 1), (1.0, 1)])
def test_find_similar_sets_matches_brute_force_jaccard(
    spark, rng, monkeypatch, minimum, min_size
):
    monkeypatch.setattr(overlaps, "_SMALL_SET", 10)
    monkeypatch.setattr(overlaps, "_ELEMENTS_PER_TASK", 8)
    sets = [{0, *rng.sample(range(18), rng.randint(0, 12))} for _ in range(70)] + [
        {50},
        {50},
    ]
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if min(len(sets[a]), len(sets[b])) >= min_size
    ]
    result_df = overlaps.find_similar_sets(
        make_membership_df(spark, sets), minimum, min_size
    )
    assert_same_rows(result_df, [pair for pair in expected if pair[3] >= minimum])


@pytest.mark.parametrize("min_shared", [1, 3])
@pytest.mark.parametrize("small_up_to", [0, 3, 48])
def test_overlap_edges_preserve_connected_components(
    spark, rng, monkeypatch, min_shared, small_up_to
):
    monkeypatch.setattr(overlaps, "_SMALL_SET", small_up_to)
    hot_element_sets = [
        set(rng.sample([-1, -2, -3], min_shared - 1)) for _ in range(150)
    ]
    sets = [
        hot_elements | set(rng.sample(range(2000 // min_shared), 3))
        for hot_elements in hot_element_sets
    ]
    all_edges = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if len(sets[a] & sets[b]) >= min_shared
    ]
    actual = collect_sorted_rows(
        overlaps.build_overlap_edges(make_membership_df(spark, sets), min_shared)
    )
    assert {tuple(sorted(edge)) for edge in actual} <= set(all_edges)
    assert sorted(find_connected_components(actual)) == sorted(
        find_connected_components(all_edges)
    )


def test_overlap_edge_count_is_linear_for_identical_sets(spark):
    memberships_df = (
        spark.range(10_000)
        .select("id", explode(lit([1, 2, 3])))
        .toDF("owner", "element")
    )
    assert overlaps.build_overlap_edges(memberships_df, 3).count() == 9_999


def test_overlap_shuffle_scales_linearly_with_hot_elements(spark):
    def count_shuffled_rows(num_sets):
        elements = explode(
            array(*[pmod(xxhash64("id", lit(i)), lit(400)) for i in range(6)])
        )
        memberships_df = (
            spark.range(num_sets)
            .select("id", elements)
            .toDF("owner", "element")
            .distinct()
        )
        with work_done(spark) as metrics:
            overlaps.build_overlap_edges(memberships_df, 3).count()
        return metrics["shuffled"]

    assert count_shuffled_rows(20_000) < 2.5 * count_shuffled_rows(10_000)


def test_duplicate_large_order_does_not_cause_pair_explosion(spark):
    large_order = ",".join(f"p{i:04}" for i in range(3_000))
    orders = [
        make_action(order_product_ids=ids)
        for ids in (large_order, large_order, "p2000,p2999")
    ]
    with work_done(spark) as metrics:
        actual = collect_sorted_rows(
            get_co_purchased_products(make_df(spark, orders, "user_visit_action"))
        )
    assert len(actual) == 15_000 and metrics["shuffled"] < 200_000
    assert [row[1:3] for row in actual[-5:]] == [
        ("p0000", 2),
        ("p0001", 2),
        ("p0002", 2),
        ("p0003", 2),
        ("p2000", 3),
    ]
