"""Compare the generic operators with brute-force results on data with a hot key, ties and nulls."""

import random
import statistics
from collections import Counter
from datetime import timedelta
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lag, last, lead, row_number, struct

from martwright.operators import sequences
from martwright.operators.asof import asof_join, anti_join_within_interval
from martwright.operators.cooccurrence import find_frequent_pairs
from martwright.operators.graphs import connected_components, page_rank, shortest_paths
from martwright.operators.joins import anti_join, flag_matching, semi_join
from martwright.operators.quantiles import cumulative_distribution, median, percentile
from martwright.operators.spelling import find_fuzzy_matches
from tests.support import at, make_df, collect_rows, collect_values

pytestmark = pytest.mark.usefixtures("many_tasks")

KEYS = [1, 1, 1, 1, 2, 3, None]


@pytest.fixture
def chance():
    return random.Random(5)


def random_events(rng, count):
    start, hour = at("2022-03-12"), timedelta(hours=1)
    return [(rng.choice(KEYS), start + hour * rng.randrange(90)) for _ in range(count)]


def make_item_sets_df(spark, item_sets):
    return make_df(
        spark, "owner bigint, items array<bigint>", enumerate(map(sorted, item_sets))
    )


def test_existence_joins_ignore_duplicate_and_null_keys(spark):
    facts_df = make_df(spark, "n int, key int", [(1, 1), (2, 1), (3, 2), (4, None)])
    lookup_df = make_df(spark, "key int", [(1,), (1,), (None,)])
    assert collect_rows(semi_join(facts_df, lookup_df, "key")) == [(1, 1), (2, 1)]
    assert collect_rows(anti_join(facts_df, lookup_df, "key")) == [(3, 2), (4, None)]
    flagged_df = flag_matching(facts_df, lookup_df, "key", "found")
    assert collect_rows(flagged_df, "n", "found") == [
        (1, True),
        (2, True),
        (3, False),
        (4, False),
    ]


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_columns_match_native_window_functions(spark, chance, keys):
    values = [None] * 30 + [1, -2, 5]
    rows = [(chance.choice(KEYS), n or None, chance.choice(values)) for n in range(300)]
    df = make_df(spark, "key int, n int, value bigint", rows)
    value = col("value")
    result_df = sequences.with_running_columns(
        df,
        keys,
        ["n"],
        position=sequences.row_position(),
        so_far=sequences.running_total(value),
        rest=sequences.reverse_running_total(value),
        last=sequences.forward_fill(value),
        next=sequences.backward_fill(value),
        before=sequences.lag_struct("value"),
        after=sequences.lead_struct("value"),
    )
    window = Window.partitionBy(*keys).orderBy("n")
    forward_window = window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    expected_df = df.select(
        "*",
        row_number().over(window),
        F.sum(value).over(window),
        F.sum(value).over(forward_window),
        last(value, ignorenulls=True).over(window),
        first(value, ignorenulls=True).over(forward_window),
        lag(struct(value)).over(window),
        lead(struct(value)).over(window),
    )
    assert collect_rows(result_df) == collect_rows(expected_df)


@pytest.mark.parametrize("direction", ["backward", "forward", "nearest"])
def test_asof_join(spark, chance, direction):
    probes = [*random_events(chance, 200), (1, None)]
    events = {*random_events(chance, 40), (1, None)}
    tolerance, zero = timedelta(hours=3), timedelta()
    min_offset, max_offset = {
        "backward": (-tolerance, zero),
        "forward": (zero, tolerance),
    }.get(direction, (-tolerance, tolerance))

    def find_closest_event_time(key, time):
        event_times = [t for k, t in events if key and k == key and t and time]
        candidates = [t for t in event_times if min_offset <= t - time <= max_offset]
        return min(candidates, key=lambda t: (abs(t - time), t), default=None)

    result_df = asof_join(
        make_df(spark, "key int, asked timestamp_ntz", probes),
        make_df(spark, "key int, seen timestamp_ntz", events),
        ["key"],
        row_time="asked",
        event_time="seen",
        direction=direction,
        within=tolerance,
    )
    expected = Counter(
        (key, time, find_closest_event_time(key, time)) for key, time in probes
    )
    assert Counter(collect_rows(result_df, "key", "asked", "match.seen")) == expected


def test_anti_join_within_interval(spark, chance):
    probes = random_events(chance, 300)
    events = random_events(chance, 30)
    length = timedelta(hours=4)
    result_df = anti_join_within_interval(
        make_df(spark, "key int, asked timestamp_ntz", probes),
        make_df(spark, "key int, seen timestamp_ntz", events),
        ["key"],
        event_time="seen",
        start=col("asked"),
        length=length,
    )
    expected = Counter(
        (key, time)
        for key, time in probes
        if not any(key and k == key and time <= t <= time + length for k, t in events)
    )
    assert Counter(collect_rows(result_df)) == expected


def test_exact_quantiles(spark, chance):
    groups = {
        size: sorted(chance.choices(range(-9, 40), k=size)) for size in (1, 2, 10, 301)
    }
    df = make_df(
        spark,
        "key int, x int",
        [(k, x) for k, values in groups.items() for x in values],
    )
    result_df = (
        cumulative_distribution(df, ["key"], col("x"))
        .groupBy("key")
        .agg(median(), percentile(90))
    )
    assert collect_rows(result_df) == [
        (size, statistics.median(values), values[-(-size * 9 // 10) - 1])
        for size, values in groups.items()
    ]


def test_connected_components_on_chain_star_and_cycle_graphs(spark, chance):
    chain = chance.sample(range(500), 500)
    edges = [*zip(chain, chain[1:]), *((999, n) for n in range(600, 700))]
    edges += [(-1, -2), (-2, -3), (-3, -1), (-3, -1), (800, 800), (801, None)]
    expected = {n: 0 for n in range(1, 500)} | dict.fromkeys(
        [*range(601, 700), 999], 600
    )
    result_df = connected_components(make_df(spark, "a bigint, b bigint", edges))
    assert collect_rows(result_df) == sorted((expected | {-1: -3, -2: -3}).items())


@pytest.mark.parametrize(
    "last_rows", [[[0] * 4, [0] * 4], [[1, 0, 0, 0], [0, 0, 2, 0]]]
)
def test_page_rank_with_and_without_dangling_nodes(spark, last_rows):
    weights = np.array([[0, 3, 1, 0], [1, 0, 5, 0], *last_rows])
    transition_matrix = np.array(
        [row / row.sum() if row.any() else [0.25] * 4 for row in weights]
    )
    expected = np.full(4, 0.25)
    for _ in range(7):
        expected = 0.15 / 4 + 0.85 * expected @ transition_matrix

    nodes_df = make_df(
        spark, "node bigint, outgoing bigint", enumerate(weights.sum(axis=1))
    )
    edges = [(a, b, weight) for (a, b), weight in np.ndenumerate(weights) if weight]
    result_df = page_rank(
        nodes_df,
        make_df(spark, "source bigint, target bigint, weight bigint", edges),
        7,
    )
    assert [score for _, score in collect_rows(result_df)] == pytest.approx(expected)


@pytest.mark.parametrize("min_owners", [1, 3])
def test_frequent_pairs(spark, chance, min_owners):
    sizes = [80, 79, 66, 65, 33, 32, 1, *[3] * 30]
    item_sets = [set(chance.sample(range(80), size)) for size in sizes] + [{1, 2}] * 4
    item_counts = Counter(item for items in item_sets for item in items)
    pair_counts = Counter(
        pair for items in item_sets for pair in combinations(sorted(items), 2)
    )
    assert collect_rows(
        find_frequent_pairs(make_item_sets_df(spark, item_sets), min_owners)
    ) == [
        (
            a,
            b,
            n,
            item_counts[a],
            item_counts[b],
            pytest.approx(n * len(item_sets) / (item_counts[a] * item_counts[b])),
        )
        for (a, b), n in sorted(pair_counts.items())
        if n >= min_owners
    ]


def nearest_by_brute_force(item_sets, top_k):
    expected = []
    for owner, items in enumerate(item_sets):
        scores = {
            n: len(items & other) / len(items | other)
            for n, other in enumerate(item_sets)
        }
        candidates = [n for n in scores if n != owner and scores[n] >= 0.4]
        neighbors = sorted(candidates, key=lambda n: -scores[n])[:top_k]
        expected += [(owner, n, scores[n], rank) for rank, n in enumerate(neighbors, 1)]
    return sorted(expected)


def random_large_sets(rng, count):
    weights = [1 / rank**1.2 for rank in range(1, 101)]
    sample_sizes = [rng.randint(8, 30) for _ in range(count)]
    return [set(rng.choices(range(100), weights, k=k)) for k in sample_sizes]


def test_shortest_paths_match_floyd_warshall(spark, chance):
    edges = [(n, n + 1) for n in range(20)]
    edges += [tuple(chance.choices(range(12), k=2)) for _ in range(5)]
    hops = dict.fromkeys(edges, 1)
    for via, a, b in product(range(21), repeat=3):
        if (a, via) in hops and (via, b) in hops:
            hops[a, b] = min(hops.get((a, b), 99), hops[a, via] + hops[via, b])
    result_df = shortest_paths(make_df(spark, "source int, target int", edges * 2))
    assert collect_rows(result_df) == sorted(
        (a, b, count) for (a, b), count in hops.items() if a != b
    )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def test_fuzzy_matching_finds_all_pairs_within_one_edit(spark, chance):
    words = [
        "".join(letters) for size in range(4) for letters in product("aé𝔈", repeat=size)
    ]
    words += ["aa"] * 9 + ["ab" * 40, "ab" * 39 + "b", "ab" * 39 + "ba"]
    rows = [(chance.randrange(60), chance.choice("xy"), word) for word in words * 2]
    expected = {}
    for (a, block_a, text_a), (b, block_b, text_b) in product(rows, repeat=2):
        if (
            a < b
            and block_a == block_b
            and (edits := edit_distance(text_a, text_b)) <= 1
        ):
            expected[a, b] = min(edits, expected.get((a, b), 1))
    df = make_df(spark, "id bigint, kind string, word string", rows)
    result_df = find_fuzzy_matches(df, "id", "kind", "word", tile_size=3)
    assert collect_rows(result_df) == sorted(
        (*pair, edits) for pair, edits in expected.items()
    )
    assert set(collect_values(result_df, "edits")) == {0, 1}
