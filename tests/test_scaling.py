"""Force large-group code paths on small inputs and compare them with brute-force results."""

import statistics
from datetime import date, timedelta
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from spotwatt.operators import coupling
from spotwatt.operators.correlation import most_correlated_areas
from spotwatt.operators.readings import daily_prices, hourly_prices
from spotwatt.operators.revisions import build_revision_history
from spotwatt.queries import get_equivalent_sql, market, tables
from spotwatt.scaling.components import find_connected_components
from spotwatt.scaling.joins import Lookup
from spotwatt.scaling.medians import compute_exact_medians
from spotwatt.scaling.numbering import add_sequential_ids
from spotwatt.scaling.windows import add_previous_value, add_trailing_moments
from spotwatt.sources.archive import Archive
from tests.builders import at, frame, message, record, records, write_archive
from tests.comparing import assert_matches_sql, assert_same_rows, rows

HOURLY_PRICES_SCHEMA = "area string, hour_utc timestamp, price double"


def hour(offset):
    return at("2022-01-01") + timedelta(hours=offset)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_lookup_matches_unsalted_join(spark, how):
    facts_df = spark.range(300).select(
        "id", F.when(F.col("id") > 9, F.col("id") % 7 % 4).alias("key")
    )
    lookup_df = frame(
        spark, "key bigint, name string", [(0, "a"), (1, "b"), (1, "c"), (9, "d")]
    )
    lookup = Lookup(lookup_df, ["key"], broadcast_bytes=10)
    assert not lookup.is_small and Lookup(lookup_df, ["key"]).is_small
    assert_same_rows(
        lookup.attach_to(facts_df, how), rows(facts_df.join(lookup_df, "key", how))
    )


def test_duplicate_messages_are_evenly_partitioned(spark, tmp_path):
    archive_dir = write_archive(tmp_path, topic_messages=[message("{}")] * 800)
    repartitioned_df = Archive(spark, str(archive_dir)).messages_to_parse()
    assert (
        rows(repartitioned_df.groupBy(F.spark_partition_id()).count(), "count")
        == [(100,)] * 8
    )


def test_sequential_ids_follow_sort_order_across_partitions(spark):
    sort_order = F.desc("id")
    sorted_df = (
        spark.range(500)
        .repartitionByRange(7, sort_order)
        .sortWithinPartitions(sort_order)
    )
    assert_same_rows(
        add_sequential_ids(sorted_df, "n", start=11), [(i, 510 - i) for i in range(500)]
    )


@pytest.mark.parametrize("sorted_values", [1, 10**6])
def test_medians_are_exact(spark, sorted_values):
    rng = Random(3)
    groups = {
        "even": [rng.lognormvariate(0, 9) for _ in range(30_000)],
        "odd": [rng.gauss(0, 1) for _ in range(2001)],
        "mostly one value": [7.45] * 3000 + [rng.uniform(0, 20) for _ in range(2000)],
        "split in the middle": [rng.random() for _ in range(900)] + [1e9] * 900,
        "single": [-4.0],
    }
    values_df = frame(
        spark, "key string, x double", [(k, x) for k, xs in groups.items() for x in xs]
    )
    medians = dict(rows(compute_exact_medians(values_df, "key", "x", sorted_values)))
    assert medians == {key: statistics.median(xs) for key, xs in groups.items()}


@pytest.mark.parametrize("crowd_rows", [0, 100])
def test_sliced_revision_history_matches_sql(spark, odd_archive, crowd_rows):
    history_df = build_revision_history(
        Archive(spark, str(odd_archive)).records(), crowd_rows=crowd_rows
    )
    assert_matches_sql(history_df, tables.REVISION_HISTORY_SQL, odd_archive)


def test_version_spanning_multiple_slices_is_not_split(spark):
    amounts = [1] * 200 + [2] + [1] * 99
    input_rows = [
        record("A", hour(0), eur=x, stored=hour(i // 50)) for i, x in enumerate(amounts)
    ]
    history_df = build_revision_history(
        records(spark, input_rows), crowd_rows=0
    ).orderBy("version_no")
    assert rows(
        history_df, "version_no", "amount", "valid_from", "valid_to", "n_copies"
    ) == [
        (1, 1, hour(0), hour(4), 200),
        (2, 2, hour(4), hour(4), 1),
        (3, 1, hour(4), None, 99),
    ]


def test_previous_value_crosses_time_buckets_within_max_lookback(spark):
    offsets = sorted(Random(5).sample(range(-9000, 9000), 900))
    prices_df = frame(
        spark, HOURLY_PRICES_SCHEMA, [("A", hour(n), float(n)) for n in offsets]
    )
    lagged_df = add_previous_value(
        prices_df, ["area"], "hour_utc", "price", timedelta(hours=50)
    )
    previous_prices = {
        n: float(prev) for prev, n in pairwise(offsets) if n - prev <= 50
    }
    expected = [(float(n), previous_prices.get(n)) for n in offsets]
    assert_same_rows(
        lagged_df.select("price", F.col("previous.price").alias("before")), expected
    )


def test_trailing_moments_match_brute_force_window_statistics(spark):
    rng = Random(5)
    offsets = sorted(rng.sample(range(-460_000, -451_000), 900))
    series = {n: 0.1 if n % 2000 < 700 else rng.gauss(1e6, 1) for n in offsets} | {
        0: 1.0
    }
    prices_df = frame(
        spark,
        HOURLY_PRICES_SCHEMA,
        [("A", hour(n), price) for n, price in series.items()],
    )
    moments_df = add_trailing_moments(
        prices_df, ["area"], "hour_utc", "price", timedelta(weeks=1)
    )
    actual = rows(moments_df.orderBy("hour_utc"), "n", "mean", "stddev")
    for offset, (n, mean, stddev) in zip(series, actual, strict=True):
        window_prices = [
            price for t, price in series.items() if offset - 168 <= t < offset
        ]
        assert n == len(window_prices)
        assert mean == (
            pytest.approx(statistics.mean(window_prices), rel=1e-12) if n else None
        )
        assert stddev == (
            pytest.approx(statistics.stdev(window_prices), 1e-8, 0) if n > 1 else None
        )


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain = Random(2).sample(range(400), 400)
    edges = [*zip(chain, chain[1:]), *((1999, leaf) for leaf in range(1000, 1300))]
    edges += [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (3000, 3000)]
    components_df = find_connected_components(frame(spark, "a int, b int", edges))
    nodes = {node for edge in edges for node in edge}
    assert_same_rows(
        components_df, [(node, node // 1000 * 1000) for node in nodes if node % 1000]
    )


@pytest.mark.parametrize("areas_per_block", [3, 1000])
def test_block_size_does_not_change_pairwise_results(spark, data_dir, areas_per_block):
    archive_dir = data_dir / "sf0.01"
    prices_df = hourly_prices(Archive(spark, str(archive_dir)).records())
    zones_df = coupling.price_zones(prices_df, areas_per_block=areas_per_block)
    partners_df = most_correlated_areas(
        daily_prices(prices_df), areas_per_block=areas_per_block
    )
    assert_matches_sql(zones_df, market.COUPLED_PRICE_ZONES_SQL, archive_dir)
    assert_matches_sql(partners_df, market.AREA_PRICE_CORRELATION_SQL, archive_dir)


def test_areas_with_duplicate_price_series_match_all_pairs_sql(spark, tmp_path):
    rng = Random(7)
    input_rows = []
    for series_id in range(25):
        days = rng.sample(range(16), rng.choice([4, 9, 14, 16]))
        series = {day: day % 5 + series_id % 3 + (rng.random() < 0.15) for day in days}
        for duplicate_id in range(rng.choice([1, 2, 4, 5, 9])):
            area = f"{rng.choice('ABC')}{series_id}-{duplicate_id}"
            input_rows += [
                record(area, hour(24 * day), eur=eur) for day, eur in series.items()
            ]
    archive_dir = write_archive(tmp_path, market_records=input_rows)
    for query in (market.coupled_price_zones, market.area_price_correlation):
        assert (
            assert_matches_sql(
                query(spark, str(archive_dir)), get_equivalent_sql(query), archive_dir
            )
            > 50
        )


def test_price_zones_require_minimum_count_and_share_of_matching_hours(spark):
    def make_pair_prices(left_area, right_area, first_hour, n_equal, n_common):
        for n in range(n_common):
            yield left_area, hour(first_hour + n), 0.0
            yield right_area, hour(first_hour + n), -0.0 if n < n_equal else 1.0

    prices = [
        *make_pair_prices("C", "A", 0, 10, 20),
        *make_pair_prices("C", "B", 100, 10, 10),
    ]
    prices += [
        *make_pair_prices("C", "D", 200, 9, 9),
        *make_pair_prices("C", "E", 300, 10, 21),
    ]
    large_zone_areas = [f"K{i:02}" for i in range(60)]
    prices += [(area, hour(n), 5.5) for area in large_zone_areas for n in range(12)]
    prices += [
        (area, hour(12), float(i)) for i, area in enumerate(large_zone_areas[:40])
    ]
    zones_df = coupling.price_zones(
        frame(spark, HOURLY_PRICES_SCHEMA, prices), areas_per_block=16
    )
    expected = [("A", "A", 3, 1), ("B", "A", 3, 1), ("C", "A", 3, 2)]
    expected += [("D", "D", 1, 0), ("E", "E", 1, 0)]
    assert_same_rows(
        zones_df, expected + [(area, "K00", 60, 59) for area in large_zone_areas]
    )


def test_price_shared_by_all_areas_does_not_replicate_areas_across_blocks(
    spark, monkeypatch
):
    row_counts = []
    original_map_tiles = coupling.map_tiles
    monkeypatch.setattr(
        coupling,
        "map_tiles",
        lambda *args: row_counts.append(args[0].count()) or original_map_tiles(*args),
    )
    for n_areas in (2000, 20_000):
        prices_df = spark.range(40 * n_areas).selectExpr(
            "string(id div 40) AS area",
            "timestamp_seconds(id % 40 * 3600) AS hour_utc",
            "double(if(id % 40 < 12, 0, if(id % 40 < 20, id div 80, id))) price",
        )
        zones_df = (
            coupling.price_zones(prices_df).groupBy("zone_size", "n_links").count()
        )
        assert rows(zones_df) == [(2, 1, n_areas)] and row_counts.pop() <= 2 * n_areas


def test_correlation_breaks_ties_by_code_point_and_excludes_constant_series(spark):
    rising_prices = [1.1, 2.3, 2.9, 4.7, 5.3]
    series = dict.fromkeys(["a", "B", "\U0001d11e", "￮", "Z"], rising_prices)
    series |= {"flat where it overlaps": [0.1] * 5 + [9.0], "short": rising_prices[:4]}
    daily_rows = [
        (a, date(2022, 5, d + 1), p)
        for a, ps in series.items()
        for d, p in enumerate(ps)
    ]
    daily_df = frame(spark, "area string, date date, avg_price double", daily_rows)
    partners_df = most_correlated_areas(daily_df)
    assert rows(partners_df.where("area = 'B'").orderBy("place"), "partner") == [
        ("Z",),
        ("a",),
        ("￮",),
    ]
    assert partners_df.count() == 15


def test_finds_most_correlated_area_with_near_zero_variance_in_overlap(spark):
    rng = Random(9)
    base_series = [rng.gauss(0, 1) for _ in range(8)]
    series = {
        f"rival {n}": [x + rng.gauss(0, 0.1) for x in base_series] for n in range(200)
    }
    series |= {
        "own": base_series,
        "faint": [50 + x * 1e-7 for x in base_series] + [9000.0],
    }
    daily_rows = [
        (a, date(2022, 5, d + 1), p)
        for a, ps in series.items()
        for d, p in enumerate(ps)
    ]
    partners_df = most_correlated_areas(
        frame(spark, "area string, date date, avg_price double", daily_rows)
    )
    target_series = series.pop("own")
    expected = sorted(
        series,
        key=lambda area: -statistics.correlation(target_series, series[area][:8]),
    )[:3]
    assert expected[0] == "faint"
    assert rows(partners_df.where("area = 'own'").orderBy("place"), "partner") == [
        (a,) for a in expected
    ]
