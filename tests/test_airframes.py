import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from skywake.plans.transform import read_observations
from skywake.quality import airframes
from skywake.quality.airframes import assign_airframe_ids, split_shared_tracks
from tests.compare import assert_same_rows
from tests.rows import make_contact, make_observations_df, records


def make_eastbound_track(
    address, offset_seconds, lat, lon, altitude_ft, get_identifiers
):
    """Build a one-hour eastbound track at about 300 knots. Tests identify it by its altitude."""
    return [
        make_contact(
            address,
            60 * minute + offset_seconds,
            lat=lat,
            lon=(lon + minute / 12 + 180) % 360 - 180,
            gs=300.0,
            alt_baro=altitude_ft,
            **get_identifiers(minute),
        )
        for minute in range(60)
    ]


def test_interleaved_airframes_get_distinct_ids(spark):
    rng = random.Random(9)

    def make_sampler(**identifiers):
        return lambda _: {
            name: value for name, value in identifiers.items() if rng.random() < 0.5
        }

    rows = [
        *make_eastbound_track(
            "000001",
            0,
            0.0,
            10.0,
            10000,
            make_sampler(registration="R-1", callsign="ONE"),
        ),
        *make_eastbound_track(
            "000001",
            7,
            0.0,
            10.0,
            20000,
            make_sampler(registration="R-2", callsign="TWO"),
        ),
        *make_eastbound_track(
            "000001", 14, 5.0, 10.0, 10001, make_sampler(callsign="THREE")
        ),
        *make_eastbound_track("000002", 0, 0.0, 178.0, 10002, make_sampler()),
        *make_eastbound_track("000002", 30, 9.0, 50.0, 10003, make_sampler()),
        *make_eastbound_track(
            "ab0001",
            0,
            0.0,
            0.0,
            10004,
            lambda minute: {"registration": "ABA"[minute // 20]},
        ),
    ]
    assigned_rows = records(assign_airframe_ids(make_observations_df(spark, rows)))
    track_counts = Counter(
        (row["alt_baro"], row["airframe_id"]) for row in assigned_rows
    )
    assert list(track_counts.values()) == [60] * 6
    assert len({airframe_id for _, airframe_id in track_counts}) == 6
    assert (10004, "ab0001") in track_counts


def test_recovers_aircraft_merged_under_one_address(spark, medium_data):
    truth_df = read_observations(spark, medium_data).filter("acft_id <> '000001'")
    # A registration identifies one airframe by definition, so exclude aircraft that share one.
    ids_by_registration = (
        truth_df.groupBy("registration")
        .agg(F.collect_set("acft_id").alias("ids"))
        .dropna()
    )
    ambiguous_ids = ids_by_registration.filter("size(ids) > 1").select(
        F.explode("ids").alias("acft_id")
    )
    truth_df = truth_df.join(ambiguous_ids, "acft_id", "left_anti")
    unique_timestamps = truth_df.groupBy("observed_at").count().filter("count = 1")
    truth_df = truth_df.join(unique_timestamps, "observed_at", "left_semi")
    assigned_df = assign_airframe_ids(truth_df.withColumn("acft_id", F.lit("000001")))

    counts_by_airframe = defaultdict(Counter)
    for row in records(
        assigned_df.select("observed_at", "airframe_id").join(truth_df, "observed_at")
    ):
        counts_by_airframe[row["airframe_id"]][row["acft_id"]] += 1
    majority_count = sum(max(counts.values()) for counts in counts_by_airframe.values())
    assert majority_count >= 0.99 * truth_df.count()
    assert len(counts_by_airframe) <= 2 * truth_df.select("acft_id").distinct().count()


def test_every_edge_case_observation_gets_one_airframe_id(spark, awkward_data):
    assigned_df = split_shared_tracks(spark, awkward_data).filter(
        "airframe_id IS NOT NULL"
    )
    key_columns = ["acft_id", "observed_at"]
    assert_same_rows(
        assigned_df.select(key_columns),
        read_observations(spark, awkward_data).select(key_columns),
    )


def test_dense_cell_search_matches_all_pairs_with_fewer_candidates(spark, monkeypatch):
    dense_df = spark.range(600).selectExpr(
        "'000001' acft_id",
        "timestamp_millis(id * 300) observed_at",
        "string(id) node",
        "40 + id % 7 / 1e5 lat",
        "9d lon",
        "0L alt_baro",
        "20d gs",
        "string(id) source_file",
        *(f"string(NULL) {name}" for name in ("airframe_id", *airframes.CODE_COLUMNS)),
    )
    link_candidates = airframes.link_candidates
    candidate_counts = []

    def link_candidates_spy(*args):
        candidate_counts.append(link_candidates(*args).count())
        return link_candidates(*args)

    monkeypatch.setattr(airframes, "link_candidates", link_candidates_spy)
    neighbours_df = airframes.find_best_neighbours(dense_df)
    monkeypatch.setattr(airframes, "QUIET_CELL", 10**6)
    assert set(neighbours_df.collect()) == set(
        airframes.find_best_neighbours(dense_df).collect()
    )
    assert sum(candidate_counts[:-1]) < 30 * 600 and candidate_counts[-1] == 599 * 600
