import pytest
from pyspark.sql import functions as F

from skywake import schemas
from skywake.definitions import get_definition
from skywake.plans.cycle import run_cycle
from skywake.plans.history import TrackHistory
from skywake.plans.transform import to_clean
from skywake.sources.dataset import read_contacts
from skywake.sources.runs import RunStore
from skywake.warehouse import deliveries
from skywake.warehouse.catalog import register_external_tables
from skywake.warehouse.deliveries import load_new_runs, load_runs_folder
from skywake.warehouse.load import resume_load
from skywake.warehouse.maintenance import upsert_aircraft, repair_rates
from skywake.warehouse.star import IntegrityError, Warehouse, to_facts
from skywake.warehouse.withdrawal import withdraw_from_folder
from tests import golden
from tests.compare import assert_same_rows, run_sql
from tests.rows import column, make_contact, contacts, make_observations_df, records

LATE_ARRIVAL_CONTACTS = [
    make_contact("ab0001", 0, alt_baro=1000, run_id="1"),
    make_contact("ab0001", 120, alt_baro=3000, run_id="1", type_code="F16"),
    make_contact("ab0001", 60, alt_baro=2500, run_id="2"),
]


class SimulatedCrash(Exception):
    pass


def stop(*_):
    raise SimulatedCrash


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def make_clean_run_df(spark, rows, run_id="1"):
    return to_clean(contacts(spark, rows)).withColumn("run_id", F.lit(run_id))


def test_cycle_recovers_from_crash_and_is_idempotent(
    spark, landing_dir, warehouse, monkeypatch
):
    def run_pipeline():
        return run_cycle(spark, str(landing_dir), warehouse.path, golden.AS_OF)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Warehouse, "insert_facts", stop)
        run_pipeline()
    assert run_pipeline().load == (0, 0, 9)

    for name, expected in golden.EXPECTED_REPORTS.items():
        report_rows = (
            spark.read.parquet(f"{warehouse.path}/reports/{name}")
            .drop("run_id")
            .collect()
        )
        assert len(report_rows) == len(expected)
        assert all(row[1:] == pytest.approx(expected[row[0]]) for row in report_rows)

    assert run_pipeline().load == (0, 0, 0)
    warehouse.verify()
    assert [spark.table(name).count() for name in warehouse.tables] == [5, 5, 9]
    helicopter = spark.sql(
        "SELECT * FROM dim_aircraft WHERE aircraft_id = 'ae0002'"
    ).first()
    assert (helicopter.registration, helicopter.type_code) == (None, "H60")


def test_load_deduplicates_facts_keeping_earliest_run(spark, warehouse):
    first_run_df = make_clean_run_df(
        spark, [make_contact("ab0001", 0, alt_baro=1)], "1"
    )
    second_run_df = make_clean_run_df(
        spark, [make_contact("ab0001", 0, alt_baro=2), make_contact("ab0001", 5)], "2"
    )
    assert warehouse.load(second_run_df.union(first_run_df)) == (1, 1, 2)
    assert column(warehouse.facts.read(), "altitude", "observed_at") == [1, None]


@pytest.mark.parametrize(
    ("name", "value", "complaint"),
    [
        ("aircraft_id", "ffffff", "no aircraft"),
        ("region", "Arctic", "no region"),
        ("observed_at", None, "a null key"),
    ],
)
def test_integrity_violation_aborts_entire_insert(
    spark, warehouse, name, value, complaint
):
    clean_df = make_clean_run_df(spark, [make_contact("ab0001", 0)]).withColumnRenamed(
        "run_id", "load_id"
    )
    warehouse.insert_dimensions(clean_df)
    valid_df = to_facts(clean_df, "load_id")
    with pytest.raises(IntegrityError, match=f"1 facts with {complaint}"):
        warehouse.insert_facts(valid_df.union(valid_df.withColumn(name, F.lit(value))))
    assert warehouse.facts.read().isEmpty()


def test_verify_detects_duplicate_key(spark, warehouse):
    warehouse.load(make_clean_run_df(spark, LATE_ARRIVAL_CONTACTS))
    warehouse.facts.append(warehouse.facts.read().filter("altitude = 1000"))
    with pytest.raises(IntegrityError, match="fact_aircraft_activity has 1 "):
        warehouse.verify()


def test_load_resumes_from_partially_written_facts(spark, warehouse, tmp_path):
    clean_store = RunStore(spark, str(tmp_path / "clean"), schemas.CLEAN)
    clean_store.write(make_clean_run_df(spark, LATE_ARRIVAL_CONTACTS))
    warehouse.load(clean_store.read().filter("alt_baro = 2500"))

    (summary,) = records(resume_load(warehouse, clean_store))
    assert (summary["facts"], summary["facts_added"], summary["max_climb_rate"]) == (
        3,
        3,
        1500,
    )


def test_late_row_leaves_stale_climb_rate_until_repaired(spark, warehouse):
    def read_published_rates():
        register_external_tables(warehouse, "late_rows")
        return column(
            spark.table("late_rows.fact_aircraft_activity"), "climb_rate", "observed_at"
        )

    load_new_runs(contacts(spark, LATE_ARRIVAL_CONTACTS), ["1", "2"], warehouse)
    assert read_published_rates() == [None, 1500, 1000]

    assert column(
        repair_rates(warehouse, make_clean_run_df(spark, LATE_ARRIVAL_CONTACTS)),
        "old_climb_rate",
    ) == [1000]
    assert read_published_rates() == [None, 1500, 500]
    assert repair_rates(
        warehouse, make_clean_run_df(spark, LATE_ARRIVAL_CONTACTS)
    ).isEmpty()


def test_dimension_upsert_is_idempotent(spark, warehouse):
    warehouse.load(make_clean_run_df(spark, LATE_ARRIVAL_CONTACTS))
    register_external_tables(warehouse, "refreshed")
    observations_df = make_observations_df(
        spark, [*LATE_ARRIVAL_CONTACTS, make_contact("ab0002", 0)]
    )

    def run_upsert():
        return column(
            upsert_aircraft(warehouse, observations_df), "outcome", "aircraft_id"
        )

    assert run_upsert() == ["updated", "inserted"]
    assert run_upsert() == ["unchanged", "unchanged"]
    register_external_tables(warehouse, "refreshed")
    aircraft_types = column(
        spark.table("refreshed.dim_aircraft"), "aircraft_type", "aircraft_id"
    )
    assert aircraft_types == ["fighter", "unknown"]


def test_incremental_load_is_independent_of_run_batching(
    spark, awkward_data, warehouse, monkeypatch
):
    contacts_df = read_contacts(spark, awkward_data)
    run_ids = sorted(set(column(contacts_df, "run_id")))
    monkeypatch.setattr(deliveries, "DELIVERIES_PER_PASS", 2)

    load_new_runs(contacts_df, run_ids[:1], warehouse)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(TrackHistory, "add", stop)
        load_new_runs(contacts_df, run_ids[:2], warehouse)
    load_new_runs(contacts_df, run_ids, warehouse)
    assert load_new_runs(contacts_df, run_ids, warehouse) == (0, 0, 0)

    facts_df = warehouse.facts.read().select(
        *schemas.FACT.names, F.col("load_id").alias("loaded_run")
    )
    assert_same_rows(
        facts_df, run_sql(awkward_data, get_definition("incremental_run_loads"))
    )


def test_withdrawn_run_is_rolled_back_and_not_reloaded(spark, warehouse, tmp_path):
    seconds_per_day = 86400
    paths = (str(tmp_path / "validated"), warehouse.path)
    store = RunStore(spark, paths[0], schemas.CONTACT)
    faulty_contacts = [
        make_contact("ab0001", 0, alt_baro=9, type_code="F16"),
        make_contact("ab0001", 2 * seconds_per_day, alt_baro=9),
        make_contact("ab0002", 0, lat=-80.0),
    ]
    run_id = store.write(contacts(spark, faulty_contacts)).run_id
    store.write(
        contacts(
            spark,
            [make_contact("ab0001", seconds_per_day, alt_baro=0, type_code="C17")],
        )
    )
    load_runs_folder(spark, *paths)

    def withdraw_run():
        return column(
            withdraw_from_folder(spark, *paths, run_id), "outcome", "observed_at"
        )

    assert withdraw_run() == ["deleted", "deleted", "updated", "deleted"]
    store.write(
        contacts(spark, [make_contact("ab0001", 3 * seconds_per_day, alt_baro=2880)])
    )
    assert load_runs_folder(spark, *paths) == (0, 0, 1) and withdraw_run() == []
    assert column(
        spark.table("fact_aircraft_activity"), "climb_rate", "observed_at"
    ) == [None, 1]
    assert column(spark.table("dim_aircraft"), "aircraft_type") == ["transport"]
    assert column(spark.table("dim_location"), "region") == ["CONUS"]
