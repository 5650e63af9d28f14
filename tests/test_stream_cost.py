"""Check that streams avoid unnecessary work per delivery when processing a backlog."""

from datetime import timedelta

import pytest

from skywake.sources.dataset import DATASET_AS_OF, stream_landed
from skywake.streaming.reports import ReportHistory
from skywake.streaming.runner import start
from skywake.warehouse.star import Warehouse
from tests.rows import START, column, make_snapshot, write_dataset

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


@pytest.fixture
def two_days(tmp_path):
    # These contacts are synthetic test data.
    raw_contact = {"hex": "ab0001", "lat": 40, "lon": -100, "seen": 0}
    files = [
        {
            "file_name": f"aircraft_{day}",
            "landed_at": START + timedelta(days=day),
            "payload": make_snapshot(day * 60, {**raw_contact, "alt_baro": altitude}),
        }
        for day, altitude in enumerate([1000, 3000])
    ]
    return write_dataset(tmp_path, raw_snapshots=files)


def test_later_delivery_does_not_rescan_backlog(
    spark, two_days, tmp_path, written_plans
):
    history = ReportHistory(Warehouse(spark, f"{tmp_path}/warehouse"))
    landed_df = stream_landed(spark, two_days)
    history.follow(
        landed_df, f"{tmp_path}/progress", as_of=DATASET_AS_OF
    ).awaitTermination()

    altitudes_df = history.read().filter("measure = 'avg_altitude'")
    assert column(altitudes_df, "value", "loaded_on") == [1000, 2000]
    first_report_index = next(
        n for n, plan in enumerate(written_plans) if "avg_altitude" in plan
    )
    assert not any("landed_at" in plan for plan in written_plans[first_report_index:])


@pytest.mark.parametrize("chosen, used", [(None, "8000"), ("20000", "20000")])
def test_stream_codegen_method_limit_defaults_to_jit_limit(
    spark, two_days, tmp_path, chosen, used
):
    session, batch_results = spark.newSession(), []
    session.conf.unset(HUGE_METHOD_LIMIT_KEY)
    if chosen:
        session.conf.set(HUGE_METHOD_LIMIT_KEY, chosen)

    def record_batch(batch_df, _):
        batch_results.append(
            (batch_df.count(), batch_df.sparkSession.conf.get(HUGE_METHOD_LIMIT_KEY))
        )

    start(
        stream_landed(session, two_days), record_batch, f"{tmp_path}/progress"
    ).awaitTermination()
    assert batch_results == [(2, used)]
    assert session.conf.get(HUGE_METHOD_LIMIT_KEY, None) == chosen
