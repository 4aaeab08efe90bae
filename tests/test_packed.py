"""Packed numbers come back as they were."""

from __future__ import annotations

from dockflow.operators.packed import PACKED, pack_small, unpack_small
from dockflow.plans.status import silver_station_status


def test_packed_numbers_are_restored_and_unusual_rows_stay_as_they_are(spark):
    rows = [("a", 0, 1), ("b", 1023, 0), ("c", 1024, 1), ("d", -1, 0), ("e", None, 1), ("f", 5, 2), ("g", 5, None), (None, 2**62, 1)]
    df = spark.createDataFrame(rows, "k string, n long, flag int")
    bits = {"n": 10, "flag": 1}
    packed = pack_small(df, bits)
    assert {r["k"] for r in packed.where(f"{PACKED} is not null and n is null and flag is null").collect()} == {"a", "b"}
    back = unpack_small(packed, bits)
    assert back.dtypes == df.dtypes
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))


def test_clean_status_shuffles_its_readings_as_one_number(spark):
    readings = "num_bikes_available num_ebikes_available num_bikes_disabled num_docks_available num_docks_disabled is_installed is_renting is_returning last_reported"
    columns = ["timestamp'2026-01-01 10:00:00' captured_at", "string(id) station_id", *[f"id % 2 {c}" for c in readings.split()]]
    raw = spark.range(20).selectExpr(*columns, "string(null) _rescued_data", "'f' _source_file", "timestamp'2026-01-01 10:01:00' _ingested_at")
    for clustered in (False, True):
        clean = silver_station_status(raw, date_clustered=clustered)
        exchange = clean._jdf.queryExecution().optimizedPlan().toString().partition("Repartition")[2]
        assert PACKED in exchange
        assert {(r.station_id, r.num_bikes_available, r.is_renting) for r in clean.collect()} == {(str(i), i % 2, bool(i % 2)) for i in range(20)}
