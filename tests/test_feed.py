"""Landing zone, record parsing with drift rescue, and the two streams."""

from __future__ import annotations

import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from dockflow import jobs
from dockflow.plans.status import station_events
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

FEED_COLUMNS = "feed string, captured_at string, source_url string, last_updated bigint, ttl bigint, record string"
URL = "https://feed.example/station_status.json"


def scratch(spark):
    return os.path.join(spark.conf.get("spark.checkpoint.dir"), f"feed-{uuid.uuid4().hex}")


# Made-up feed records for the test: a clean document, one with a quoted
# number, one with JSON booleans and an unknown field, an empty one.
def made_up_records(spark):
    good = {"station_id": "s1", "num_bikes_available": 5, "num_ebikes_available": 2, "num_bikes_disabled": 1,
            "num_docks_available": 13, "num_docks_disabled": 1, "is_installed": 1, "is_renting": 1,
            "is_returning": 1, "last_reported": 1704873570, "legacy_id": "s1"}
    quoted = dict(good, station_id="s2", num_docks_available="21")
    booleans = dict(good, station_id="s3", is_installed=True, is_renting=False, is_returning=True,
                    vehicle_types_available=[{"vehicle_type_id": "1", "count": 5}])
    rows = [
        ("station_status", "2024-01-10T08:00:00.250000+00:00", URL, 1704873600, 60, json.dumps(good)),
        ("station_status", "2024-01-10T08:00:00.250000+00:00", URL, 1704873600, 60, json.dumps(good)),
        ("station_status", "2024-01-10T08:15:00+00:00", URL, 1704874500, 60, json.dumps(quoted)),
        ("station_status", "2024-01-10T08:15:00+00:00", URL, 1704874500, 60, json.dumps(good)),
        ("station_status", "2024-01-10T08:30:00.5+00:00", URL, 1704875400, 60, json.dumps(booleans)),
        ("station_status", "2024-01-10T08:45:00+00:00", URL, 1704876300, 60, None),
        ("system_regions", "2024-01-10T05:00:00+00:00", URL, 1704862800, 86400, json.dumps({"region_id": "71", "name": "North "})),
    ]
    return spark.createDataFrame(rows, FEED_COLUMNS)


def test_ingest_matches_reference_on_landed_tables(spark):
    source = data_dir("sf0.001")
    got = jobs.ingest_status_files(spark, source).drop("_source_file", "_ingested_at")
    got = got.withColumn("_rescued_data", F.col("_rescued_data").isNotNull())
    reference = """
    WITH r AS (SELECT captured_at, record FROM feed_records WHERE feed = 'station_status' AND record IS NOT NULL),
    typed AS (
      SELECT CAST(captured_at AS TIMESTAMPTZ) AS captured_at, captured_at AS doc,
        CASE WHEN json_type(record, '$.station_id') = 'VARCHAR' THEN record->>'station_id' END AS station_id,
        CASE WHEN json_type(record, '$.num_bikes_available') IN ('BIGINT','UBIGINT') THEN CAST(record->>'num_bikes_available' AS BIGINT) END AS num_bikes_available,
        CASE WHEN json_type(record, '$.num_ebikes_available') IN ('BIGINT','UBIGINT') THEN CAST(record->>'num_ebikes_available' AS BIGINT) END AS num_ebikes_available,
        CASE WHEN json_type(record, '$.num_bikes_disabled') IN ('BIGINT','UBIGINT') THEN CAST(record->>'num_bikes_disabled' AS BIGINT) END AS num_bikes_disabled,
        CASE WHEN json_type(record, '$.num_docks_available') IN ('BIGINT','UBIGINT') THEN CAST(record->>'num_docks_available' AS BIGINT) END AS num_docks_available,
        CASE WHEN json_type(record, '$.num_docks_disabled') IN ('BIGINT','UBIGINT') THEN CAST(record->>'num_docks_disabled' AS BIGINT) END AS num_docks_disabled,
        CASE json_type(record, '$.is_installed') WHEN 'BOOLEAN' THEN CAST(CAST(record->>'is_installed' AS BOOLEAN) AS BIGINT) WHEN 'BIGINT' THEN CAST(record->>'is_installed' AS BIGINT) WHEN 'UBIGINT' THEN CAST(record->>'is_installed' AS BIGINT) END AS is_installed,
        CASE json_type(record, '$.is_renting') WHEN 'BOOLEAN' THEN CAST(CAST(record->>'is_renting' AS BOOLEAN) AS BIGINT) WHEN 'BIGINT' THEN CAST(record->>'is_renting' AS BIGINT) WHEN 'UBIGINT' THEN CAST(record->>'is_renting' AS BIGINT) END AS is_renting,
        CASE json_type(record, '$.is_returning') WHEN 'BOOLEAN' THEN CAST(CAST(record->>'is_returning' AS BOOLEAN) AS BIGINT) WHEN 'BIGINT' THEN CAST(record->>'is_returning' AS BIGINT) WHEN 'UBIGINT' THEN CAST(record->>'is_returning' AS BIGINT) END AS is_returning,
        CASE WHEN json_type(record, '$.last_reported') IN ('BIGINT','UBIGINT') THEN CAST(record->>'last_reported' AS BIGINT) END AS last_reported
      FROM r),
    drift AS (
      SELECT DISTINCT captured_at AS doc FROM (SELECT captured_at, record, unnest(json_keys(record)) AS k FROM r)
      WHERE k NOT IN ('station_id','legacy_id','eightd_has_available_keys','num_bikes_available','num_ebikes_available',
                      'num_bikes_disabled','num_docks_available','num_docks_disabled','last_reported','is_installed','is_renting','is_returning')
         OR (json_type(record, '$."' || k || '"') <> 'NULL' AND (
             (k IN ('station_id','legacy_id') AND json_type(record, '$."' || k || '"') <> 'VARCHAR')
          OR (k = 'eightd_has_available_keys' AND json_type(record, '$."' || k || '"') <> 'BOOLEAN')
          OR (k IN ('is_installed','is_renting','is_returning') AND json_type(record, '$."' || k || '"') NOT IN ('BIGINT','UBIGINT','BOOLEAN'))
          OR (k IN ('num_bikes_available','num_ebikes_available','num_bikes_disabled','num_docks_available','num_docks_disabled','last_reported')
              AND json_type(record, '$."' || k || '"') NOT IN ('BIGINT','UBIGINT')))))
    SELECT t.* EXCLUDE (doc), d.doc IS NOT NULL AS _rescued_data FROM typed t LEFT JOIN drift d USING (doc)
    """
    assert_same_rows(got.collect(), duck(source).sql(reference).fetchall())
