"""Tests for the packed key-value format and for importing packed dumps."""

from datetime import datetime

from jamcast import schemas
from jamcast.jobs import transfer
from jamcast.operators import packed
from tests.support import at, frame, collect_sorted_rows


def test_pack_unpack_round_trip(spark):
    series = [
        ("0006", datetime(2019, 1, 26, 10, 31), 190, 2),
        ("0006", at(-1), -5, 1),
        ("a_b \n", at(0), 10**18 - 1, 3),
    ]
    packed_df = packed.pack_series(
        frame(spark, schemas.SERIES, [*series, ("0006", at(1), 0, 0)])
    )
    assert collect_sorted_rows(packed_df)[:2] == [
        ("20190126_0006", "1031", "190_2"),
        ("20250604_0006", "2359", "-5_1"),
    ]
    assert collect_sorted_rows(packed.unpack_series(packed_df)) == series


def test_import_loads_or_rejects_every_entry_and_is_idempotent(spark, store):
    # Synthetic test entries, intentionally malformed.
    invalid_entries = [
        ("20250229_0001", "1200", "5_1", "bad_key"),
        ("20250604-0001", "1200", "5_1", "bad_key"),
        ("20250604_", "1200", "5_1", "bad_key"),
        ("20250604_0001", "1200", "5_0", "no_vehicles"),
        ("20250604_0001", "1201", "5_1\n", "bad_value"),
        ("20250604_0001", "1202", "5.5_1", "bad_value"),
        ("20250604_0001", "1203", f"{10**18}_1", "bad_value"),
        ("20250604_0001", "1260", "5_1", "bad_field"),
        ("20250604_0001", "2400", "5_1", "bad_field"),
        ("model", "0001", "somewhere", "bad_key"),
    ]
    entries = [
        ("20250604_0001", "2359", "-07_02"),
        *(entry[:3] for entry in invalid_entries),
    ]
    for _ in range(2):
        transfer.import_packed_series(frame(spark, schemas.PACKED, entries), store)
    assert collect_sorted_rows(store.series.read()) == [
        ("0001", at(-1), -7, 2, at(-1).date())
    ]
    assert collect_sorted_rows(store.rejected_series_entries.read()) == invalid_entries


def test_forecast_import_deduplicates_by_minute_keeping_lowest_level(spark, store):
    entries = [
        ("2025-6-5 0:1:0", "a", "10.0"),
        ("2025-06-05 00:01:30", "a", "2.0"),
        ("2025-06-05 00:01:31", "a", "1"),
        ("2025-06-05 00:01", "a", "1.0"),
    ]
    imported_df = transfer.import_forecast_dump(
        frame(spark, schemas.PACKED, entries), store
    )
    assert collect_sorted_rows(imported_df) == [("a", at(1), 2, 2, True)]
    assert collect_sorted_rows(store.forecasts.read().drop("day")) == [("a", at(1), 2)]
    assert collect_sorted_rows(store.rejected_forecast_entries.read(), "reason") == [
        ("bad_level",),
        ("bad_time",),
    ]
