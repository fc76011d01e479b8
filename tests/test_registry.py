"""Registry maintenance: insert-if-absent, latest-offer merge, status history and ids."""

from __future__ import annotations

import datetime as dt

from sensorflow.operators import registry as G
from sensorflow.plans.timeline import merge_offers, stored_timeline

SENSOR_DDL = "id bigint, device_id string, location string, status string, created_at timestamp"
OFFER_DDL = "offer_id bigint, device_id string, location string, status string, offered_at timestamp"
T0 = dt.datetime(2026, 3, 1)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_insert_if_absent_first_offer_wins_and_is_idempotent(spark):
    sensors = spark.createDataFrame([(1, "A", "X", "active", at(0))], SENSOR_DDL)
    offers = spark.createDataFrame([(1, "A", "X", "inactive", at(5)), (2, "B", "Y", "inactive", at(6)),
                                    (3, "B", "Y", "active", at(7)), (4, None, "Z", "active", at(8))], OFFER_DDL)
    after = G.registry_after_insert(sensors, offers)
    rows = sorted(map(tuple, after.collect()))
    assert rows == [(1, "A", "X", "active", at(0)), (2, "B", "Y", "inactive", at(6))]
    again = G.registry_after_insert(spark.createDataFrame(rows, SENSOR_DDL), offers)
    assert sorted(map(tuple, again.collect())) == rows


def test_insert_ids_follow_first_offer_order_across_many_partitions(spark):
    sensors = spark.createDataFrame([(10, "A", "X", "active", at(0))], SENSOR_DDL)
    # Offers arrive out of order; ties on offered_at are broken by offer_id.
    offers = [(100 - i, f"D{i:03d}", "L", "active", at(i // 3)) for i in range(60)]
    df = spark.createDataFrame(offers, OFFER_DDL).repartition(7)
    new = G.insert_if_absent(sensors, df).collect()
    expected = sorted(offers, key=lambda o: (o[4], o[0]))
    assert [r.device_id for r in sorted(new, key=lambda r: r.id)] == [o[1] for o in expected]
    assert sorted(r.id for r in new) == list(range(11, 71))


def test_upsert_latest(spark):
    sensors = spark.createDataFrame([(1, "A", "X", "active", at(0)), (2, "C", "Q", "active", at(0)),
                                     (3, None, "N", None, at(0))], SENSOR_DDL)
    offers = spark.createDataFrame([(1, "A", None, "inactive", at(5)), (2, "B", "Y", "inactive", at(6)),
                                    (3, "B", "Y2", "active", at(7)), (4, "A", "X2", None, at(5))], OFFER_DDL)
    rows = sorted(map(tuple, G.upsert_latest(sensors, offers).collect()), key=lambda r: r[0])
    # Latest offer of A is offer 4 (same time, higher id): location X2, status NULL keeps 'active'.
    assert rows == [(1, "A", "X2", "active", at(0)), (2, "C", "Q", "active", at(0)), (3, None, "N", None, at(0)),
                    (4, "B", "Y2", "active", at(6))]
    again = G.upsert_latest(spark.createDataFrame(rows, SENSOR_DDL), offers)
    assert sorted(map(tuple, again.collect()), key=lambda r: r[0]) == rows


def brute_timeline(offers):
    out = []
    by_dev = {}
    for o in sorted(offers, key=lambda o: (o[4], o[0])):
        if o[1] is not None:
            by_dev.setdefault(o[1], []).append(o)
    for dev, seq in by_dev.items():
        periods = []
        for o in seq:
            if periods and periods[-1][2] == o[3]:
                periods[-1][5] += 1
            else:
                periods.append([dev, o[0], o[3], o[4], None, 1])
        for i, p in enumerate(periods):
            nxt = periods[i + 1][3] if i + 1 < len(periods) else None
            out.append((p[0], p[1], p[2], p[3], nxt, p[5], nxt is None))
    return sorted(out)


def sample_offers(n=400):
    statuses = ["active", "inactive", None, "active"]
    # Device H is hot and spans many days, so history crosses day buckets.
    return [(i + 1, "H" if i % 3 else f"D{i % 7}", "L", statuses[(i * 7 + i // 5) % 4],
             T0 + dt.timedelta(hours=(i * 5) % 300, minutes=i % 2)) for i in range(n)]


def test_status_timeline_matches_brute_force(spark):
    offers = sample_offers()
    got = G.status_timeline(spark.createDataFrame(offers, OFFER_DDL).repartition(5))
    assert sorted(map(tuple, got.collect())) == brute_timeline(offers)


def test_timeline_merge_equals_full_rebuild(spark):
    offers = sample_offers()
    cut = T0 + dt.timedelta(hours=150)
    old = [o for o in offers if o[4] < cut]
    new = [o for o in offers if o[4] >= cut]
    history = G.status_timeline(spark.createDataFrame(old, OFFER_DDL))
    merged = G.merge_status_timeline(history, spark.createDataFrame(new, OFFER_DDL))
    assert sorted(map(tuple, merged.collect())) == brute_timeline(offers)


def test_duplicate_devices(spark):
    sensors = spark.createDataFrame([(3, "A", "X", "active", at(0)), (1, "A", "X", "active", at(0)),
                                     (2, "B", "X", "active", at(0)), (4, None, "X", "active", at(0)),
                                     (5, None, "X", "active", at(0))], SENSOR_DDL)
    assert [tuple(r) for r in G.duplicate_devices(sensors).collect()] == [("A", 2, [1, 3])]


def test_conflicting_offers_counts_null_as_status(spark):
    offers = spark.createDataFrame([(1, "A", "L", "active", at(0)), (2, "A", "L", None, at(1)),
                                    (3, "B", "L", "active", at(0)), (4, "B", "L", "active", at(1))], OFFER_DDL)
    got = [tuple(r) for r in G.conflicting_offers(offers).collect()]
    assert got == [("A", 2, 2, "active", None)]


def test_asof_status_takes_last_offer_at_or_before(spark):
    offers = spark.createDataFrame([(1, "A", "L", "active", at(0)), (2, "A", "L", "inactive", at(10)),
                                    (3, "A", "L", None, at(10)), (4, "A", "L", "active", at(60 * 30))], OFFER_DDL)
    readings = spark.createDataFrame([("A", at(-1)), ("A", at(10)), ("A", at(9)), ("A", at(60 * 29)),
                                      ("A", at(60 * 30)), ("B", at(5)), ("A", at(10))], "device_id string, t timestamp")
    got = sorted(map(tuple, G.asof_status(readings, offers).collect()), key=lambda r: (r[0], r[1]))
    # Offers 2 and 3 share a time: the higher offer id wins. Device B has no offer at all.
    assert got == [("A", at(-1), None, None), ("A", at(9), 1, "active"), ("A", at(10), 3, None),
                   ("A", at(10), 3, None), ("A", at(60 * 29), 3, None), ("A", at(60 * 30), 4, "active"),
                   ("B", at(5), None, None)]


def test_ids_of_many_new_devices_are_consecutive_once_written(spark, workdir):
    sensors = spark.createDataFrame([(10, "A", "X", "active", at(0))], SENSOR_DDL)
    offers = spark.range(20_000).selectExpr(
        "id AS offer_id", "concat('D', id) AS device_id", "'L' AS location", "'active' AS status",
        "timestamp'2026-03-01' + make_interval(0, 0, 0, 0, 0, 0, pmod(xxhash64(id), 5000)) AS offered_at")
    for name, result in (("insert", G.registry_after_insert(sensors, offers)), ("merge", G.upsert_latest(sensors, offers))):
        result.write.parquet(f"{workdir}/{name}")
        rows = spark.read.parquet(f"{workdir}/{name}").where("id > 10").orderBy("id").collect()
        assert [r.id for r in rows] == list(range(11, 20_011))
        order = [(r.created_at, int(r.device_id[1:])) for r in rows]
        assert order == sorted(order)


def test_stored_timeline_takes_in_days_and_repeats(spark, workdir):
    offers = sample_offers()
    days = sorted({o[4].date() for o in offers})
    before = []
    for day in days:
        new = spark.createDataFrame([o for o in offers if o[4].date() == day], OFFER_DDL)
        changed = sorted(map(tuple, merge_offers(spark, f"{workdir}/history", str(day), new).collect()), key=str)
        after = brute_timeline([o for o in offers if o[4].date() <= day])
        assert changed == sorted(set(after) - set(before), key=str)
        before = after
    assert len(days) > 3 and sorted(map(tuple, stored_timeline(spark, f"{workdir}/history").collect())) == before
    again = merge_offers(spark, f"{workdir}/history", str(days[1]), new)  # merged before: nothing changes
    assert again.count() and sorted(map(tuple, stored_timeline(spark, f"{workdir}/history").collect())) == before
