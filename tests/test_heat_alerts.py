"""Heat alerts while they are open, after late files, and after a restart. All readings are made up."""

from __future__ import annotations

from datetime import datetime

from sensorflow.streaming.heat import current_heat_alerts, start_heat_alerts
from sensorflow.streaming.readings import landed_csv_stream
from sensorflow.streaming.sinks import run_until_done


def land(folder, stamp, rows):
    lines = ["name,city,temperature,device_id,created_at", *(f"Ada,Lund,{v},{device},{t}" for device, t, v in rows)]
    (folder / f"fake_weather_{stamp}.csv").write_text("\n".join(lines) + "\n")


def test_alerts_follow_late_files(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()

    def alerts():
        run_until_done(start_heat_alerts(landed_csv_stream(spark, str(landing)), str(tmp_path / "alerts"),
                                         str(tmp_path / "checkpoint"), available_now=True))
        return sorted(tuple(r) for r in current_heat_alerts(spark, str(tmp_path / "alerts")).collect())

    def at(day, hour):
        return datetime(2026, 3, day, hour)

    land(landing, "20260302_020000", [("d1", "2026-03-01T22:00:00", 36), ("d1", "2026-03-01T23:00:00", 38), ("d1", "2026-03-01T23:00:00", 20),
                                      ("d1", "2026-03-02T00:00:00", 37), ("d1", "2026-03-02T02:00:00", 36), ("d2", "2026-03-02T00:00:00", "hot")])
    assert alerts() == [("d1", at(1, 22), None, 4, 38.0)]
    assert alerts() == [("d1", at(1, 22), None, 4, 38.0)]

    land(landing, "20260302_030000", [("d1", "2026-03-02T03:00:00", 35)])
    assert alerts() == [("d1", at(1, 22), at(2, 3), 4, 38.0)]

    land(landing, "20260302_040000", [("d1", "2026-03-02T01:00:00", 12), ("d1", "2026-03-01T21:00:00", 40)])
    assert alerts() == [("d1", at(1, 21), at(2, 1), 4, 40.0)]

    land(landing, "20260302_050000", [("d1", "2026-03-01T22:30:00", 12)])
    assert alerts() == []
