"""Nearest neighbours against all pairs, and around the date line and the poles."""

from __future__ import annotations

import os

import pytest

from kegline import queries
from kegline.operators import neighbours
from tests.conftest import duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distances_match_all_pairs(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    got = {(r.batch, r.id): r.distance_km for r in queries.nearest_brewery(spark, tables).collect()}
    want = {(batch, key): km for batch, key, km in duckdb_rows(tables, neighbours.NEAREST_SQL)}
    assert got.keys() == want.keys()
    for key, km in want.items():
        assert (got[key] is None) == (km is None)
        assert km is None or abs(got[key] - km) < 1e-6


def test_date_line_poles_shared_positions_and_lone_ids(spark):
    rows = [
        ("w1", "fiji", -17.0, 179.999), ("w1", "east", -17.0, -179.999),
        ("w2", "north", 90.0, 10.0), ("w2", "pole", 90.0, -120.0), ("w2", "south", -90.0, 0.0),
        ("w3", "a", 1.0, 1.0), ("w3", "b", 1.0, 1.0), ("w3", "c", 1.0, 1.0),
        ("w4", "alone", 5.0, 5.0), ("w4", "lost", float("nan"), 5.0), ("w4", "off", 91.0, 5.0), ("w4", "none", None, 5.0),
        ("w5", "top", 90.0, 0.0), ("w5", "bottom", -90.0, 0.0),
    ]
    silver = spark.createDataFrame(rows, "batch string, id string, latitude double, longitude double")
    got = {(r.batch, r.id): (r.nearest_id, r.distance_km) for r in neighbours.nearest_neighbours(silver).collect()}
    assert got["w1", "fiji"][0] == "east" and got["w1", "fiji"][1] < 0.3
    assert got["w2", "north"][0] == "pole" and got["w2", "north"][1] < 1e-6
    assert all(got["w3", i][1] == 0 and got["w3", i][0] != i for i in "abc")
    assert got["w4", "alone"] == (None, None)
    assert [k for k in got if k[0] == "w4"] == [("w4", "alone")]
    assert got["w5", "top"] == ("bottom", pytest.approx(20015.1144, abs=1e-3))


def test_a_position_is_looked_for_in_eight_cells(spark):
    points = spark.createDataFrame([(1, "w", 0.1, 0.2, 0.97), (2, "w", -0.5, 0.5, 0.7)], "point long, batch string, x double, y double, z double")
    for cell_km in (0.01, 10.0, 50_000.0):
        assert neighbours.cells_near(points, cell_km).groupBy("point").count().where("count > 8").isEmpty()
