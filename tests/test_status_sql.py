"""The drone-minute status job against its DuckDB statement, row by row."""

import os

import duckdb
import pytest

from aloft.plans import statements, telemetry


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_device_status_matches_statement(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    con = duckdb.connect()
    con.sql(f"CREATE VIEW telemetry_log AS SELECT * FROM '{root}/telemetry_log.parquet'")
    want = {(r[0], r[1]): r for r in con.sql(statements.device_status()).fetchall()}
    got = {(r[0], r[1]): tuple(r) for r in telemetry.device_status(spark, root).collect()}
    assert set(want) == set(got)
    for k, w in want.items():
        g = got[k]
        assert g[2:6] == w[2:6] and g[7:] == w[7:], k
        assert (g[6] is None) == (w[6] is None), k
        if w[6] is not None:
            assert g[6] == pytest.approx(w[6], rel=1e-12), k
    assert any(r[7] for r in got.values()) and any(r[8] for r in got.values())
    assert not any(r[7] and r[8] for r in got.values())
