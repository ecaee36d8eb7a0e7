"""Headed CSV scans bind columns by name and name every missing column; the
evaluation history only ever appends."""

from __future__ import annotations

import datetime as dt

import pytest

from riskloom.operators.contracts import ContractError
from riskloom.plans import operations
from riskloom.sources import csv, schemas
from riskloom.sources.tables import read_table
from tests.conftest import norm_rows, sf_dir

UTC = dt.timezone.utc


def test_csv_scan_binds_by_name_and_keeps_values(spark, tmp_path):
    rows = read_table(spark, sf_dir("odd"), "feature_rows")
    shuffled = list(reversed(rows.columns))
    path = str(tmp_path / "rows.csv")
    csv.write_csv(rows.select(*shuffled), path)
    back = csv.load_feature_rows(spark, path)
    assert back.columns[: len(schemas.LABELED_FEATURE_COLUMNS)] == schemas.LABELED_FEATURE_COLUMNS
    assert back.columns[len(schemas.LABELED_FEATURE_COLUMNS):] == [
        c for c in shuffled if c not in schemas.LABELED_FEATURE_COLUMNS
    ]
    assert norm_rows(back.select(*rows.columns).collect()) == norm_rows(rows.collect())


def test_csv_scan_names_all_missing_columns_in_order(spark, tmp_path):
    rows = read_table(spark, sf_dir("sf0.001"), "feature_rows").drop("plan", "as_of_time", "messages_1h")
    path = str(tmp_path / "partial.csv")
    csv.write_csv(rows, path)
    with pytest.raises(ContractError, match="as_of_time, messages_1h, plan"):
        csv.load_feature_rows(spark, path)


def test_evaluation_history_appends_and_refuses_a_repeated_run(spark, tmp_path):
    base = sf_dir("sf0.01")
    first = operations.evaluation_run_history(spark, base, "run_a", dt.datetime(2026, 6, 1, tzinfo=UTC),
                                              root=str(tmp_path))
    first_rows = norm_rows(first.collect())
    second = operations.evaluation_run_history(spark, base, "run_b", dt.datetime(2026, 6, 2, tzinfo=UTC),
                                               root=str(tmp_path))
    assert second.filter("run_id = 'run_b'").count() == 11
    assert norm_rows(second.filter("run_id = 'run_a'").collect()) == first_rows
    with pytest.raises(Exception, match="already recorded"):
        operations.evaluation_run_history(spark, base, "run_a", dt.datetime(2026, 6, 3, tzinfo=UTC),
                                          root=str(tmp_path))
