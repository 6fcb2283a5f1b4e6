"""What plans clean and write in between: no more than they read."""

from __future__ import annotations

import pytest

from gridledger.operators import cleaning, keys
from gridledger.plans import data, queries


@pytest.fixture
def kept(monkeypatch) -> dict[str, list[str]]:
    """Columns of each table that a plan would write in between, by name; nothing is written or run."""
    found = {}

    def keep(df, name):
        found[name] = df.columns
        return df.sparkSession.createDataFrame([], df.schema)

    for module in (cleaning, keys, data, queries):
        monkeypatch.setattr(module, "materialize", keep)
    return found


def test_matching_keeps_only_the_report_columns_it_reads(spark, tables, kept):
    queries.cascade_match(spark, tables)
    assert kept["reports"] == ["nger_row_id", "state", "facility_name_key", "facility_name_canonical", "facility_name_core",
                               "primary_fuel_family"]


@pytest.mark.parametrize("name", ["facility_geocoded", "vw_facility_emissions_map", "top_emitters", "nearby_facility_pairs"])
def test_a_consolidated_table_read_once_is_not_written(spark, tables, kept, name):
    getattr(queries, name)(spark, tables)
    assert "reports" in kept and "consolidated" not in kept
