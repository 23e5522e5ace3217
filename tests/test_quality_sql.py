"""Contract rules, data checks, profiles and row-level readers equal their SQL restatements."""

import pytest

from reelhouse.plans import quality_sql, runners
from tests.compare import assert_same_rows
from tests.conftest import data_dir

CASES = {
    "parse_date_added": (runners.run_parse_date_added, quality_sql.PARSE_DATE_ADDED_SQL),
    "repair_duration": (runners.run_repair_duration, quality_sql.REPAIR_DURATION_SQL),
    "duration_minutes": (runners.run_duration_minutes, quality_sql.DURATION_MINUTES_SQL),
    "num_seasons": (runners.run_num_seasons, quality_sql.NUM_SEASONS_SQL),
    "contract_not_null": (runners.run_contract_not_null, quality_sql.CONTRACT_NOT_NULL_SQL),
    "contract_unique": (runners.run_contract_unique, quality_sql.CONTRACT_UNIQUE_SQL),
    "contract_domain": (runners.run_contract_domain, quality_sql.CONTRACT_DOMAIN_SQL),
    "contract_range": (runners.run_contract_range, quality_sql.CONTRACT_RANGE_SQL),
    "contract_report": (runners.run_contract_report, quality_sql.CONTRACT_REPORT_SQL),
    "raw_column_profile": (runners.run_raw_column_profile, quality_sql.RAW_COLUMN_PROFILE_SQL),
    "check_not_null": (runners.run_check_not_null, quality_sql.CHECK_NOT_NULL_SQL),
    "check_unique": (runners.run_check_unique, quality_sql.CHECK_UNIQUE_SQL),
    "check_accepted_values": (runners.run_check_accepted_values, quality_sql.CHECK_ACCEPTED_VALUES_SQL),
    "check_relationships": (runners.run_check_relationships, quality_sql.CHECK_RELATIONSHIPS_SQL),
    "check_bridge_pairs_unique": (runners.run_check_bridge_pairs_unique, quality_sql.CHECK_BRIDGE_PAIRS_UNIQUE_SQL),
    "quality_report": (runners.run_quality_report, quality_sql.QUALITY_REPORT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, folder, name):
    path = data_dir(folder)
    fn, sql = CASES[name]
    found = fn(spark, path)
    if "relation" in found.columns:  # countries are tested on rows worked out by hand
        found = found.where("relation not like '%country'")
    assert_same_rows(found, path, sql)
