"""Every report and audit against its reference SQL, on the small tables and on the copy
with nulls, repeated rows and repeated keys."""

import os

import pytest

from padron import run
from padron.plans import census_sql, deaths_sql, facilities_sql, rates_sql

from compare import assert_same_rows

CASES = {
    "flatten_census": (run.flatten_census, census_sql.FLATTEN_CENSUS),
    "build_census": (run.build_census, census_sql.BUILD_CENSUS),
    "provinces_from_census": (run.provinces_from_census, census_sql.PROVINCES_FROM_CENSUS),
    "census_sections": (run.census_sections, census_sql.CENSUS_SECTIONS),
    "census_section_rows": (run.census_section_rows, census_sql.CENSUS_SECTION_ROWS),
    "census_block_rows": (run.census_block_rows, census_sql.CENSUS_BLOCK_ROWS),
    "census_block_labels": (run.census_block_labels, census_sql.CENSUS_BLOCK_LABELS),
    "census_total_row_check": (run.census_total_row_check, census_sql.CENSUS_TOTAL_ROW_CHECK),
    "census_label_inventory": (run.census_label_inventory, census_sql.CENSUS_LABEL_INVENTORY),
    "population_by_province": (run.population_by_province, census_sql.POPULATION_BY_PROVINCE),
    "population_comparison": (run.population_comparison, census_sql.POPULATION_COMPARISON),
    "census_jurisdictions_unmatched": (run.census_jurisdictions_unmatched,
                                       census_sql.CENSUS_JURISDICTIONS_UNMATCHED),
    "jurisdiction_names_compare": (run.jurisdiction_names_compare,
                                   census_sql.JURISDICTION_NAMES_COMPARE),
    "build_facilities": (run.build_facilities, facilities_sql.BUILD_FACILITIES),
    "build_departments": (run.build_departments, facilities_sql.BUILD_DEPARTMENTS),
    "icu_by_funding": (run.icu_by_funding, facilities_sql.ICU_BY_FUNDING),
    "icu_selected_provinces": (run.icu_selected_provinces, facilities_sql.ICU_SELECTED_PROVINCES),
    "icu_by_funding_unpadded_keys": (run.icu_by_funding_unpadded_keys,
                                     facilities_sql.ICU_BY_FUNDING_UNPADDED_KEYS),
    "icu_facilities_unmatched": (run.icu_facilities_unmatched,
                                 facilities_sql.ICU_FACILITIES_UNMATCHED),
    "department_key_collisions": (run.department_key_collisions,
                                  facilities_sql.DEPARTMENT_KEY_COLLISIONS),
    "department_names_with_several_ids": (run.department_names_with_several_ids,
                                          facilities_sql.DEPARTMENT_NAMES_WITH_SEVERAL_IDS),
    "repeated_facility_ids": (run.repeated_facility_ids, facilities_sql.REPEATED_FACILITY_IDS),
    "funding_origin_inventory": (run.funding_origin_inventory,
                                 facilities_sql.FUNDING_ORIGIN_INVENTORY),
    "build_deaths": (run.build_deaths, deaths_sql.BUILD_DEATHS),
    "build_causes": (run.build_causes, deaths_sql.BUILD_CAUSES),
    "provinces_from_deaths": (run.provinces_from_deaths, deaths_sql.PROVINCES_FROM_DEATHS),
    "deaths_by_cause_periods": (run.deaths_by_cause_periods, deaths_sql.DEATHS_BY_CAUSE_PERIODS),
    "cause_change": (run.cause_change, deaths_sql.CAUSE_CHANGE),
    "deaths_by_category_year": (run.deaths_by_category_year, deaths_sql.DEATHS_BY_CATEGORY_YEAR),
    "category_peak_rank": (run.category_peak_rank, deaths_sql.CATEGORY_PEAK_RANK),
    "category_tiers": (run.category_tiers, deaths_sql.CATEGORY_TIERS),
    "tier_series": (run.tier_series, deaths_sql.TIER_SERIES),
    "death_category_count": (run.death_category_count, deaths_sql.DEATH_CATEGORY_COUNT),
    "death_series_by_tier": (run.death_series_by_tier, deaths_sql.DEATH_SERIES_BY_TIER),
    "undescribed_cause_codes": (run.undescribed_cause_codes, deaths_sql.UNDESCRIBED_CAUSE_CODES),
    "quoted_values": (run.quoted_values, deaths_sql.QUOTED_VALUES),
    "uncategorized_death_codes": (run.uncategorized_death_codes,
                                  deaths_sql.UNCATEGORIZED_DEATH_CODES),
    "cause_code_conflicts": (run.cause_code_conflicts, deaths_sql.CAUSE_CODE_CONFLICTS),
    "coverage_share_by_province": (run.coverage_share_by_province,
                                   rates_sql.COVERAGE_SHARE_BY_PROVINCE),
    "icu_per_inhabitant": (run.icu_per_inhabitant, rates_sql.ICU_PER_INHABITANT),
    "deaths_by_province_year": (run.deaths_by_province_year, deaths_sql.DEATHS_BY_PROVINCE_YEAR),
    "facilities_by_department": (run.facilities_by_department,
                                 facilities_sql.FACILITIES_BY_DEPARTMENT),
    "coverage_by_sex": (run.coverage_by_sex, census_sql.COVERAGE_BY_SEX),
    "coverage_share_by_age_band": (run.coverage_share_by_age_band,
                                   rates_sql.COVERAGE_SHARE_BY_AGE_BAND),
    "coverage_share_change": (run.coverage_share_change, rates_sql.COVERAGE_SHARE_CHANGE),
    "death_share_by_category": (run.death_share_by_category,
                                deaths_sql.DEATH_SHARE_BY_CATEGORY),
    "deaths_by_age_group_and_sex": (run.deaths_by_age_group_and_sex,
                                    deaths_sql.DEATHS_BY_AGE_GROUP_AND_SEX),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir)
