"""Physical plans of the reports: no cartesian product or nested-loop join, no Python
evaluation, and filters and column choices reaching the Parquet scans."""

import os
import re

import pytest

from padron import run

REPORTS = [
    "flatten_census", "build_census", "coverage_by_age_band", "coverage_change_by_age_band",
    "coverage_by_sex", "coverage_by_age_band_and_sex", "coverage_share_by_province",
    "coverage_share_by_age_band", "coverage_share_change", "population_by_province",
    "population_comparison", "census_total_row_check", "census_label_inventory",
    "build_facilities", "build_departments", "icu_by_funding", "icu_selected_provinces",
    "icu_facilities_unmatched", "facilities_by_department", "build_deaths", "build_causes",
    "deaths_by_cause_periods", "cause_change", "deaths_by_category_year",
    "death_series_by_tier", "tier_series", "deaths_by_age_group_and_sex",
    "deaths_by_province_year", "death_share_by_category", "death_rate_by_province",
    "death_rate_by_category",
    "death_rate_by_age_band",
    "age_adjusted_death_rate", "icu_per_inhabitant",
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_cartesian_product_or_python(spark, small_dir, capsys, name):
    plan = _plan(getattr(run, name)(spark, small_dir), capsys)
    assert "Scan parquet" in plan
    for operator in FORBIDDEN:
        assert operator not in plan, operator


def test_flagship_scan_is_pruned_and_filtered(spark, small_dir, capsys):
    plan = _plan(run.coverage_by_age_band(spark, small_dir), capsys)
    assert "PushedFilters: [IsNotNull(sheet_index), EqualTo(sheet_index,0)]" in plan
    assert "ReadSchema: struct<path:string,sheet_index:int,row_idx:bigint,cells:array<string>>" \
        in plan
    assert "Not(EqualTo(jurisdiccion_de_residencia_id,98))" in plan


def test_cause_change_pushes_years_and_prunes_columns(spark, small_dir, capsys):
    plan = _plan(run.deaths_by_cause_periods(spark, small_dir), capsys)
    assert "In(anio, [2010,2022])" in plan
    scans = [line for line in plan.splitlines()
             if line.startswith("ReadSchema") and "anio" in line]
    assert scans and all("Sexo" not in line and "grupo_edad" not in line for line in scans)


def test_census_year_filter_reaches_the_scan(spark, small_dir, capsys):
    plan = _plan(run.icu_per_inhabitant(spark, small_dir), capsys)
    grid_scan = plan.index(f"[file:{os.path.join(small_dir, 'census_grid.parquet')}]")
    # The first filter after the grid scan already tests the year of the workbook path.
    after = plan[grid_scan:]
    condition = after[after.index("Condition"):].splitlines()[0]
    assert "censo" in condition and "2022" in condition


def test_flattening_shuffles_once_by_workbook(spark, small_dir, capsys):
    plan = _plan(run.flatten_census(spark, small_dir), capsys)
    exchanges = [line for line in plan.splitlines()
                 if line.startswith("Arguments: hashpartitioning")
                 or line.startswith("Arguments: rangepartitioning")
                 or line.startswith("Arguments: SinglePartition")]
    assert len(exchanges) == 1
    assert exchanges[0].startswith("Arguments: hashpartitioning(path#")
    assert ", anio#" in exchanges[0]


def test_ages_are_read_once_per_sheet_row(spark, small_dir, capsys):
    plan = _plan(run.flatten_census(spark, small_dir), capsys)
    assert plan.index("malformed age") < re.search(r"^\(\d+\) Expand", plan, re.MULTILINE).start()
