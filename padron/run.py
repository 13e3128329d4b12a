"""Runnable jobs over a folder of raw tables.

Every function takes a session and the folder holding the raw inputs as
``<name>.parquet`` (``census_grid``, ``death_records``, ``health_facilities``,
``cause_categories``) and returns the job's result as a lazy DataFrame. Jobs that publish
tables write them under the session's work folder (see ``padron.session``).

From a shell::

    python -m padron.run coverage_by_age_band /data/raw
    python -m padron.run publish_curated_tables /data/raw /data/curated
"""

from __future__ import annotations

import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from padron.plans import audits, census, deaths, duplicates, facilities, mortality, rates
from padron.sources.tables import read_raw


def _grid(spark, data_dir):
    return read_raw(spark, data_dir, "census_grid")


def _raw_deaths(spark, data_dir):
    return read_raw(spark, data_dir, "death_records")


def _raw_facilities(spark, data_dir):
    return read_raw(spark, data_dir, "health_facilities")


def _categories(spark, data_dir):
    return read_raw(spark, data_dir, "cause_categories")


def _census(spark, data_dir):
    return census.build_census(census.flatten_census(_grid(spark, data_dir)))


def _provinces(spark, data_dir):
    return deaths.provinces_from_deaths(_raw_deaths(spark, data_dir))


def _deaths(spark, data_dir):
    return deaths.build_deaths(_raw_deaths(spark, data_dir), _categories(spark, data_dir))


def _recorded(spark, data_dir):
    return deaths.recorded_deaths(_raw_deaths(spark, data_dir))


def _series(spark, data_dir):
    return deaths.deaths_by_category_year(_deaths(spark, data_dir))


# Census ---------------------------------------------------------------------------------------

def flatten_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tidy rows of every census coverage sheet."""
    return census.flatten_census(_grid(spark, data_dir))


def build_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated census table."""
    return _census(spark, data_dir)


def provinces_from_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jurisdictions named by the census section markers."""
    return census.provinces_from_census(_grid(spark, data_dir))


def census_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of the jurisdiction sections of every census sheet."""
    return census.census_sections(_grid(spark, data_dir))


def census_section_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census sheet rows tagged with their section."""
    return census.census_section_rows(_grid(spark, data_dir))


def census_block_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census section rows classified into label, data and terminator rows."""
    return census.census_block_rows(_grid(spark, data_dir))


def census_block_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage label of each block of each census sheet."""
    return census.census_block_labels(_grid(spark, data_dir))


def census_total_row_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coverage block checked against its total row."""
    return census.census_total_row_check(_grid(spark, data_dir))


def census_label_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage labels per year and block, before and after harmonisation."""
    return census.census_label_inventory(_grid(spark, data_dir))


def coverage_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inhabitants with and without coverage per jurisdiction and age band."""
    return census.coverage_by_age_band(_census(spark, data_dir), _provinces(spark, data_dir))


def coverage_change_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in inhabitants without coverage per jurisdiction and age band."""
    return census.coverage_change_by_age_band(_census(spark, data_dir),
                                              _provinces(spark, data_dir))


def coverage_by_age_band_and_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inhabitants with and without coverage per jurisdiction, age band and sex."""
    return census.coverage_by_age_band_and_sex(_census(spark, data_dir),
                                               _provinces(spark, data_dir))


def coverage_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inhabitants with and without coverage per year, jurisdiction and sex."""
    return census.coverage_by_sex(_census(spark, data_dir), _provinces(spark, data_dir))


def population_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census population per year and jurisdiction name."""
    return census.population_by_province(_census(spark, data_dir), _provinces(spark, data_dir))


def population_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population per jurisdiction in the two census years side by side."""
    return census.population_comparison(population_by_province(spark, data_dir))


def census_jurisdictions_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census jurisdictions the name-based reports drop."""
    return census.census_jurisdictions_unmatched(_census(spark, data_dir),
                                                 _provinces(spark, data_dir))


def jurisdiction_names_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jurisdiction names of the census sheets against those of the death records."""
    return audits.jurisdiction_names_compare(provinces_from_census(spark, data_dir),
                                             _provinces(spark, data_dir))


# Facilities -----------------------------------------------------------------------------------

def build_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated facility table."""
    return facilities.build_facilities(_raw_facilities(spark, data_dir))


def build_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The department dimension."""
    return facilities.build_departments(_raw_facilities(spark, data_dir))


def icu_by_funding(spark: SparkSession, data_dir: str, widths=(2, 3)) -> DataFrame:
    """Intensive-care facilities per jurisdiction and funding type."""
    raw = _raw_facilities(spark, data_dir)
    return facilities.icu_by_funding(facilities.build_facilities(raw, widths),
                                     facilities.build_departments(raw, widths),
                                     _provinces(spark, data_dir))


def facilities_by_department(spark: SparkSession, data_dir: str, widths=(2, 3)) -> DataFrame:
    """Facilities per jurisdiction and department, with intensive-care and public counts."""
    raw = _raw_facilities(spark, data_dir)
    return facilities.facilities_by_department(facilities.build_facilities(raw, widths),
                                               facilities.build_departments(raw, widths),
                                               _provinces(spark, data_dir))


def icu_selected_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The intensive-care report for the three largest jurisdictions."""
    return facilities.icu_selected_provinces(icu_by_funding(spark, data_dir))


def icu_by_funding_unpadded_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The intensive-care report under the unpadded department keys."""
    return icu_by_funding(spark, data_dir, widths=None)


def icu_facilities_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intensive-care rows the funding report loses, with the reason."""
    raw = _raw_facilities(spark, data_dir)
    return facilities.icu_facilities_unmatched(facilities.build_facilities(raw),
                                               facilities.build_departments(raw),
                                               _provinces(spark, data_dir))


def department_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpadded department keys shared by two jurisdictions."""
    return audits.department_key_collisions(_raw_facilities(spark, data_dir))


def department_names_with_several_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department names with several ids in one jurisdiction."""
    return audits.department_names_with_several_ids(_raw_facilities(spark, data_dir))


def repeated_facility_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility ids on more than one registry row."""
    return audits.repeated_facility_ids(_raw_facilities(spark, data_dir))


def funding_origin_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funding origins and facility types with counts and flags."""
    return audits.funding_origin_inventory(_raw_facilities(spark, data_dir))


def facility_duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of facility ids that probably stand for one establishment."""
    return duplicates.facility_duplicate_candidates(_raw_facilities(spark, data_dir))


# Deaths ---------------------------------------------------------------------------------------

def build_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated death facts."""
    return _deaths(spark, data_dir)


def build_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cause dimension."""
    return deaths.build_causes(_raw_deaths(spark, data_dir))


def provinces_from_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The jurisdiction dimension of the reports."""
    return _provinces(spark, data_dir)


def deaths_by_cause_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths in 2010 and 2022 per cause description."""
    return deaths.deaths_by_cause_periods(_deaths(spark, data_dir),
                                          deaths.build_causes(_raw_deaths(spark, data_dir)))


def cause_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in deaths per cause description, largest rise first."""
    return deaths.cause_change(deaths_by_cause_periods(spark, data_dir))


def deaths_by_category_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per cause category and year."""
    return _series(spark, data_dir)


def deaths_by_province_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per year and jurisdiction name."""
    return deaths.deaths_by_province_year(_deaths(spark, data_dir), _provinces(spark, data_dir))


def death_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per year, jurisdiction and category with the category's share."""
    return deaths.death_share_by_category(_deaths(spark, data_dir), _provinces(spark, data_dir))


def deaths_by_age_group_and_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per year, age group and sex."""
    return deaths.deaths_by_age_group_and_sex(_deaths(spark, data_dir))


def leading_causes_of_death(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The leading cause categories per year, sex and age group."""
    return deaths.leading_causes_of_death(_deaths(spark, data_dir), k)


def category_peak_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cause categories ranked by peak yearly deaths."""
    return deaths.category_peak_rank(_series(spark, data_dir))


def category_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked cause categories split into halves."""
    return deaths.category_tiers(_series(spark, data_dir))


def tier_series(spark: SparkSession, data_dir: str, tier: int = 1) -> DataFrame:
    """The yearly series of the categories of one tier."""
    return deaths.tier_series(_series(spark, data_dir), tier)


def death_category_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct cause categories in the curated deaths."""
    return deaths.death_category_count(_deaths(spark, data_dir))


def death_series_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly deaths per category with rank and tier."""
    return deaths.death_series_by_tier(_series(spark, data_dir))


def undescribed_cause_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cause codes folded into the unknown cause."""
    return audits.undescribed_cause_codes(_raw_deaths(spark, data_dir))


def quoted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quoted jurisdiction names and cause descriptions."""
    return audits.quoted_values(_raw_deaths(spark, data_dir))


def uncategorized_death_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cause codes without category, which the curated deaths drop."""
    return audits.uncategorized_death_codes(_raw_deaths(spark, data_dir),
                                            _categories(spark, data_dir))


def cause_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cause codes listed more than once in the category table."""
    return audits.cause_code_conflicts(_categories(spark, data_dir))


# Rates --------------------------------------------------------------------------------------

def coverage_share_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of inhabitants without coverage per census year, jurisdiction and age band."""
    return rates.coverage_share_by_age_band(_census(spark, data_dir),
                                            _provinces(spark, data_dir))


def coverage_change_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in the uncovered share per jurisdiction, split into a coverage and an ageing effect."""
    return rates.coverage_change_decomposition(_census(spark, data_dir))


def coverage_share_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of inhabitants without coverage in the two census years per jurisdiction."""
    return rates.coverage_share_change(_census(spark, data_dir), _provinces(spark, data_dir))


def coverage_share_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of inhabitants without coverage per census year and jurisdiction."""
    return rates.coverage_share_by_province(_census(spark, data_dir),
                                            _provinces(spark, data_dir))


def death_rate_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per 100,000 inhabitants per census year and jurisdiction."""
    return rates.death_rate_by_province(_recorded(spark, data_dir), _census(spark, data_dir),
                                        _provinces(spark, data_dir))


def death_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per cause category per 100,000 inhabitants per census year and jurisdiction."""
    return rates.death_rate_by_category(_deaths(spark, data_dir), _census(spark, data_dir),
                                        _provinces(spark, data_dir))


def icu_per_inhabitant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intensive-care facilities per 100,000 inhabitants of the 2022 census."""
    return rates.icu_per_inhabitant(icu_by_funding(spark, data_dir), _census(spark, data_dir),
                                    _provinces(spark, data_dir))


def death_rate_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per 100,000 inhabitants per census year, jurisdiction and age band."""
    return rates.death_rate_by_age_band(_recorded(spark, data_dir), _census(spark, data_dir),
                                        _provinces(spark, data_dir))


def age_adjusted_death_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crude and age-adjusted deaths per 100,000 inhabitants per census year and
    jurisdiction."""
    return rates.age_adjusted_death_rate(_recorded(spark, data_dir), _census(spark, data_dir),
                                         _provinces(spark, data_dir))


def ill_defined_deaths_redistributed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly deaths per jurisdiction and cause category with ill-defined deaths shared out."""
    facts = deaths.build_deaths(_raw_deaths(spark, data_dir), _categories(spark, data_dir), recorded_as="codigo_registrado")
    return mortality.redistribute_ill_defined(facts, "codigo_registrado")


def find_job(name: str):
    """The report of this module or the job of ``padron.jobs`` with that name, or None. A job takes a
    session, one folder or more, and returns a DataFrame."""
    from padron import jobs

    for module in (sys.modules[__name__], jobs):
        job = vars(module).get(name)
        if inspect.isfunction(job) and job.__module__ == module.__name__ and not name.startswith("_"):
            kinds = list(inspect.signature(job).parameters.values())
            needed = [p.name for p in kinds if p.default is p.empty]
            if needed[:1] == ["spark"] and needed[1:] and all(x.endswith(("_dir", "_csv")) for x in needed[1:]):
                return job
    return None


def main(argv: list[str]) -> int:
    """Runs a report or job on the given folders and shows its first rows. A further folder, for jobs that
    write tables, is where they go."""
    job = find_job(argv[1]) if len(argv) > 2 else None
    if job is None:
        print("usage: python -m padron.run JOB FOLDER...", file=sys.stderr)
        return 2
    needed = sum(p.default is p.empty for p in inspect.signature(job).parameters.values()) - 1
    folders, more = argv[2:2 + needed], argv[2 + needed:]
    if len(folders) < needed or len(more) > ("out_dir" in inspect.signature(job).parameters):
        print(f"usage: python -m padron.run {argv[1]}{inspect.signature(job)}", file=sys.stderr)
        return 2
    from padron.session import build_session

    job(build_session(), *folders, **{"out_dir": x for x in more}).show(50, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main(sys.argv))
