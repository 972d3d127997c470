"""Each report against its DuckDB reference SQL, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from starforge.plans import arrival_reports as ar
from starforge.plans import demographic_reports as dr
from starforge.plans import star_analytics as sa
from tests.compare import assert_same_rows

CASES = [
    ("primary_key_check", ar.primary_key_check, ar.PRIMARY_KEY_CHECK_SQL),
    ("null_profile", ar.null_profile, ar.NULL_PROFILE_SQL),
    ("exact_duplicate_arrivals", ar.exact_duplicate_arrivals, ar.EXACT_DUPLICATE_ARRIVALS_SQL),
    ("conflicting_arrival_records", ar.conflicting_arrival_records, ar.CONFLICTING_ARRIVAL_RECORDS_SQL),
    ("repeat_admission_numbers", ar.repeat_admission_numbers, ar.REPEAT_ADMISSION_NUMBERS_SQL),
    ("first_seen_visa_types", ar.first_seen_visa_types, ar.FIRST_SEEN_VISA_TYPES_SQL),
    ("extract_inventory", ar.extract_inventory, ar.EXTRACT_INVENTORY_SQL),
    ("unmapped_codes", ar.unmapped_codes, ar.UNMAPPED_CODES_SQL),
    ("upsert_current_arrivals", ar.upsert_current_arrivals, ar.UPSERT_CURRENT_ARRIVALS_SQL),
    ("daily_arrivals_by_port", ar.daily_arrivals_by_port, ar.DAILY_ARRIVALS_BY_PORT_SQL),
    ("rolling_7day_by_port", ar.rolling_7day_by_port, ar.ROLLING_7DAY_BY_PORT_SQL),
    ("port_to_state_flows", ar.port_to_state_flows, ar.PORT_TO_STATE_FLOWS_SQL),
    ("gender_mix_by_visa", ar.gender_mix_by_visa, ar.GENDER_MIX_BY_VISA_SQL),
    ("weekday_profile_by_visa", ar.weekday_profile_by_visa, ar.WEEKDAY_PROFILE_BY_VISA_SQL),
    ("age_bands_by_country", ar.age_bands_by_country, ar.AGE_BANDS_BY_COUNTRY_SQL),
    ("citizenship_residence_mismatch", ar.citizenship_residence_mismatch, ar.CITIZENSHIP_RESIDENCE_MISMATCH_SQL),
    ("stay_length_by_visa", ar.stay_length_by_visa, ar.STAY_LENGTH_BY_VISA_SQL),
    ("overstays", ar.overstays, ar.OVERSTAYS_SQL),
    ("open_stays_by_visa", ar.open_stays_by_visa, ar.OPEN_STAYS_BY_VISA_SQL),
    ("arrivals_per_capita_by_state", ar.arrivals_per_capita_by_state, ar.ARRIVALS_PER_CAPITA_BY_STATE_SQL),
    ("foreign_born_share_by_state", dr.foreign_born_share_by_state, dr.FOREIGN_BORN_SHARE_BY_STATE_SQL),
    ("state_demographic_profile", dr.state_demographic_profile, dr.STATE_DEMOGRAPHIC_PROFILE_SQL),
    ("race_population_by_state", dr.race_population_by_state, dr.RACE_POPULATION_BY_STATE_SQL),
]

STAR_CASES = [
    ("visa_state_counts", sa.visa_state_counts_of, sa.VISA_STATE_COUNTS_SQL),
    ("top_visa_by_state", sa.top_visa_by_state_of, sa.TOP_VISA_BY_STATE_SQL),
    ("visa_rank_by_state", sa.visa_rank_by_state_of, sa.VISA_RANK_BY_STATE_SQL),
    ("monthly_arrivals_by_state", sa.monthly_arrivals_by_state_of, sa.MONTHLY_ARRIVALS_BY_STATE_SQL),
    ("running_arrivals_by_state", sa.running_arrivals_by_state_of, sa.RUNNING_ARRIVALS_BY_STATE_SQL),
    ("busiest_day_per_state", sa.busiest_day_per_state_of, sa.BUSIEST_DAY_PER_STATE_SQL),
    ("top_countries_by_state", sa.top_countries_by_state_of, sa.TOP_COUNTRIES_BY_STATE_SQL),
    ("visa_mix_by_country", sa.visa_mix_by_country_of, sa.VISA_MIX_BY_COUNTRY_SQL),
    ("star_wide_view", sa.star_wide_view_of, sa.STAR_WIDE_VIEW_SQL),
    ("month_over_month_by_country", sa.month_over_month_by_country_of, sa.MONTH_OVER_MONTH_BY_COUNTRY_SQL),
    ("arrivals_cube", sa.arrivals_cube_of, sa.ARRIVALS_CUBE_SQL),
]

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference(spark, data_dir, scale, name, job, sql):
    tables = f"{data_dir}/{scale}"
    assert_same_rows(job(spark, tables), tables, sql)


@pytest.fixture(scope="module")
def stars(spark, data_dir):
    from starforge.plans.common import star_from_empty
    return {s: star_from_empty(spark, f"{data_dir}/{s}") for s in SCALES}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,report,sql", STAR_CASES, ids=[c[0] for c in STAR_CASES])
def test_star_report_matches_reference(spark, data_dir, stars, scale, name, report, sql):
    assert_same_rows(report(stars[scale]), f"{data_dir}/{scale}", sql)
