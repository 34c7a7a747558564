"""Every query runs on the smallest tables and returns its documented
columns and types."""

from __future__ import annotations

import pytest

from talentscope.plans import queries as Q
from talentscope.streaming import queries as S

# Output columns of each query, in order, with Spark SQL types.
EXPECTED = {
    "near_duplicate_groups": "application_id bigint, group_id bigint, group_size bigint",
    "change_arrival_delays": "op string, changes bigint, p25 double, p50 double, p75 double, max_delay bigint, late bigint",
    "reviewer_agreement": "labelled_by string, labels bigint, compared bigint, agreeing bigint, share double",
    "application_history": "application_id bigint, version int, valid_from timestamp, valid_to timestamp, is_deleted boolean, emails string, job_title string, region string, locality string, summary string, years_experience int, salary bigint",
    "apply_application_changes": "application_id bigint, full_name string, first_name string, middle_initial string, middle_name string, last_name string, industry string, industry_2 string, job_title string, job_role string, sub_role string, company_name string, company_size string, company_founded string, company_industry string, company_linkedin_url string, company_facebook_url string, company_twitter_url string, company_location_name string, company_location_metro string, company_location_address_line_2 string, company_location_postal_code string, location string, locality string, metro string, region string, street_address string, address_line_2 string, postal_code string, emails string, phone_numbers string, mobile string, birth_year string, birth_date string, gender string, facebook_url string, facebook_username string, twitter_url string, twitter_username string, github_url string, github_username string, skills string, interests string, job_summary string, summary string, years_experience int, salary bigint, last_updated46 string, last_updated55 string, loaded_at timestamp, last_changed_at timestamp",
    "approx_distinct_applicants_by_region": "region string, people bigint",
    "approx_keyword_trends": "keyword string, applications bigint, rank int",
    "approx_salary_quantiles_by_region": "region string, salaried bigint, p25 bigint, p50 bigint, p75 bigint",
    "cap_length": "application_id bigint, full_name string, job_title string",
    "categorize_industry": "application_id bigint, category string",
    "clean_applications": "application_id bigint, full_name string, job_title string, job_role string, sub_role string, company_name string, company_size string, company_founded string, locality string, region string, emails string, gender string, skills string, job_summary string, summary string, years_experience int, salary bigint, loaded_at timestamp, matched_industry string, email string, job_sum_key_word string, personal_sum_keyword string",
    "clean_current_applications": "application_id bigint, full_name string, job_title string, job_role string, sub_role string, company_name string, company_size string, company_founded string, locality string, region string, emails string, gender string, skills string, job_summary string, summary string, years_experience int, salary bigint, loaded_at timestamp, matched_industry string, email string, job_sum_key_word string, personal_sum_keyword string",
    "cleaning_audit": "rows_before bigint, blank_rows bigint, rows_after bigint, columns_before int, columns_removed int, columns_after int",
    "company_size_distribution": "company_size string, applications bigint, share double",
    "drop_columns": "application_id bigint, full_name string, first_name string, last_name string, industry string, job_title string, job_role string, sub_role string, company_name string, company_size string, company_founded string, company_location_name string, location string, locality string, region string, emails string, gender string, skills string, job_summary string, summary string, years_experience int, salary bigint, last_updated46 string, last_updated55 string, loaded_at timestamp",
    "drop_empty_columns": "application_id bigint, full_name string, first_name string, middle_initial string, last_name string, industry string, industry_2 string, job_title string, job_role string, sub_role string, company_name string, company_size string, company_founded string, company_industry string, company_linkedin_url string, company_facebook_url string, company_twitter_url string, company_location_name string, company_location_metro string, company_location_address_line_2 string, company_location_postal_code string, location string, locality string, metro string, region string, street_address string, address_line_2 string, postal_code string, emails string, phone_numbers string, mobile string, birth_year string, birth_date string, gender string, facebook_url string, facebook_username string, twitter_url string, twitter_username string, github_url string, github_username string, skills string, interests string, job_summary string, summary string, years_experience int, salary bigint, last_updated46 string, last_updated55 string, loaded_at timestamp",
    "drop_empty_rows": "application_id bigint, full_name string, first_name string, middle_initial string, middle_name string, last_name string, industry string, industry_2 string, job_title string, job_role string, sub_role string, company_name string, company_size string, company_founded string, company_industry string, company_linkedin_url string, company_facebook_url string, company_twitter_url string, company_location_name string, company_location_metro string, company_location_address_line_2 string, company_location_postal_code string, location string, locality string, metro string, region string, street_address string, address_line_2 string, postal_code string, emails string, phone_numbers string, mobile string, birth_year string, birth_date string, gender string, facebook_url string, facebook_username string, twitter_url string, twitter_username string, github_url string, github_username string, skills string, interests string, job_summary string, summary string, years_experience int, salary bigint, last_updated46 string, last_updated55 string, loaded_at timestamp",
    "drop_invalid_rows": "application_id bigint, full_name string, first_name string, middle_initial string, middle_name string, last_name string, industry string, industry_2 string, job_title string, job_role string, sub_role string, company_name string, company_size string, company_founded string, company_industry string, company_linkedin_url string, company_facebook_url string, company_twitter_url string, company_location_name string, company_location_metro string, company_location_address_line_2 string, company_location_postal_code string, location string, locality string, metro string, region string, street_address string, address_line_2 string, postal_code string, emails string, phone_numbers string, mobile string, birth_year string, birth_date string, gender string, facebook_url string, facebook_username string, twitter_url string, twitter_username string, github_url string, github_username string, skills string, interests string, job_summary string, summary string, years_experience int, salary bigint, last_updated46 string, last_updated55 string, loaded_at timestamp",
    "duplicate_applications": "application_id bigint, copies bigint",
    "experience_bands": "band_start int, band_end int, applications bigint, min_years int, max_years int, rank int",
    "export_cleaned_applications": "application_id bigint, full_name string, job_title string, job_role string, sub_role string, company_name string, company_size string, company_founded string, locality string, region string, emails string, gender string, skills string, job_summary string, summary string, years_experience int, salary bigint, loaded_at timestamp, matched_industry string, email string, job_sum_key_word string, personal_sum_keyword string",
    "fill_missing": "application_id bigint, full_name string, first_name string, middle_initial string, middle_name string, last_name string, industry string, industry_2 string, job_title string, job_role string, sub_role string, company_name string, company_size string, company_founded string, company_industry string, company_linkedin_url string, company_facebook_url string, company_twitter_url string, company_location_name string, company_location_metro string, company_location_address_line_2 string, company_location_postal_code string, location string, locality string, metro string, region string, street_address string, address_line_2 string, postal_code string, emails string, phone_numbers string, mobile string, birth_year string, birth_date string, gender string, facebook_url string, facebook_username string, twitter_url string, twitter_username string, github_url string, github_username string, skills string, interests string, job_summary string, summary string, years_experience int, salary bigint, last_updated46 string, last_updated55 string, loaded_at timestamp",
    "frequent_words": "word string, occurrences bigint, rank int",
    "gender_split": "gender string, applications bigint, share double, percent int",
    "industry_category_counts": "category string, applications bigint, share double",
    "industry_classifier": "application_id bigint, predicted_category string",
    "invalid_changes": "change_id bigint, application_id bigint, reasons array<string>",
    "keyword_digest": "application_id bigint, job_sum_key_word string, personal_sum_keyword string",
    "keyword_tokens": "application_id bigint, job_tokens array<string>, summary_tokens array<string>",
    "keyword_trends": "keyword string, applications bigint, rank int",
    "keyword_trends_by_region": "region string, keyword string, applications bigint, rank int",
    "label_agreement": "application_id bigint, labels bigint, category string, agreed boolean",
    "letters_only": "application_id bigint, industry_clean string",
    "load_applications": "application_id bigint, full_name string, first_name string, middle_initial string, middle_name string, last_name string, industry string, industry_2 string, job_title string, job_role string, sub_role string, company_name string, company_size string, company_founded string, company_industry string, company_linkedin_url string, company_facebook_url string, company_twitter_url string, company_location_name string, company_location_metro string, company_location_address_line_2 string, company_location_postal_code string, location string, locality string, metro string, region string, street_address string, address_line_2 string, postal_code string, emails string, phone_numbers string, mobile string, birth_year string, birth_date string, gender string, facebook_url string, facebook_username string, twitter_url string, twitter_username string, github_url string, github_username string, skills string, interests string, job_summary string, summary string, years_experience int, salary bigint, last_updated46 string, last_updated55 string, loaded_at timestamp",
    "locality_shortlist": "region string, locality string, applications bigint, mid_level bigint, rank int",
    "match_vocabulary": "application_id bigint, matched_industry string",
    "near_duplicate_summaries": "application_id_a bigint, application_id_b bigint, similarity double",
    "normalize_text": "application_id bigint, full_name string, job_title string, sub_role string, company_name string, locality string, region string, skills string, gender string",
    "null_counts": "column_name string, null_count bigint",
    "preview_applications": "application_id bigint, full_name string, job_title string, job_role string, sub_role string, company_name string, company_size string, company_founded string, locality string, region string, emails string, gender string, skills string, job_summary string, summary string, years_experience int, salary bigint, loaded_at timestamp, matched_industry string, email string, job_sum_key_word string, personal_sum_keyword string",
    "quarantine_invalid_applications": "application_id bigint, reasons array<string>",
    "region_share": "region string, applications bigint, share double, rank int",
    "remove_stopwords": "application_id bigint, words array<string>",
    "repeat_applicants": "email string, applications bigint, first_application_id bigint, last_application_id bigint",
    "role_density_by_region": "region string, role string, level int, applications bigint",
    "salary_bands": "band_start bigint, band_end bigint, applications bigint, rank int",
    "salary_benchmark_by_role": "role string, salaried bigint, p25 double, p50 double, p75 double",
    "salary_model": "application_id bigint, predicted_salary double",
    "scorecard_after_changes": "region string, applications bigint, share double, mid_level bigint, median_salary double, rank int",
    "summary_topics": "theme int, terms array<string>, applications bigint, share double",
    "resolve_applicants": "application_id bigint, applicant_id bigint, applications bigint",
    "regional_pool_movements": "month date, region string, opening bigint, joined bigint, moved_in bigint, moved_out bigint, withdrawn bigint, closing bigint",
    "profile_current_table": "section string, item string, found bigint, introduced bigint",
    "condense_summaries": "application_id bigint, job_sentence string, summary_sentence string",
    "site_scorecard": "region string, applications bigint, share double, mid_level bigint, median_salary double, rank int",
    "site_selection_report": "section string, label string, applications bigint, share double, rank int",
    "stream_apply_changes": "application_id bigint, full_name string, first_name string, middle_initial string, middle_name string, last_name string, industry string, industry_2 string, job_title string, job_role string, sub_role string, company_name string, company_size string, company_founded string, company_industry string, company_linkedin_url string, company_facebook_url string, company_twitter_url string, company_location_name string, company_location_metro string, company_location_address_line_2 string, company_location_postal_code string, location string, locality string, metro string, region string, street_address string, address_line_2 string, postal_code string, emails string, phone_numbers string, mobile string, birth_year string, birth_date string, gender string, facebook_url string, facebook_username string, twitter_url string, twitter_username string, github_url string, github_username string, skills string, interests string, job_summary string, summary string, years_experience int, salary bigint, last_updated46 string, last_updated55 string, loaded_at timestamp, last_changed_at timestamp",
    "stream_clean_applications": "application_id bigint, full_name string, job_title string, job_role string, sub_role string, company_name string, company_size string, company_founded string, locality string, region string, emails string, gender string, skills string, job_summary string, summary string, years_experience int, salary bigint, loaded_at timestamp, matched_industry string, email string, job_sum_key_word string, personal_sum_keyword string",
    "stream_daily_changes": "day date, op string, changes bigint",
    "stream_region_counts": "region string, applications bigint",
    "stream_stale_applications": "application_id bigint, quiet_since timestamp, quiet_days int",
    "table_shape": "rows bigint, columns int",
    "tokenize": "application_id bigint, tokens array<string>",
    "top_keywords": "application_id bigint, job_top array<string>, summary_top array<string>",
    "top_roles": "role string, applications bigint, rank int",
    "top_skills": "skill string, applications bigint, rank int",
    "top_sub_roles": "sub_role string, role string, applications bigint, rank int",
    "validate_email": "application_id bigint, email string",
    "validate_size_range": "application_id bigint, company_size string",
    "validate_year": "application_id bigint, company_founded string",
    "search_applicants": "job int, application_id bigint, rank int, score double",
    "site_frontier": "region string, locality string, applications bigint, mid_level_share double, median_salary double",
    "skill_bundles": "bundle string, size int, applications bigint, share double, lift double",
    "labels_as_of": "application_id bigint, category string, labelled_by string, labelled_at timestamp, version int, is_deleted boolean, job_title string, summary string, outdated boolean",
    "label_spellings": "field string, label string, applications bigint, usual string",
    "pool_retention": "region string, day int, present bigint, withdrawn bigint, staying double",
    "release_anonymous_applicants": "region string, role string, experience_band int, salary_band bigint, gender string, kept int, applications bigint, people bigint",
    "word_counts": "word string, occurrences bigint",
}

# drop_empty_columns removes whatever is empty in the data at hand.
DATA_DEPENDENT = {"drop_empty_columns"}


def run(spark, folder, name):
    module = S if name.startswith("stream_") else Q
    return getattr(module, name)(spark, folder)


def schema_of(df) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_query_schema(spark, tiny, name):
    df = run(spark, tiny, name)
    if name in DATA_DEPENDENT:
        expected = [c.split(" ")[0] for c in EXPECTED[name].split(", ")]
        assert [c for c in df.columns] == [c for c in expected if c in df.columns]
    else:
        assert schema_of(df) == EXPECTED[name]
    df.limit(5).collect()
