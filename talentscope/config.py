"""Column roles, markers and limits of the applicant cleaning job.

Every operator takes these as parameters; the values here are the defaults
that describe the applications table as exported from its relational source.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Columns that identify and time-stamp a loaded row. A row that holds no value
# outside these columns is "blank".
KEY_COLUMN = "application_id"
LOAD_COLUMNS = ("application_id", "loaded_at")

# The 14 columns the cleaning job cannot run without.
REQUIRED_COLUMNS = (
    "full_name", "job_title", "sub_role", "company_name", "locality", "region",
    "skills", "gender", "industry", "emails", "company_size", "company_founded",
    "job_summary", "summary",
)

# Contact, birth, social, address and secondary-industry columns the job never
# uses; removed right after blank rows are dropped.
EARLY_DROP_COLUMNS = (
    "interests", "street_address", "phone_numbers", "mobile", "metro",
    "middle_name", "birth_year", "middle_initial", "birth_date",
    "facebook_url", "facebook_username", "twitter_url", "twitter_username",
    "github_url", "github_username", "company_linkedin_url",
    "company_facebook_url", "company_twitter_url", "company_location_metro",
    "company_location_address_line_2", "company_location_postal_code",
    "address_line_2", "postal_code", "industry_2", "company_industry",
)

# Columns still needed while cleaning, removed from the final table.
FINAL_DROP_COLUMNS = (
    "industry", "location", "first_name", "last_name", "company_location_name",
    "last_updated46", "last_updated55",
)

# Descriptive text fields reduced to ASCII letters and title-cased.
NORMALIZED_COLUMNS = (
    "full_name", "job_title", "sub_role", "company_name", "locality", "region",
    "skills", "gender",
)

# Longest value kept for a field; longer values become the missing marker.
LENGTH_LIMITS = {"full_name": 34, "job_title": 40}

MISSING_MARKER = "Unknown"
EMAIL_MISSING_MARKER = "unknown"

# Fields a change-feed update may set; NULL in the feed means "unchanged".
CHANGE_FIELDS = (
    "emails", "job_title", "region", "locality", "summary", "years_experience",
    "salary",
)
CHANGE_OPS = ("update", "delete")

# Minimum occurrences for an industry word to enter the learnt vocabulary.
VOCABULARY_MIN_COUNT = 5

# Keywords kept per summary text.
KEYWORDS_PER_TEXT = 3

# Report band widths: five-year experience bands; salary bands of 15,000
# starting at 10,000, which give the 55k, 70k and 85k edges.
EXPERIENCE_BAND_WIDTH = 5
SALARY_BAND_WIDTH = 15000
SALARY_BAND_ORIGIN = 10000
MID_LEVEL_YEARS = (5, 10)


@dataclass(frozen=True)
class CleaningConfig:
    """Parameters of the whole cleaning job, with the table's defaults.

    A table with other column names is cleaned by naming them here. Renaming
    the columns in a plan first makes Spark's optimizer derive a filter for every
    mix of old and new names from the test for blank rows, and run out of memory.
    """

    key_column: str = KEY_COLUMN
    load_columns: tuple = LOAD_COLUMNS
    required_columns: tuple = REQUIRED_COLUMNS
    early_drop: tuple = EARLY_DROP_COLUMNS
    final_drop: tuple = FINAL_DROP_COLUMNS
    normalized: tuple = NORMALIZED_COLUMNS
    length_limits: dict = field(default_factory=lambda: dict(LENGTH_LIMITS))
    industry_column: str = "industry"
    emails_column: str = "emails"
    email_output: str = "email"
    size_column: str = "company_size"
    year_column: str = "company_founded"
    summary_columns: tuple = (
        ("job_summary", "job_sum_key_word"),
        ("summary", "personal_sum_keyword"),
    )
    matched_column: str = "matched_industry"
    vocabulary_min_count: int = VOCABULARY_MIN_COUNT
    keywords_per_text: int = KEYWORDS_PER_TEXT
    missing_marker: str = MISSING_MARKER
    email_missing_marker: str = EMAIL_MISSING_MARKER
