"""DDL schemas for tables with fixed columns. Bronze tables have none because they are subject to schema drift."""

_ACCOUNT_SCHEMA = (
    "employeeid string, displayname string, samaccountname string, userprincipalname string, description string, "
    "lastlogon timestamp_ntz, accountlastmodified timestamp_ntz, accountdisabled string, ingest_date timestamp_ntz"
)

DIRECTORY_ACCOUNTS = _ACCOUNT_SCHEMA
DIRECTORY_UPDATES = f"update_id bigint, {_ACCOUNT_SCHEMA}, is_deleted boolean"
FOLDER_LISTINGS = (
    "version_id bigint, source_folder string, file_name string, file_url string, "
    "file_last_modified timestamp_ntz, listed_at timestamp_ntz"
)
EXPORT_FILES = "version_id bigint, source_folder string, file_name string, file_last_modified timestamp_ntz, file_bytes binary"
INGEST_LEDGER = (
    "run_id string, file_name string, table_name string, row_count bigint, file_last_modified timestamp_ntz, "
    "source_folder string, ingested_at timestamp_ntz, status string"
)
RUN_RESULT = (
    "run_id string, source_folder string, file_name string, table_name string, row_count bigint, "
    "file_last_modified timestamp_ntz, ingested_at timestamp_ntz, outcome string, status string"
)
REVIEW_DECISIONS = (
    "review_id bigint, employee_id string, decided_at timestamp_ntz, decision string"
)

# Baseline columns that the silver tables always expose, regardless of which columns the first exports contain.
SILVER_CONTRACTS = (
    "id string, account_no string, contract_status string, begin_date string, expire_date string, "
    "justify string, description string, ingest_date timestamp_ntz"
)
SILVER_BADGES = (
    "employee_id string, last_name string, first_name string, middle_name string, employment_status string, "
    "org_association_category string, current_issuance_status string, upn string, duty_zip string, "
    "card_type string, source_folder string, mission_area string, ingest_date timestamp_ntz"
)


def names(schema: str) -> list[str]:
    """Return the column names of one of this module's DDL schemas, in order."""
    return [field.split()[0] for field in schema.split(",")]
