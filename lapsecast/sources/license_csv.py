"""Read and write the license extract as CSV."""

from pyspark.sql import DataFrame, SparkSession

from lapsecast.sources.csv_files import read_csv, write_csv
from lapsecast.sources.large_csv import read_csv_in_splits, scan_csv
from lapsecast.sources.schemas import LICENSE_SCHEMA, to_ddl

# Maps the headers of an open-data portal download, in file order, to this library's column names.
PORTAL_HEADER = {
    "ID": "record_code",
    "LICENSE ID": "license_id",
    "ACCOUNT NUMBER": "account_number",
    "SITE NUMBER": "site_number",
    "LEGAL NAME": "legal_name",
    "DOING BUSINESS AS NAME": "dba_name",
    "ADDRESS": "address",
    "CITY": "city",
    "STATE": "state_code",
    "ZIP CODE": "zip_code",
    "WARD": "ward",
    "PRECINCT": "precinct",
    "WARD PRECINCT": "ward_precinct",
    "POLICE DISTRICT": "police_district",
    "LICENSE CODE": "license_code",
    "LICENSE DESCRIPTION": "license_description",
    "BUSINESS ACTIVITY ID": "business_activity_id",
    "BUSINESS ACTIVITY": "business_activity",
    "LICENSE NUMBER": "license_number",
    "APPLICATION TYPE": "application_type",
    "APPLICATION CREATED DATE": "application_created_date",
    "APPLICATION REQUIREMENTS COMPLETE": "requirements_complete_date",
    "PAYMENT DATE": "payment_date",
    "CONDITIONAL APPROVAL": "conditional_approval",
    "LICENSE TERM START DATE": "term_start_date",
    "LICENSE TERM EXPIRATION DATE": "term_expiration_date",
    "LICENSE APPROVED FOR ISSUANCE": "approved_date",
    "DATE ISSUED": "date_issued",
    "LICENSE STATUS": "license_status",
    "LICENSE STATUS CHANGE DATE": "status_change_date",
    "SSA": "ssa",
    "LATITUDE": "latitude",
    "LONGITUDE": "longitude",
    "LOCATION": "location_text",
}


def write_license_csv(licenses: DataFrame, path: str) -> None:
    """Export raw license rows in the format expected by :func:`read_license_csv`."""
    write_csv(licenses.select(*LICENSE_SCHEMA), path)


def read_license_csv(
    spark: SparkSession,
    path: str,
    portal_header: bool = False,
    single_line: bool = False,
    position: str | None = None,
) -> DataFrame:
    """Read a license extract with the declared 34-column schema. A header mismatch fails the job.

    Large files are split across tasks. Set ``single_line`` only if no value spans lines; it saves a pass over
    the data. If ``position`` is set, add a column with that name holding each row's index within its file.
    """
    column_mapping = (
        PORTAL_HEADER if portal_header else {name: name for name in LICENSE_SCHEMA}
    )
    schema = to_ddl(
        {
            header_name: LICENSE_SCHEMA[name]
            for header_name, name in column_mapping.items()
        }
    )
    extra_cols = [position] if position else []
    if position:
        df = read_csv_in_splits(spark, path, schema, position)
    else:
        df = (
            read_csv(spark, path, schema, single_line=True)
            if single_line
            else scan_csv(spark, path, schema)
        )
    return df.toDF(*column_mapping.values(), *extra_cols).select(
        *LICENSE_SCHEMA, *extra_cols
    )
