"""Company record schema: the 32 text cells of a listing row and the 33 typed columns parsed from them."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Maps each cell column to its header text on the directory site, in the site's default order.
HEADERS = {
    "company": "Company",
    "status": "Status",
    "net_assets": "Net Assets",
    "turnover": "Turnover",
    "name": "Name",
    "reg_no": "Reg. No.",
    "type": "Type",
    "size": "Size",
    "adversity": "Adversity",
    "accounts": "Accounts",
    "employees": "Employees",
    "directors": "Directors",
    "incorporation": "Incorporation",
    "accounts_year_end": "Acc. Year End",
    "accounts_due_by": "Acc. Due By",
    "accounts_last_made": "Acc. Last Made",
    "website": "Website",
    "address": "Address",
    "county": "County",
    "sic_code": "SIC Code",
    "current_assets": "Current Assets",
    "total_assets": "Total Assets",
    "current_liabilities": "Current Liab.",
    "total_liabilities": "Total Liab.",
    "current_assets_perc": "Current Assets %",
    "fixed_assets_perc": "Fixed Assets %",
    "total_assets_perc": "Total Assets %",
    "net_assets_perc": "Net Assets %",
    "current_liabilities_perc": "Current Liab. %",
    "long_term_liabilities_perc": "Long Term Liab. %",
    "total_liabilities_perc": "Total Liab. %",
    "turnover_perc": "Turnover %",
}

# Schema of the company table. Its column order differs from the site's, so cells are mapped by name.
COMPANY_SCHEMA = StructType(
    [
        StructField("company", StringType()),
        StructField("status", StringType()),
        StructField("net_assets", LongType()),
        StructField("turnover", LongType()),
        StructField("name", StringType()),
        StructField("reg_no", StringType()),
        StructField("type", StringType()),
        StructField("size", StringType()),
        StructField("employees", StringType()),
        StructField("adversity", DoubleType()),
        StructField("accounts", DoubleType()),
        StructField("directors", StringType()),
        StructField("incorporation", DateType()),
        StructField("accounts_year_end", DateType()),
        StructField("accounts_due_by", DateType()),
        StructField("accounts_last_made", DateType()),
        StructField("website", StringType()),
        StructField("address", StringType()),
        StructField("county", StringType()),
        StructField("sic_code", StringType()),
        StructField("current_assets", LongType()),
        StructField("total_assets", LongType()),
        StructField("current_liabilities", LongType()),
        StructField("total_liabilities", LongType()),
        StructField("current_assets_perc", DoubleType()),
        StructField("fixed_assets_perc", DoubleType()),
        StructField("total_assets_perc", DoubleType()),
        StructField("net_assets_perc", DoubleType()),
        StructField("current_liabilities_perc", DoubleType()),
        StructField("long_term_liabilities_perc", DoubleType()),
        StructField("total_liabilities_perc", DoubleType()),
        StructField("turnover_perc", DoubleType()),
        StructField("postcode", StringType()),
    ]
)

CELL_COLUMNS = tuple(HEADERS)
COMPANY_COLUMNS = tuple(COMPANY_SCHEMA.names)
MONEY_COLUMNS = tuple(
    field.name for field in COMPANY_SCHEMA if field.dataType == LongType()
)
DATE_COLUMNS = tuple(
    field.name for field in COMPANY_SCHEMA if field.dataType == DateType()
)
PERCENT_COLUMNS = tuple(name for name in COMPANY_COLUMNS if name.endswith("_perc"))
NUMBER_COLUMNS = ("adversity", "accounts")

ACTIVE_STATUS = "Active"
