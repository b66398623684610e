"""Input table schemas and schema validation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

_PROFILE = (
    "customer_id bigint, age int, job string, marital string, education string, "
    "credit_default string"
)
_LABELLED_CUSTOMER = (
    f"{_PROFILE}, balance double, transaction_count bigint, total_withdrawals double, "
    "total_deposits double, has_loan string, has_credit_card string, churned int"
)

SCHEMAS = {
    "bank_customers": f"{_PROFILE}, last_contact_date date",
    "bank_accounts": "account_id bigint, customer_id bigint, balance double",
    "bank_transactions": (
        "transaction_id bigint, account_id bigint, txn_type string, amount decimal(18,2), "
        "booked_at timestamp, received_at timestamp, memo string"
    ),
    "bank_products": "customer_id bigint, has_loan string, has_credit_card string",
    "customer_history": f"record_id bigint, extract_date date, {_LABELLED_CUSTOMER}",
    "new_customers": f"{_LABELLED_CUSTOMER}, submitted_at timestamp",
    "score_log": (
        "customer_id bigint, batch_id bigint, model_name string, prediction double, "
        "probability double, prediction_timestamp timestamp, age int, balance double, churned int"
    ),
    "card_holders": (
        "card_id bigint, x6 int, x7 int, x8 int, x9 int, fico_range_low int, dti double, "
        "pub_rec int, total_acc int, defaulted int"
    ),
    "card_csv_lines": "file_name string, line_no bigint, raw_line string",
    "card_export_lines": "file_id bigint, line_no bigint, raw_line string",
    "loans": (
        "loan_id bigint, credit_score bigint, income bigint, employment_years bigint, "
        "debt_ratio double, loan_amount bigint, defaulted bigint"
    ),
}


class SchemaMismatch(ValueError):
    """Raised when a required column is missing or has an unexpected type."""


def require_columns(
    df: DataFrame,
    columns: Iterable[str],
    source_name: str,
    types: type[DataType] | tuple[type[DataType], ...] = DataType,
) -> None:
    """Raise ``SchemaMismatch`` listing every column that is missing or has an unexpected type."""
    actual = {field.name: field.dataType for field in df.schema}
    mismatches = [
        (
            f"{name} has type {actual[name].simpleString()}"
            if name in actual
            else f"{name} is missing"
        )
        for name in columns
        if not isinstance(actual.get(name), types)
    ]
    if mismatches:
        raise SchemaMismatch(f"{source_name}: {'; '.join(mismatches)}")
