"""Payment filtering and account keys shared by the pattern detectors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    left,
    length,
    lit,
    substring,
    substring_index,
)

from txnscreen.functions.numbers import INFINITY

ACCOUNT_COLUMNS = ["from_bank", "from_account", "to_bank", "to_account"]


def account_key(side: str) -> Column:
    """Build a string key for the 'from' or 'to' account, which joins and sorts faster than two columns.

    The key includes the bank because account numbers are not unique across banks. The length suffix makes
    the encoding reversible.
    """
    account_number = col(f"{side}_account")
    return concat(account_number, f"{side}_bank", lit(":"), length(account_number))


def account_columns(key_col: str, prefix: str = "") -> list[Column]:
    """Split the account key in `key_col` into the columns `<prefix>bank` and `<prefix>account`."""
    suffix = substring_index(key_col, ":", -1)
    number_length = suffix.cast("int")
    bank = substring(
        key_col, number_length + 1, length(key_col) - number_length - length(suffix) - 1
    )
    return [
        bank.alias(f"{prefix}bank"),
        left(key_col, number_length).alias(f"{prefix}account"),
    ]


def prepare_payments(transfers: DataFrame) -> DataFrame:
    """Keep transfers between different accounts that have all required fields and a positive, finite amount.

    Adds the `sender` and `receiver` account keys, and renames `amount_paid` to `amount` and
    `payment_currency` to `currency`.
    """
    amount = col("amount_paid")
    is_complete = " AND ".join(
        f"{name} IS NOT NULL" for name in ("ts", "payment_currency", *ACCOUNT_COLUMNS)
    )
    return (
        transfers.filter(is_complete)
        .filter("from_account != to_account OR from_bank != to_bank")
        .filter((amount > 0) & (amount < INFINITY))
        .withColumnsRenamed({"amount_paid": "amount", "payment_currency": "currency"})
        .withColumns({"sender": account_key("from"), "receiver": account_key("to")})
    )
