"""Text representations of transfers and knowledge base entries, used for similarity matching."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from txnscreen.functions.numbers import format_shortest_decimal
from txnscreen.functions.rules import is_just_below_threshold, reaches_threshold
from txnscreen.functions.strings import fill_template

# Sentence templates for a transfer description, in output order and keyed by feature. Stored entries
# contain this text, so changing the wording requires rebuilding the knowledge base.
SENTENCE_TEMPLATES = {
    "banks": "Transaction from bank {from_bank} to bank {to_bank}. ",
    "format": "Payment format: {payment_format}. ",
    "amount": "Amount paid: {amount_paid} {payment_currency}. ",
    "converted": "Cross-currency transaction from {payment_currency} to {receiving_currency}. ",
    "one_account": "Source and destination account are identical, possible self-transfer or reinvestment. ",
    "one_bank": "Transaction within the same bank. ",
    "two_banks": "Transaction across different banks. ",
    "structured": "Amount is just below reporting threshold, possible structuring behavior. ",
    "large": "Large amount transaction above reporting threshold. ",
}
# Placeholder for null values in a description.
MISSING_VALUE_TEXT = "nan"
# Template for a knowledge base document.
DOCUMENT_TEMPLATE = "Typology: {typology}. {description} Indicators: {indicators}"

_PRINTED_TEXT_COLUMNS = (
    "from_bank",
    "to_bank",
    "payment_format",
    "payment_currency",
    "receiving_currency",
)


def _equal_and_not_null(left_col: str, right_col: str) -> Column:
    """Check whether two columns are equal and non-null. Unlike in the rules, two nulls do not match."""
    return (col(left_col) == col(right_col)).eqNullSafe(True)


@cache
def transaction_text() -> Column:
    """Build the text description of a transfer. The result is never null."""
    template_values = {
        name: coalesce(name, lit(MISSING_VALUE_TEXT)) for name in _PRINTED_TEXT_COLUMNS
    }
    template_values["amount_paid"] = format_shortest_decimal(col("amount_paid"))
    is_same_bank = _equal_and_not_null("from_bank", "to_bank")
    conditions = {
        "converted": ~_equal_and_not_null("payment_currency", "receiving_currency"),
        "one_account": _equal_and_not_null("from_account", "to_account"),
        "one_bank": is_same_bank,
        "two_banks": ~is_same_bank,
        "structured": is_just_below_threshold(),
        "large": reaches_threshold(),
    }
    sentences = {
        feature: fill_template(template, **template_values)
        for feature, template in SENTENCE_TEMPLATES.items()
    }
    sentences.update(
        {
            feature: when(condition, sentences[feature])
            for feature, condition in conditions.items()
        }
    )
    return concat_ws("", *sentences.values())


def build_entry_document(description_col: str, indicators_col: str) -> Column:
    """Build an entry's document text from `typology` and the given description and indicators columns."""
    return fill_template(
        DOCUMENT_TEMPLATE,
        typology=col("typology"),
        description=col(description_col),
        indicators=col(indicators_col),
    )
