"""Build the LLM prompt for reviewing a single transfer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    lit,
    sort_array,
)

from txnscreen.functions.strings import fill_template

# Shared text comes first so providers can cache the prompt prefix. The typology menu appears once, one
# line per typology: without it the model answers UNKNOWN, and anything longer adds token cost.
PROMPT_TEMPLATE = """Review one bank transfer for signs of money laundering.

Typologies to choose from:
{menu}

Answer with these three lines and nothing else:
TYPOLOGY: a name from the list, spelled as it is there, or UNKNOWN if none fits
RISK_LEVEL: one of Low, Medium, High, Critical
REASONING: your grounds, in a single sentence

The closest known case has a similarity of only {similarity} to this transfer:
{transaction_text}"""


def format_typology_menu(typologies: DataFrame) -> str:
    """Format the typology catalogue as the sorted, deduplicated list included in every prompt."""
    line = fill_template(
        "- {typology}: {description}",
        typology=col("typology"),
        description=col("description"),
    )
    return typologies.agg(array_join(sort_array(collect_set(line)), "\n")).first()[0]


def build_prompt(menu: str) -> Column:
    """Build the prompt from the `transaction_text` and `similarity` columns."""
    score = coalesce("similarity", lit(0.0)).cast("decimal(38,4)").cast("string")
    return fill_template(
        PROMPT_TEMPLATE,
        menu=lit(menu),
        similarity=score,
        transaction_text=col("transaction_text"),
    )
