"""The default typology catalogue, used by stores without a custom one."""

from pyspark.sql import DataFrame, SparkSession

from txnscreen.sources.tables import TYPOLOGIES_SCHEMA

# The eight standard typologies, as (entry_id, typology, risk_level, description, indicators).
STANDARD_TYPOLOGIES = (
    (
        "fan_out_001",
        "Fan-Out",
        "High",
        "Within a day or so, one payer empties its balance toward a spread of payees.",
        "payment format wire or cheque, transaction across different banks, much the same amount each time",
    ),
    (
        "fan_in_001",
        "Fan-In",
        "High",
        "Unrelated payers top up the same collecting account in quick succession.",
        "payment format ach, transaction across different banks, balance climbs fast",
    ),
    (
        "cycle_001",
        "Cycle",
        "Critical",
        "Money is handed from bank to bank and ends up with whoever paid it first.",
        "cross-currency transaction, closed ring of accounts, no business purpose",
    ),
    (
        "scatter_gather_001",
        "Scatter-Gather",
        "Critical",
        "A sum is dealt out to helpers, who days later all pay one collector.",
        "two waves of payments, same helpers in both, transaction across different banks",
    ),
    (
        "stack_001",
        "Stack",
        "High",
        "Money is relayed down a line of shells, each of which keeps a small cut.",
        "large amount transaction above reporting threshold, paid on at once, payment format wire",
    ),
    (
        "fan_out_002",
        "Fan-Out Micro",
        "High",
        "A payer slices a sum so that no bank has to report any of the slices.",
        "amount is just below reporting threshold, possible structuring behavior, several payees",
    ),
    (
        "fan_in_002",
        "Fan-In Aggregation",
        "Medium",
        "Modest payments trickle into one account for weeks until they make a reportable sum.",
        "low amount paid, transaction within the same bank, wide circle of payers",
    ),
    (
        "cycle_002",
        "Rapid Cycle",
        "Critical",
        "An unchanged amount is back with its payer on the same day, faster than people would manage.",
        "same amount paid at every step, minutes between payments, scripted timing",
    ),
)


def standard_catalogue(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(STANDARD_TYPOLOGIES, TYPOLOGIES_SCHEMA)
