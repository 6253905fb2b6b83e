"""Group accounts into cases: the connected components of the flagged transfer graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from txnscreen.operators.components import MAX_EDGES_IN_TASK, connected_components
from txnscreen.operators.matching import get_rule_alerts
from txnscreen.patterns.payments import ACCOUNT_COLUMNS, account_columns, account_key
from txnscreen.scratch import materialize


def flagged_networks(
    transfers: DataFrame, max_edges_in_task: int = MAX_EDGES_IN_TASK
) -> DataFrame:
    """Return each account linked to another by a rule-flagged transfer, with its network's id and size.

    A network is identified by its minimum (bank, account) pair.
    """
    alerts = get_rule_alerts(transfers.dropna(subset=ACCOUNT_COLUMNS))
    edges = alerts.select(account_key("from").alias("a"), account_key("to").alias("b"))
    members = materialize(
        connected_components(edges, max_edges_in_task).select(
            *account_columns("node"), "component"
        )
    )
    min_account = F.min(
        struct(
            col("bank").alias("network_bank"), col("account").alias("network_account")
        )
    )
    networks = materialize(
        members.groupBy("component").agg(
            min_account.alias("least"), count("*").alias("network_size")
        )
    )
    return members.join(networks, "component").select(
        "bank", "account", "least.*", "network_size"
    )
