"""Rule-based URL allowlisting and blocklisting using only built-in Spark functions."""
