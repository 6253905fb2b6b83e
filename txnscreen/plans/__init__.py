"""Jobs that read and update a screening store."""
