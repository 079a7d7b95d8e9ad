"""The snapshot lake: dated envelope partitions, catalog registration and
read-back."""
