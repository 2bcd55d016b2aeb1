"""Column expressions: text parsing, flow keys, port and protocol classes, labels."""
