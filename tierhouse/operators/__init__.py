"""Generic DataFrame operators; none of them knows a warehouse table name."""
