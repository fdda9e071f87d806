"""Plan replenishment orders and stock transfers, and evaluate their outcomes."""
