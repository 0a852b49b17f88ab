"""DataFrame operators: layout, standardization, filters, registers, summaries, audits."""
