"""DataFrame-to-DataFrame operators: book metrics, rules, history, trades, logs and reports."""
