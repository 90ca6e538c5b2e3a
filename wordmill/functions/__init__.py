"""Column expressions and the small per-row helpers behind them."""
