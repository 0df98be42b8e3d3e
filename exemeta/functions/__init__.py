"""Column expressions over keys and object bytes, and the header decoder behind them."""
