"""Models fitted on the price history, each with a backtest or a goodness-of-fit metric."""
