"""DataFrame-to-DataFrame operators: returns, scores, indicators, factors, backtests."""
