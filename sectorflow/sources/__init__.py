"""Readers for stored market data: bars, trades, factor data, the fund list."""
