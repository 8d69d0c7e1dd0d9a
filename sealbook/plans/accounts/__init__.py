"""Accounting jobs over event logs: balances, bonds, payouts and gas."""
