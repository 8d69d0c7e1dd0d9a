"""Market reports on committers, bidders, prices and blocks."""
