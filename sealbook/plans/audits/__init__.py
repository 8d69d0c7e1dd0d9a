"""Data quality audits that show which records the loaders drop, receive late or skip, and why."""
