"""Decode raw log topics and data into named values using event signatures."""
