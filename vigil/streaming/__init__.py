"""Continuously maintained hourly tables and stay bounds over arriving event rows."""
