"""Generic DataFrame -> DataFrame operators for entity/event data."""
