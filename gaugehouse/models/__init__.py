"""Statistics and models learned from readings and alarms."""
