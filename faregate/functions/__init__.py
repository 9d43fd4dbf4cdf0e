"""Column expressions: text, count, date and time parsing, schedules."""
