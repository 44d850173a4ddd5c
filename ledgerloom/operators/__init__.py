"""Generic DataFrame operators for skewed data: calendars, cumulative sums, joins and graphs."""
