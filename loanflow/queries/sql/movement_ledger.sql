SELECT * EXCLUDE (unit, ccy)
FROM {booked_entries}
