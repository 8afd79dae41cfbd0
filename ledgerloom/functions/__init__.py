"""Column expressions shared by many jobs: money, report schedules, tags,
text normalisation and distributed running totals."""
