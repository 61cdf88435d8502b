"""Apply operators to stored tables. Each load commits one table version and is safe to rerun."""
