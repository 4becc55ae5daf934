"""Apply corrections and late-arriving reports to stored tables, and track their history."""
