"""Where data comes from and goes to: topic, tables, HTTP polls, JDBC."""
