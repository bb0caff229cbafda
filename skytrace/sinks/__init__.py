"""Where results go: CSV folders, JDBC tables and the message topic."""
