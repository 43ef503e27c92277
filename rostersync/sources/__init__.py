"""I/O for input tables, persisted state, the audit log, LDIF, JSON Lines and JDBC."""
