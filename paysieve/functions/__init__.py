"""Column expressions for timestamps, record formats and the blacklisting rules."""
