"""Column expressions for JSON and CSV strings, timestamps, label sets and row comparison."""
