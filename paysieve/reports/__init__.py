"""Read-only reports for the dashboard, audits and rule tuning."""
