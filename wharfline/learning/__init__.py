"""Models trained on the audit trail: load duration, failure risk, volume forecasting and error clustering."""
