"""Sales, retention and prediction reports."""
