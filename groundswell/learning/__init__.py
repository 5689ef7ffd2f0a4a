"""Models trained on RSVP answers: forecasting, recommendation, clustering and anomaly detection."""
