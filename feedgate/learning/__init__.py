"""Rule inference, anomaly detection and risk models built on the trusted layer and the logs."""
