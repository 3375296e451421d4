"""Machine learning models trained on the message data."""
