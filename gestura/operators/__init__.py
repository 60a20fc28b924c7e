"""DataFrame operators over samples, recordings, device lines and predictions."""
