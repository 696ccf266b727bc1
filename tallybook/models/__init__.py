"""Models trained on ledger data: recommendations, forecasts, peer matching, segmentation and anomaly scoring."""
