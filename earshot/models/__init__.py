"""Models trained on historical usage: recommendations, predictions, segmentation and forecasts."""
