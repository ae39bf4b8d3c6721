"""Models trained on rental history: late returns, recommendations, demand, segmentation and anomaly detection."""
