"""Warehouse models: sentiment, segmentation, recommendations, demand and complaint topics."""
