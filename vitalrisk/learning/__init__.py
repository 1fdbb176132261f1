"""Inference and distributed training for the risk network."""
