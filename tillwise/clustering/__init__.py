"""Fit, evaluate and apply segmentation models. Every fit is a series of passes over all rows."""
