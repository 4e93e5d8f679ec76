"""Synthetic trip generation at any scale, with distributions defined by weight tables."""
