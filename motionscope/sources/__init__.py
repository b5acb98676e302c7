"""Readers of the sample store and of delivered sensor CSV trees."""
