"""Readers and writers for the payment, company, promotion and request tables."""
