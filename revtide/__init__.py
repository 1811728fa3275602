"""Recurring-revenue reporting for subscription billing data, on Apache Spark."""
