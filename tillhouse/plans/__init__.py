"""Batch ETL jobs for the warehouse."""
