"""Readers for the survey tables and the raw school-meal export lines."""
