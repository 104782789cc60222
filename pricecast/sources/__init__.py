"""Scans of landed and stored tables, and the cleaning that turns raw deliveries into bars."""
