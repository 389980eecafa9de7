"""Reusable DataFrame transformations. They take no file paths and use exact arithmetic for monetary amounts."""
