"""Composable DataFrame operators used by the plans."""
