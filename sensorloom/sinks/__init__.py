"""Sinks that keep job output consistent across failures and reruns."""
