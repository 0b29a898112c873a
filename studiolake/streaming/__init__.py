"""Streaming tables that are updated as booking, cancellation and visit files arrive."""
