"""Sinks: report packs written as one dataset per report plus a manifest."""
