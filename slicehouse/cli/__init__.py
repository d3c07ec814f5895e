"""Command-line interface for running jobs manually or from a scheduler."""
