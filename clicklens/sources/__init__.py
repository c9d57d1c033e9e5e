"""Readers of raw inputs and writers of warehouse tables and exports."""
