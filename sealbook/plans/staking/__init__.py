"""Validator stake ownership across the legacy and current registries."""
