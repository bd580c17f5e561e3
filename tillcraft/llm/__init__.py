"""Preparation of language-model training data: scoring, deduplication,
decontamination, secret scanning and packing of document tables."""

from tillcraft.shipping import ship_module_by_value

ship_module_by_value(__name__)
